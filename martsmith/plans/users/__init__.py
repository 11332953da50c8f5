"""Synthetic seed data for a dashboard's application user table."""
