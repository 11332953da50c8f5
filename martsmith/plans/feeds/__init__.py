"""Monitoring of the two JSON feeds."""
