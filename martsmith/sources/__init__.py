"""Declared inputs, stored tables, CSV directories, JSON feeds and relational databases."""
