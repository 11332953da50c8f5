"""Spark jobs that load, validate and report on order, market rate, restaurant and country data."""

__version__ = "0.1.0"
