"""Structured Streaming loads and running aggregates over landing directories.

Late rows must never be dropped, so watermarks cannot be used to evict state. Spark's state store therefore
holds only hourly sales, which are bounded by the menu size and date range. All other state is persisted in
tables, where each micro-batch reads and rewrites only the affected date partitions.
"""
