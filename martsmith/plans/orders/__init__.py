"""Wholesale order marts: staging, line items, order summaries and the validated order fact table."""
