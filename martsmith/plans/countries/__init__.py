"""Country pipelines: flatten a daily feed of nested records into append-only, upserted and history tables."""
