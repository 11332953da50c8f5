"""Market rates: ingestion from the feed through staging into the rate fact table, and analytics."""
