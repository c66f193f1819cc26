"""Long-running queries: raw ingest, the live hourly view, per-batch counts and the producer."""
