"""DataFrame-to-DataFrame steps: decoding and ingest, counts, checks, redeliveries, lag and generation."""
