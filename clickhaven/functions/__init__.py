"""Column expressions: wire JSON, calendar parts, time-based ids, masking and text cleanup."""
