"""Readers and writers: the tables, the topic, the partitioned raw table and the keyed view store."""
