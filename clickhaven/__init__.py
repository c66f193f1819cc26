"""clickhaven: shop clickstream analytics on Spark.

Ingests JSON event messages into a time-partitioned raw table (quarantining
bad deliveries), counts events per location per hour, day, month and year,
keeps a live hourly count with Structured Streaming, checks stored events,
and generates repeatable synthetic event streams.
"""
