"""Redelivered messages and the raw rows they produced.

Copies are found by grouping on the event's own fields (NULL matching
NULL), which spreads the work by event rather than by location, so a hot
location does not skew it. Payload duplicates are grouped by a SHA-256
digest of the payload instead of the payload text, so the shuffle moves
32 bytes per delivery rather than messages of up to several kilobytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.functions import ids

REDELIVERED_RAW_ROWS_SQL = """
WITH t AS (
  SELECT *,
    ((('x' || substr(event_id, 15, 4))::BIT::BIGINT & 4095) << 48)
    | (('x' || substr(event_id, 10, 4))::BIT::BIGINT << 32)
    | ('x' || substr(event_id, 1, 8))::BIT::BIGINT AS ticks
  FROM raw_events
), g AS (
  SELECT min(event_id) AS first_event_id, count(*)::BIGINT AS copies,
         min(ticks) AS t0, max(ticks) AS t1
  FROM t
  GROUP BY message_id, "timestamp", visit_origin, location, department, product_id, quantity,
           action, transaction_id, payment_type, shipment_type
  HAVING count(*) >= 2
)
SELECT first_event_id, copies,
  make_timestamptz(((t0 - 122192928000000000) // 10000) * 1000) AS first_ingested_at,
  make_timestamptz(((t1 - 122192928000000000) // 10000) * 1000) AS last_ingested_at
FROM g
"""

RAW_DEDUP_SQL = """
WITH t AS (
  SELECT *,
    ((('x' || substr(event_id, 15, 4))::BIT::BIGINT & 4095) << 48)
    | (('x' || substr(event_id, 10, 4))::BIT::BIGINT << 32)
    | ('x' || substr(event_id, 1, 8))::BIT::BIGINT AS ticks
  FROM raw_events
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY message_id, "timestamp", visit_origin, location, department, product_id, quantity,
                 action, transaction_id, payment_type, shipment_type
    ORDER BY (ticks - 122192928000000000) // 10000, event_id) AS rn
  FROM t
)
SELECT event_id, year, month, day, hour, minutes, message_id, "timestamp", visit_origin, location,
       department, product_id, quantity, action, transaction_id, payment_type, shipment_type
FROM r WHERE rn = 1
"""

MESSAGE_REDELIVERIES_SQL = """
SELECT min(msg_offset) AS first_offset, count(*)::BIGINT AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM event_messages
WHERE payload IS NOT NULL AND length(payload) > 0
GROUP BY payload
HAVING count(*) >= 2
"""


def redelivered_raw_rows(raw: DataFrame) -> DataFrame:
    """One row per group of two or more stored copies of the same event."""
    rows = raw.select(*schemas.EVENT_IDENTITY, "event_id", ids.ingested_ms(F.col("event_id")).alias("ms"))
    groups = rows.groupBy(*schemas.EVENT_IDENTITY).agg(
        F.min("event_id").alias("first_event_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        "first_event_id",
        "copies",
        F.timestamp_millis("first_ms").alias("first_ingested_at"),
        F.timestamp_millis("last_ms").alias("last_ingested_at"),
    )


def dedup_raw(raw: DataFrame) -> DataFrame:
    """One stored row per event: the earliest ingested copy, ties to the smallest event id.

    An aggregation keeps, per group of copies, the minimum of (ingest
    instant, event id, calendar parts). Each task merges its own copies
    first, so an event stored very often stays cheap; since the minimum is a
    struct, Spark sorts by the event columns before and after the shuffle.
    """
    rows = raw.select(
        *schemas.EVENT_IDENTITY,
        F.struct(
            ids.ingested_ms(F.col("event_id")).alias("ms"),
            F.col("event_id"),
            *[F.col(c) for c in schemas.CALENDAR_COLUMNS],
        ).alias("pick"),
    )
    kept = rows.groupBy(*schemas.EVENT_IDENTITY).agg(F.min("pick").alias("pick"))
    return kept.select(
        "pick.event_id",
        *[F.col(f"pick.{c}").alias(c) for c in schemas.CALENDAR_COLUMNS],
        *schemas.EVENT_IDENTITY,
    )


def message_redeliveries(messages: DataFrame) -> DataFrame:
    """Payloads delivered two or more times, compared byte for byte (by SHA-256 and length)."""
    rows = messages.filter(F.col("payload").isNotNull() & (F.length("payload") > 0)).select(
        F.unhex(F.sha2(F.col("payload"), 256)).alias("digest"),
        F.octet_length("payload").alias("bytes"),
        "msg_offset",
        "received_at",
    )
    groups = rows.groupBy("digest", "bytes").agg(
        F.min("msg_offset").alias("first_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        "first_offset", "copies", "first_received_at", "last_received_at"
    )
