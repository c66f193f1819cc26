"""From topic deliveries to raw rows and quarantined rejects.

Both the batch backfill and the stream ingest use these functions, so they
store the same rows for the same deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.functions import calendar, ids, wire
from clickhaven.functions.calendar import utc_date

# DuckDB reference SQL. DECODED_MESSAGES_SQL decodes every delivery with
# the same rules as the Spark code: typed wire fields, ``parsed`` and the
# first reject ``reason``; the query SQL below builds on it.
_INT64_MAX = "9223372036854775807"


def _int_ok(key: str, lo: str, hi: str) -> str:
    return (
        f"(t_{key} IS NULL OR t_{key} = 'NULL' OR "
        f"(t_{key} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v_{key} AS HUGEINT) BETWEEN {lo} AND {hi}))"
    )


_TEXT_KEYS = ["visitOrigin", "location", "department", "action", "paymentType", "shipmentType"]
_ALL_KEYS = ["messageId", "timestamp", "visitOrigin", "location", "department", "productId",
             "quantity", "action", "transactionId", "paymentType", "shipmentType"]

DECODED_MESSAGES_SQL = (
    """
WITH j AS (
  SELECT msg_offset, received_at, payload, TRY_CAST(payload AS JSON) AS pj
  FROM event_messages
), jo AS (
  SELECT *, coalesce(json_type(pj) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(pj) = 'OBJECT' THEN pj END AS js
  FROM j
), k AS (
  SELECT *, """
    + ",\n    ".join(
        f"json_type(js, '$.{key}') AS t_{key}, json_extract_string(js, '$.{key}') AS v_{key}"
        for key in _ALL_KEYS
    )
    + """
  FROM jo
), c AS (
  SELECT *, is_obj
    AND """
    + "\n    AND ".join(
        [_int_ok(key, "-9223372036854775808", _INT64_MAX) for key in ("messageId", "timestamp", "productId", "transactionId")]
        + [_int_ok("quantity", "-2147483648", "2147483647")]
        + [f"(t_{key} IS NULL OR t_{key} IN ('NULL', 'VARCHAR'))" for key in _TEXT_KEYS]
    )
    + """ AS parsed
  FROM k
), d AS (
  SELECT msg_offset, received_at, payload, parsed,
    """
    + ",\n    ".join(
        f"CASE WHEN parsed THEN TRY_CAST(v_{key} AS {'INTEGER' if key == 'quantity' else 'BIGINT' if key in ('messageId', 'timestamp', 'productId', 'transactionId') else 'VARCHAR'}) END AS \"{key}\""
        for key in _ALL_KEYS
    )
    + """
  FROM c
)
SELECT *,
  CASE
    WHEN payload IS NULL OR length(payload) = 0 THEN 'empty_payload'
    WHEN NOT parsed THEN 'malformed_json'
    WHEN "timestamp" IS NULL THEN 'missing_timestamp'
    WHEN "timestamp" < 0 OR "timestamp" >= 95617584000000 THEN 'timestamp_out_of_range'
    WHEN location IS NULL THEN 'missing_location'
    WHEN "productId" NOT BETWEEN -2147483648 AND 2147483647 THEN 'product_id_overflow'
  END AS reason
FROM d
"""
)

PAYLOAD_REJECTS_SQL = f"""
SELECT msg_offset, received_at, payload, reason
FROM ({DECODED_MESSAGES_SQL}) m WHERE reason IS NOT NULL
"""

REJECT_SUMMARY_SQL = f"""
SELECT timezone('UTC', received_at)::DATE AS received_date, reason, count(*)::BIGINT AS messages
FROM ({DECODED_MESSAGES_SQL}) m WHERE reason IS NOT NULL
GROUP BY ALL
"""

JSON_DECODE_SQL = f"""
SELECT msg_offset, parsed, "messageId", "timestamp", "visitOrigin", location, department,
       "productId", quantity, action, "transactionId", "paymentType", "shipmentType"
FROM ({DECODED_MESSAGES_SQL}) m
"""

_EVENT_ID = """(
  substr(h, 8, 8) || '-' || substr(h, 4, 4) || '-1' || substr(h, 1, 3) || '-8'
  || substr(x, 1, 3) || '-' || substr(x, 4, 12))"""

EVENT_IDS_SQL = f"""
WITH v AS (
  SELECT msg_offset, lpad(format('{{:x}}', "timestamp" * 10000 + 122192928000000000), 15, '0') AS h,
         md5(payload) AS x
  FROM ({DECODED_MESSAGES_SQL}) m WHERE reason IS NULL
)
SELECT msg_offset, {_EVENT_ID} AS event_id FROM v
"""

RAW_ROWS_FROM_TOPIC_SQL = f"""
WITH v AS (
  SELECT *, make_timestamptz("timestamp" * 1000) AS ts,
         lpad(format('{{:x}}', "timestamp" * 10000 + 122192928000000000), 15, '0') AS h,
         md5(payload) AS x
  FROM ({DECODED_MESSAGES_SQL}) m WHERE reason IS NULL
)
SELECT year(timezone('UTC', ts))::INTEGER AS year, month(timezone('UTC', ts))::INTEGER AS month,
       day(timezone('UTC', ts))::INTEGER AS day, hour(timezone('UTC', ts))::INTEGER AS hour,
       minute(timezone('UTC', ts))::INTEGER AS minutes, {_EVENT_ID} AS event_id,
       "messageId" AS message_id, ts AS "timestamp", "visitOrigin" AS visit_origin, location,
       department, "productId"::INTEGER AS product_id, quantity, action,
       "transactionId" AS transaction_id, "paymentType" AS payment_type,
       "shipmentType" AS shipment_type
FROM v
"""

LIVE_HOUR_VIEW_SQL = f"""
WITH v AS (
  SELECT timezone('UTC', make_timestamptz("timestamp" * 1000)) AS ut, location
  FROM ({DECODED_MESSAGES_SQL}) m WHERE reason IS NULL
)
SELECT year(ut)::INTEGER AS year, month(ut)::INTEGER AS month, day(ut)::INTEGER AS day,
       hour(ut)::INTEGER AS hour, location, count(*)::BIGINT AS count
FROM v GROUP BY ALL
"""


def decode_messages(messages: DataFrame) -> DataFrame:
    """Deliveries with ``parsed``, ``reason`` and typed wire columns added."""
    return wire.with_decoded(messages, "payload")


def payload_rejects(messages: DataFrame) -> DataFrame:
    """Every delivery that cannot be stored, with the first reason that applies."""
    return rejected_deliveries(decode_messages(messages))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected deliveries per UTC arrival day and reason."""
    return (
        rejects.groupBy(utc_date(F.col("received_at")).alias("received_date"), "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def json_decode(messages: DataFrame) -> DataFrame:
    """One row per delivery: msg_offset, parsed and the typed wire fields."""
    decoded = decode_messages(messages)
    return decoded.select("msg_offset", "parsed", *[f.name for f in schemas.WIRE.fields])


def valid_deliveries(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull())


def rejected_deliveries(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: msg_offset, received_at, payload and reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "msg_offset", "received_at", "payload", "reason"
    )


def to_raw_rows(decoded_valid: DataFrame, zone: str = "UTC", *kept: Column) -> DataFrame:
    """Raw table rows (stored column order) of valid decoded deliveries, then the ``kept`` columns."""
    ms = F.col("timestamp")
    parts = calendar.parts_from_ms(ms, zone)
    cols = [parts[c].alias(c) for c in schemas.CALENDAR_COLUMNS]
    cols.append(ids.event_id(calendar.in_range_ms(ms), F.col("payload")).alias("event_id"))
    for wire_key, raw_col in schemas.WIRE_TO_RAW.items():
        c = F.col(wire_key)
        if wire_key == "timestamp":
            c = F.timestamp_millis(calendar.in_range_ms(c))
        elif wire_key == "productId":
            c = c.try_cast("int")
        cols.append(c.alias(raw_col))
    return decoded_valid.select(*cols, *kept)


def event_ids(messages: DataFrame) -> DataFrame:
    """msg_offset and the repeatable event id of each valid delivery."""
    valid = valid_deliveries(decode_messages(messages))
    return valid.select("msg_offset", ids.event_id(F.col("timestamp"), F.col("payload")).alias("event_id"))


def split_deliveries(messages: DataFrame, zone: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """(raw rows of valid deliveries, rejected deliveries with reason)."""
    decoded = decode_messages(messages)
    return to_raw_rows(valid_deliveries(decoded), zone), rejected_deliveries(decoded)
