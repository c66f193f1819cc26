"""Declared schemas shared by the batch and streaming paths.

Every table and stream is read with one of these schemas, so no job pays
for schema inference and the batch and live paths agree on types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The topic's captured records: one row per delivery.
MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Wire keys of an event message, in wire order, with their Spark types.
# "timestamp" is epoch milliseconds on the wire.
WIRE = T.StructType(
    [
        T.StructField("messageId", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("visitOrigin", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("productId", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("transactionId", T.LongType()),
        T.StructField("paymentType", T.StringType()),
        T.StructField("shipmentType", T.StringType()),
    ]
)

# Wire key -> raw table column.
WIRE_TO_RAW = {
    "messageId": "message_id",
    "timestamp": "timestamp",
    "visitOrigin": "visit_origin",
    "location": "location",
    "department": "department",
    "productId": "product_id",
    "quantity": "quantity",
    "action": "action",
    "transactionId": "transaction_id",
    "paymentType": "payment_type",
    "shipmentType": "shipment_type",
}

CALENDAR_COLUMNS = ["year", "month", "day", "hour", "minutes"]

# The raw event table in its stored column order.
RAW = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in CALENDAR_COLUMNS]
    + [
        T.StructField("event_id", T.StringType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("visit_origin", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("shipment_type", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW.fields]

# Columns that make two stored rows copies of one delivered event: all
# event fields, not the ingest-made event_id or calendar parts.
EVENT_IDENTITY = [
    "message_id",
    "timestamp",
    "visit_origin",
    "location",
    "department",
    "product_id",
    "quantity",
    "action",
    "transaction_id",
    "payment_type",
    "shipment_type",
]

LOCATIONS = T.StructType(
    [
        T.StructField("upper_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("dept_name", T.StringType()),
    ]
)

# Quarantined deliveries.
REJECTS = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Count views: key columns per grain, finest first.
GRAIN_KEYS = {
    "hour": ["year", "month", "day", "hour", "location"],
    "day": ["year", "month", "day", "location"],
    "month": ["year", "month", "location"],
    "year": ["year", "location"],
}

# How each stored view is partitioned: by its calendar key down to the
# month, so a period read prunes whole directories.
GRAIN_PARTITIONS = {
    "hour": ["year", "month"],
    "day": ["year", "month"],
    "month": ["year"],
    "year": ["year"],
}


def view_schema(grain: str) -> T.StructType:
    """Schema of one stored count view."""
    fields = [
        T.StructField(c, T.StringType() if c == "location" else T.IntegerType())
        for c in GRAIN_KEYS[grain]
    ]
    return T.StructType(fields + [T.StructField("count", T.LongType())])


# The four views as one table, told apart by grain.
ALL_VIEWS = T.StructType(
    [
        T.StructField("grain", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
