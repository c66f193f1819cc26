"""Repeatable synthetic shop events of any size, following the producer's rules.

Ids come from ``spark.range`` (batch) or Spark's rate source (the
streaming producer); every random choice is a hash of (seed, field, id)
reduced modulo the size of its domain, so an id always gives the same event
and the same parameters give the same rows under any partitioning. Regions and departments come
from the reference lists, indexed once and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickhaven.functions import ids as ids_mod
from clickhaven.functions import masking, text, wire

# Value domains the producer draws from.
VISIT_ORIGINS = [
    "mobile", "mobile ad", "website", "website ad", "email ad", "text message ad",
    "voice assistant", "smart speaker",
]
ACTIONS = ["click product", "click ad", "save for later", "purchase", "add to cart"]
PAYMENT_TYPES = ["credit card", "gift card", "e-wallet", "pay later"]
SHIPMENT_TYPES = ["shipment", "pickup"]
QUANTITY_VALUES = 20  # quantity is 0..19
PRODUCT_OFFSETS = 4998  # productId is the department's base id + 0..4997

DEFAULT_ROWS = 1_000_000
DEFAULT_START_MS = 1_735_689_600_000  # 2025-01-01 00:00 UTC
DEFAULT_STEP_MS = 1_000


def _draw(seed: int, field: str, row_id: Column, size: int | Column) -> Column:
    """A uniform draw in [0, size) fixed by (seed, field, id)."""
    size_col = size if isinstance(size, Column) else F.lit(size)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row_id), size_col.cast("long")).cast("int")


def _pick(values: list[str], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), draw + 1)


def _indexed(df: DataFrame, order_col: str) -> DataFrame:
    # Reference lists are small and fixed; number them in a stable order.
    return df.withColumn("idx", (F.row_number().over(Window.orderBy(order_col)) - 1).cast("int"))


def events_for_ids(
    ids: DataFrame,
    locations: DataFrame,
    departments: DataFrame,
    seed: int = 0,
    start_ms: int = DEFAULT_START_MS,
    step_ms: int = DEFAULT_STEP_MS,
) -> DataFrame:
    """Wire-shaped events for the ids in column ``id`` (a batch or a streaming DataFrame).

    Every field depends only on (seed, id) and the reference lists, so an id
    always gives the same event, whoever generates it and however rows are
    partitioned.
    """
    codes = _indexed(
        locations.select(text.strip_space(F.col("code")).alias("code")).distinct(), "code"
    )
    depts = _indexed(departments.select("dept_id", "dept_name"), "dept_id")
    n_codes = codes.count()
    n_depts = depts.count()

    rid = F.col("id")
    base = ids.select(
        rid.alias("messageId"),
        (F.lit(start_ms).cast("long") + (rid - 1) * F.lit(step_ms)).alias("timestamp"),
        _pick(VISIT_ORIGINS, _draw(seed, "visitOrigin", rid, len(VISIT_ORIGINS))).alias("visitOrigin"),
        _draw(seed, "location", rid, n_codes).alias("loc_idx"),
        _draw(seed, "department", rid, n_depts).alias("dept_idx"),
        _draw(seed, "productId", rid, PRODUCT_OFFSETS).alias("product_offset"),
        _draw(seed, "quantity", rid, QUANTITY_VALUES).alias("quantity"),
        _pick(ACTIONS, _draw(seed, "action", rid, len(ACTIONS))).alias("action"),
        _pick(PAYMENT_TYPES, _draw(seed, "paymentType", rid, len(PAYMENT_TYPES))).alias("paymentType"),
        _pick(SHIPMENT_TYPES, _draw(seed, "shipmentType", rid, len(SHIPMENT_TYPES))).alias("shipmentType"),
    )
    with_loc = base.join(codes.select(F.col("idx").alias("loc_idx"), "code"), "loc_idx")
    with_dept = with_loc.join(depts.select(F.col("idx").alias("dept_idx"), "dept_id", "dept_name"), "dept_idx")
    q, pay, ship = masking.mask_columns(
        F.col("action"), F.col("quantity"), F.col("paymentType"), F.col("shipmentType")
    )
    return with_dept.select(
        "messageId",
        "timestamp",
        "visitOrigin",
        F.col("code").alias("location"),
        F.col("dept_name").alias("department"),
        (F.col("dept_id").cast("long") + F.col("product_offset")).alias("productId"),
        q.alias("quantity"),
        "action",
        ids_mod.transaction_id(F.col("timestamp"), F.col("messageId")).alias("transactionId"),
        pay.alias("paymentType"),
        ship.alias("shipmentType"),
    )


def synthetic_events(
    spark: SparkSession,
    locations: DataFrame,
    departments: DataFrame,
    n: int = DEFAULT_ROWS,
    seed: int = 0,
    start_ms: int = DEFAULT_START_MS,
    step_ms: int = DEFAULT_STEP_MS,
    partitions: int | None = None,
) -> DataFrame:
    """n events with messageId 1..n in wire columns (timestamp as epoch ms)."""
    rows = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    return events_for_ids(rows, locations, departments, seed, start_ms, step_ms)


def encode_wire(events: DataFrame) -> DataFrame:
    """messageId and the JSON payload of wire-shaped events."""
    values = {c: F.col(c) for c in events.columns if c != "payload"}
    return events.select("messageId", wire.encode_event(values).alias("payload"))
