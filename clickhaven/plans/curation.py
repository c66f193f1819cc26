"""A clean event table for analysis, and the rows that cannot be part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickhaven import schemas
from clickhaven.functions import calendar, masking, text
from clickhaven.operators import quality, redelivery
from clickhaven.storage import checkpointed

CURATED = T.StructType([*schemas.RAW.fields, T.StructField("region_name", T.StringType())])
# How producers write a missing text.
MISSING = "null"
UNKNOWN_LOCATION = "unknown_location"
LOST_TIME = "lost_time"


def curated_events(raw: DataFrame, locations: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per event in the columns of ``CURATED``, then ``reason``: why it can't be used, or NULL.

    Rows with a reason keep their stored location. An event without a time
    was stored at the start of 1970.
    """
    regions = (
        quality.location_dimension(locations)
        .groupBy("code")
        .agg(F.min("name").alias("region_name"))
    )
    events = quality.with_implied_department(redelivery.dedup_raw(raw), departments)
    events = events.join(regions, text.clean_code(F.col("location")) == F.col("code"), "left")
    reason = F.when(F.col("code").isNull(), F.lit(UNKNOWN_LOCATION)).when(
        F.unix_micros("timestamp") == 0, F.lit(LOST_TIME)
    )
    quantity, payment, shipment = masking.mask_columns(
        F.col("action"), F.col("quantity"), F.col("payment_type"), F.col("shipment_type")
    )
    clean = calendar.parts_from_ts(F.col("timestamp"), "UTC") | {
        "visit_origin": F.when(~F.col("visit_origin").eqNullSafe(MISSING), F.col("visit_origin")),
        "location": F.coalesce("code", "location"),
        "department": F.when(F.col("department") == MISSING, F.col("implied_department")).otherwise(F.col("department")),
        "quantity": quantity,
        "payment_type": payment,
        "shipment_type": shipment,
    }
    return events.select(*[clean.get(c, F.col(c)).alias(c) for c in CURATED.names], reason.alias("reason"))


def store_curated(
    spark: SparkSession, raw: DataFrame, locations: DataFrame, departments: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write the clean rows and, apart from them, the others with their reason; returns the clean table."""
    judged = checkpointed(curated_events(raw, locations, departments))
    clean = judged.where(F.col("reason").isNull()).drop("reason")
    clean.repartitionByRange("year", "month", "event_id").write.partitionBy("year", "month").parquet(clean_path)
    judged.where(F.col("reason").isNotNull()).write.parquet(quarantine_path)
    return spark.read.schema(CURATED).parquet(clean_path).select(*CURATED.names)
