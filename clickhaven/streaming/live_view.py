"""The live hourly view: running event counts per location per UTC hour.

Valid deliveries are counted per one-hour event-time window and location
by Structured Streaming's stateful aggregation in update mode: every
micro-batch emits the new running totals of the keys it touched, and
``foreachBatch`` upserts them into the stored hourly view. Totals are
absolute, so replaying a micro-batch after a failure rewrites the same
values; the checkpoint restores both offsets and counts after a stop.

Without a watermark late events are always accepted and state grows with
the number of (hour, location) keys; with one, state is bounded and events
later than the watermark are dropped (the batch refresh still counts them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickhaven.functions import calendar
from clickhaven.operators import ingest
from clickhaven.sources.views import upsert_view

LIVE_TRIGGER = {"processingTime": "500 milliseconds"}
HOUR_WINDOW = "1 hour"


def hourly_window_counts(deliveries: DataFrame, watermark: str | None = None) -> DataFrame:
    """Counts of valid deliveries per (1-hour event-time window, location)."""
    valid = ingest.valid_deliveries(ingest.decode_messages(deliveries)).select(
        F.timestamp_millis(calendar.in_range_ms(F.col("timestamp"))).alias("event_time"), "location"
    )
    if watermark:
        valid = valid.withWatermark("event_time", watermark)
    return valid.groupBy(F.window("event_time", HOUR_WINDOW), "location").agg(
        F.count(F.lit(1)).alias("count")
    )


def window_rows_to_view(counts: DataFrame) -> DataFrame:
    """Window counts as hourly view rows (UTC calendar parts of the window start)."""
    parts = calendar.parts_from_ts(F.col("window.start"), "UTC", minutes=False)
    return counts.select(*[v.alias(k) for k, v in parts.items()], "location", "count")


def _upsert_batch(view_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        rows = window_rows_to_view(batch).persist()
        try:
            upsert_view(batch.sparkSession, view_path, rows, "hour")
        finally:
            rows.unpersist()

    return run


def start_live_hour_view(
    deliveries: DataFrame,
    view_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    watermark: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the live view over streaming ``deliveries``; every 500 ms by default.

    ``state_partitions`` sets how many partitions hold the aggregation state
    (default: one for each core). It takes effect at the first start of
    a checkpoint; a restart keeps the recorded number.
    """
    spark = deliveries.sparkSession
    counts = hourly_window_counts(deliveries, watermark)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_upsert_batch(view_path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or LIVE_TRIGGER))
    )
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    # The stream copies the session's settings when it starts.
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


# Per-batch counts as stored: one folder per batch id.
BATCH_COUNTS = T.StructType(
    [T.StructField("batch_id", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in ("year", "month", "day", "hour")]
    + [T.StructField("location", T.StringType()), T.StructField("count", T.LongType())]
)


def _append_batch_counts(path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        valid = ingest.valid_deliveries(ingest.decode_messages(batch))
        parts = calendar.parts_from_ms(F.col("timestamp"), "UTC", minutes=False)
        counts = (
            valid.select(*[v.alias(k) for k, v in parts.items()], "location")
            .groupBy("year", "month", "day", "hour", "location")
            .agg(F.count(F.lit(1)).alias("count"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        # One folder per batch, overwritten on replay: a retried batch is not added twice.
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id"
        ).parquet(path)

    return run


def start_microbatch_counts(
    deliveries: DataFrame,
    path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-micro-batch hourly counts (no state across batches), kept per batch id."""
    return (
        deliveries.writeStream.foreachBatch(_append_batch_counts(path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )
