"""Continuous raw ingest: topic stream -> raw table and quarantine.

Every micro-batch is decoded once. Valid rows go to the raw table, partitioned by
calendar parts, and rejected deliveries (msg_offset, received_at, payload, reason) to
the quarantine. Both lie in folders of their own for each batch, so a batch that is
repeated after a stop overwrites its rows: none is lost or stored twice. Valid rows
plus rejects equal the deliveries read.

``start_exactly_once_ingest`` also leaves out redelivered copies and counts what it
stored. It compares a delivery with those of the day before by the digest of its
payload, so it needs no payload older than that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickhaven import schemas
from clickhaven.operators import counts, ingest
from clickhaven.sources.raw_table import RAW_PARTITION_DEPTHS
from clickhaven.storage import persisted_merged
from clickhaven.streaming.batches import Memory, read_batches, write_batch

DEFAULT_TRIGGER = {"processingTime": "1 second"}
#: How long a payload is remembered after its last delivery.
REMEMBERED_HOURS = 24

STORED_ONCE = T.StructType([T.StructField("msg_offset", T.LongType()), *schemas.RAW.fields])
_PAYLOADS = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("received_at", T.TimestampType())])


def _decoded_once(batch: DataFrame, zone: str) -> DataFrame:
    """Raw rows of all deliveries with msg_offset, received_at and reason; only rejected ones keep their payload."""
    payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    digest = F.when(F.col("reason").isNull(), F.unhex(F.sha2(F.col("payload").cast("binary"), 256))).alias("digest")
    decoded = ingest.decode_messages(batch)
    return ingest.to_raw_rows(decoded, zone, F.col("msg_offset"), F.col("received_at"), payload, F.col("reason"), digest)


def _start(deliveries: DataFrame, store: Callable[[DataFrame, int], None], checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    writer = deliveries.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def start_stream_ingest(
    deliveries: DataFrame,
    raw_path: str,
    rejects_path: str,
    checkpoint_dir: str,
    zone: str = "UTC",
    depth: str = "day",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start ingesting the streaming ``deliveries``; every second by default."""

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = _decoded_once(batch, zone).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(ingest.valid_deliveries(rows).select(*schemas.RAW_COLUMNS), raw_path, batch_id, *RAW_PARTITION_DEPTHS[depth])
            write_batch(ingest.rejected_deliveries(rows), rejects_path, batch_id)
        finally:
            rows.unpersist()

    return _start(deliveries, store, checkpoint_dir, trigger)


def without_copies(rows: DataFrame, remembered: DataFrame, hours: int = REMEMBERED_HOURS) -> DataFrame:
    """``rows`` and the ``remembered`` payloads, with ``copy``: whether the same payload arrived at most ``hours`` before.

    ``last`` tells whether it doesn't arrive again among them.
    rows: digest, received_at, msg_offset and more; without a digest a row is no copy.
    Remembered payloads have no other columns.
    """
    # Rows without a digest are spread by their offset, so they never meet in one task.
    key = F.coalesce("digest", F.concat(F.lit("offset "), F.col("msg_offset").cast("string")).cast("binary"))
    arrivals = Window.partitionBy(key).orderBy("received_at", F.col("msg_offset").asc_nulls_first())
    since = F.unix_micros("received_at") - F.unix_micros(F.lag("received_at").over(arrivals))
    copy = F.col("digest").isNotNull() & F.coalesce(since <= hours * 3_600_000_000, F.lit(False))
    last = F.lead(F.lit(True)).over(arrivals).isNull()
    return rows.unionByName(remembered, allowMissingColumns=True).withColumns({"copy": copy, "last": last})


def start_exactly_once_ingest(
    deliveries: DataFrame,
    raw_path: str,
    rejects_path: str,
    counts_path: str,
    checkpoint_dir: str,
    remembered_hours: int = REMEMBERED_HOURS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start an ingest that stores each event once, with its msg_offset, and keeps hourly counts of what it stored.

    A delivery is a copy if its payload arrived at most ``remembered_hours`` before,
    as a copy or not. Micro-batches must come in order of arrival. Each one rewrites
    the digests of that time, so on a large topic let the trigger wait for some minutes.
    """
    memory = Memory(f"{checkpoint_dir}/payloads", _PAYLOADS)

    def store(batch: DataFrame, batch_id: int) -> None:
        before = memory.before(batch.sparkSession, batch_id)
        rows = persisted_merged(without_copies(_decoded_once(batch, "UTC"), before, remembered_hours))
        try:
            fresh = rows.where("reason IS NULL AND NOT copy AND msg_offset IS NOT NULL")
            write_batch(fresh.select(*STORED_ONCE.names), raw_path, batch_id, *RAW_PARTITION_DEPTHS["day"])
            write_batch(ingest.rejected_deliveries(rows), rejects_path, batch_id)
            write_batch(counts.location_counts(fresh, "hour"), counts_path, batch_id)
            newest = rows.agg(F.max("received_at")).first()[0]
            last = rows.where("digest IS NOT NULL AND last")
            memory.keep(last.where(F.col("received_at") >= F.lit(newest).cast("timestamp") - F.make_dt_interval(hours=F.lit(remembered_hours))), batch_id)
        finally:
            rows.unpersist()

    return _start(deliveries, store, f"{checkpoint_dir}/query", trigger)


def start_live_counts(
    deliveries: DataFrame, counts_path: str, rejects_path: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start counting valid deliveries per hour and location, and quarantining the others; no raw rows are stored."""
    kept = [*(f.name for f in schemas.view_schema("hour") if f.name != "count"), *schemas.REJECTS.names]

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = _decoded_once(batch, "UTC").select(*kept).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(counts.location_counts(ingest.valid_deliveries(rows), "hour"), counts_path, batch_id)
            write_batch(ingest.rejected_deliveries(rows), rejects_path, batch_id)
        finally:
            rows.unpersist()

    return _start(deliveries, store, checkpoint_dir, trigger)


def read_live_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The hourly view of stored events: the micro-batches' counts added up."""
    schema = schemas.view_schema("hour")
    keys = [f.name for f in schema.fields if f.name != "count"]
    return read_batches(spark, counts_path, schema).groupBy(*keys).agg(F.sum("count").alias("count"))
