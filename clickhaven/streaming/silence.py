"""Alerts for regions that fall silent while the topic runs.

A region is silent once nothing valid came from it for some hours. The alert is raised
in the first micro-batch whose newest arrival shows that, and its end is noted when the
region is heard again. From one batch to the next the watch remembers when each region
was last heard and whether an alert is open, so a restart raises none twice.

Only the first and last sign of each region in each hour are compared, which tells
silences of more than an hour and spreads a busy region over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickhaven.operators import ingest
from clickhaven.operators.quality import location_dimension
from clickhaven.streaming.batches import Memory, read_batches, write_batch

QUIET_HOURS = 12
_HOUR = 3_600_000_000  # microseconds, as are all times below
TRIGGER = {"processingTime": "1 minute"}


def _schema(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


_REGIONS = _schema(location=T.StringType(), last=T.LongType(), open=T.BooleanType())
_RAISED = _schema(location=T.StringType(), since=T.LongType())
_ENDED = _schema(location=T.StringType(), since=T.LongType(), until=T.LongType())


def silences(heard: DataFrame, signs: DataFrame, now: int, quiet_hours: int) -> DataFrame:
    """Silences that were open or began, and each region's last sign as one more row that may be silent yet.

    heard: location, last and open, as remembered. signs: location and ``at`` of valid
    deliveries. Gives location, since, until (null for the last row), silent and known,
    which tells that the alert was raised before.
    """
    hours = signs.groupBy("location", F.expr(f"at div {_HOUR}").alias("hour")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    hours = hours.join(heard.select("location"), "location", "left_semi").select("location", "first", "last", F.lit(False).alias("open"))
    line = heard.select("location", F.col("last").alias("first"), "last", "open").unionByName(hours)
    # What is remembered comes before a sign of the same instant.
    until = F.lead("first").over(Window.partitionBy("location").orderBy("first", "last"))
    gaps = line.select("location", F.col("last").alias("since"), until.alias("until"), F.col("open").alias("known"))
    return gaps.withColumn("silent", F.coalesce("until", F.lit(now)) - F.col("since") > quiet_hours * _HOUR)


def start_silence_watch(
    deliveries: DataFrame, locations: DataFrame, alerts_path: str, checkpoint_dir: str, quiet_hours: int = QUIET_HOURS, trigger: dict | None = None
) -> StreamingQuery:
    """Start watching the streaming ``deliveries`` for every region of the list; once a minute by default.

    Micro-batches must come in order of arrival. ``read_alerts`` gives what was raised.
    """
    memory = Memory(f"{checkpoint_dir}/regions", _REGIONS)

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = F.unix_micros("received_at")
        first, now = batch.agg(F.min(arrived), F.max(arrived)).first()
        heard = memory.before(spark, batch_id)
        if now is None:
            memory.keep(heard, batch_id)
            return
        if heard.isEmpty():  # the watch begins
            codes = location_dimension(locations).select(F.col("code").alias("location")).where("location IS NOT NULL").distinct()
            heard = codes.select("location", F.lit(first).alias("last"), F.lit(False).alias("open"))
        signs = ingest.valid_deliveries(ingest.decode_messages(batch)).select("location", arrived.alias("at"))
        found = silences(heard, signs, now, quiet_hours).persist()
        try:
            write_batch(found.where("silent AND NOT known").select("location", "since"), f"{alerts_path}/raised", batch_id)
            write_batch(found.where("silent AND until IS NOT NULL").select("location", "since", "until"), f"{alerts_path}/ended", batch_id)
            last = found.where("until IS NULL")
            memory.keep(last.select("location", F.col("since").alias("last"), F.col("silent").alias("open")).coalesce(1), batch_id)
        finally:
            found.unpersist()

    writer = deliveries.writeStream.foreachBatch(watch).option("checkpointLocation", f"{checkpoint_dir}/query")
    return writer.trigger(**(trigger or TRIGGER)).start()


def read_alerts(spark: SparkSession, alerts_path: str, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """location, silent_since, alert_at and silent_until, which is null while the silence lasts."""
    raised = read_batches(spark, f"{alerts_path}/raised", _RAISED)
    ended = read_batches(spark, f"{alerts_path}/ended", _ENDED)
    return raised.join(ended, ["location", "since"], "left").select(
        "location",
        F.timestamp_micros("since").alias("silent_since"),
        F.timestamp_micros(F.col("since") + quiet_hours * _HOUR).alias("alert_at"),
        F.timestamp_micros("until").alias("silent_until"),
    )
