"""Repair quarantined deliveries and load those that are valid afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickhaven import schemas
from clickhaven.functions import wire
from clickhaven.operators import ingest
from clickhaven.sources.raw_table import BACKFILL, RAW_PARTITION_DEPTHS
from clickhaven.storage import checkpointed
from clickhaven.streaming.batches import read_batches, write_batch

RECOVERED = T.StructType(
    [T.StructField("msg_offset", T.LongType()), T.StructField("reason", T.StringType()), *schemas.RAW.fields]
)
_RECORDED = T.StructType([*RECOVERED.fields, T.StructField("batch", T.LongType())])


def judge_repaired(rejects: DataFrame) -> DataFrame:
    """Rejects decoded again after repair: ``first_reason`` is the old reason, ``reason`` the new one or NULL."""
    repaired = wire.with_repaired(rejects.withColumnRenamed("reason", "first_reason"), "payload", "repaired")
    return wire.with_decoded(repaired, "repaired")


def recover_rejects(
    spark: SparkSession, rejects: DataFrame, raw_path: str, recovered_path: str, quarantine_path: str, depth: str = "day"
) -> DataFrame:
    """Add what can be repaired to the raw table and write the other rejects to a new quarantine.

    The table at ``recovered_path`` records each recovered delivery by its
    offset; those that it already has are not added again. A run stores its rows
    under a batch number of its own, which is taken only once they are recorded:
    a run that follows one that broke off overwrites its rows, if it gets the
    same rejects or more. ``depth`` is that of the raw table. Returns the record.
    """
    judged = checkpointed(judge_repaired(rejects))
    rows = ingest.to_raw_rows(
        ingest.valid_deliveries(judged), "UTC", F.col("msg_offset"), F.col("first_reason").alias("reason")
    )
    recorded = read_batches(spark, recovered_path, _RECORDED)
    last = recorded.agg(F.min("batch")).first()[0]
    number = (BACKFILL if last is None else last) - 1
    rows = checkpointed(rows.join(recorded.select("msg_offset"), "msg_offset", "left_anti").select(*RECOVERED.names))
    write_batch(rows.select(*schemas.RAW_COLUMNS), raw_path, number, *RAW_PARTITION_DEPTHS[depth])
    write_batch(rows, recovered_path, number)
    left = judged.where(F.col("reason").isNotNull())
    left.select("msg_offset", "received_at", "payload", F.col("first_reason").alias("reason")).write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return read_batches(spark, recovered_path, RECOVERED)
