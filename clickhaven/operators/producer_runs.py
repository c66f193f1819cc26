"""What each run of the producer sent, and how much of it never became a usable event.

The producer numbers its messages from 1 and starts again after a restart, so in order
of its clock a number that does not rise begins a run. That order spans the whole topic:
events are dealt to tasks by ranges of it, each task adds up the stretches between
restarts within its range, and one row for each range tells how many runs began before it
and whether its first stretch goes on with the run of the range before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickhaven.functions.ids import TICKS_PER_MS, UUID_EPOCH_OFFSET_TICKS
from clickhaven.operators.ingest import DECODED_MESSAGES_SQL
from clickhaven.storage import checkpointed

PRODUCER_RUN_GAPS_SQL = f"""
WITH e AS (
  SELECT DISTINCT payload, "messageId" AS id,
         ("transactionId"::HUGEINT - (("transactionId" % 10000) + 10000) % 10000)::HUGEINT // 10000 - 12219292800000 AS ms
  FROM ({DECODED_MESSAGES_SQL}) m
  WHERE reason IS NULL AND "messageId" IS NOT NULL AND "transactionId" IS NOT NULL
), marked AS (
  SELECT *, coalesce(id <= lag(id) OVER (ORDER BY ms, id), true)::INTEGER AS begins FROM e
), numbered AS (
  SELECT *, sum(begins) OVER (ORDER BY ms, id, payload ROWS UNBOUNDED PRECEDING)::BIGINT AS run FROM marked
)
SELECT run, min(ms)::BIGINT AS started_ms, max(ms)::BIGINT AS ended_ms, max(id) AS last_message_id,
       count(*)::BIGINT AS received, (max(id) - count(*))::BIGINT AS missing
FROM numbered GROUP BY run
"""

_STRETCHES = "part int, piece long, restarts long, first_id long, last_id long, started_ms long, ended_ms long, received long"


def _stretches(batches):
    """Stretches between restarts in one range; ``restarts`` counts those before a stretch within the range.

    A stretch that spans batches comes in pieces.
    """
    piece, restarts, last = 0, 0, None
    for events in batches:
        if events.empty:
            continue
        ids, clocks = events["message_id"].to_numpy(), events["clock_ms"].to_numpy()
        goes_back = np.concatenate([[last is not None and ids[0] <= last], ids[1:] <= ids[:-1]])
        firsts = np.flatnonzero(np.concatenate([[True], goes_back[1:]]))
        lasts = np.append(firsts[1:], len(ids)) - 1
        yield pd.DataFrame(
            {
                "part": events["part"].iloc[0],
                "piece": piece + np.arange(len(firsts)),
                "restarts": restarts + np.cumsum(goes_back)[firsts],
                "first_id": ids[firsts],
                "last_id": ids[lasts],
                "started_ms": clocks[firsts],
                "ended_ms": clocks[lasts],
                "received": lasts - firsts + 1,
            }
        )
        piece, restarts, last = piece + len(firsts), restarts + int(goes_back.sum()), ids[-1]


def producer_run_gaps(valid: DataFrame, partitions: int | None = None) -> DataFrame:
    """run, started_ms, ended_ms, last_message_id, received and missing of each producer run.

    ``valid`` holds payload, messageId and transactionId of valid deliveries. Equal
    payloads are one event; those without either number are left out. ``partitions``
    fixes the number of ranges, which adaptive execution chooses otherwise.
    """
    # Rounded down without leaving 64 bits, whatever number was sent; the offset is a whole number of milliseconds.
    below = F.when(F.col("transactionId") % TICKS_PER_MS < 0, 1).otherwise(0)
    clock = F.expr(f"transactionId div {TICKS_PER_MS}") - below - UUID_EPOCH_OFFSET_TICKS // TICKS_PER_MS
    events = valid.where("messageId IS NOT NULL AND transactionId IS NOT NULL").select(
        F.col("messageId").alias("message_id"),
        clock.alias("clock_ms"),
        F.unhex(F.sha2(F.col("payload").cast("binary"), 256)).alias("digest"),
    ).distinct()
    # The digest spreads events of one clock and number, each of which is a run of its own.
    order = ["clock_ms", "message_id", "digest"]
    ranged = events.repartitionByRange(partitions, *order) if partitions else events.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).select("message_id", "clock_ms", F.spark_partition_id().alias("part"))
    stretches = checkpointed(ranged.mapInPandas(_stretches, _STRETCHES))

    ranges = stretches.groupBy("part").agg(
        F.min_by("first_id", "piece").alias("first_id"),
        F.max_by("last_id", "piece").alias("last_id"),
        F.max("restarts").alias("restarts"),
    )
    # One row for each range, so these windows without a partition stay small.
    before = Window.orderBy("part")
    begins = F.coalesce(F.col("first_id") <= F.lag("last_id").over(before), F.lit(True)).cast("long")
    ranges = ranges.withColumn("begun", F.col("restarts") + begins)
    first_run = F.sum("begun").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("restarts")
    runs = stretches.join(ranges.select("part", first_run.alias("first_run")), "part")
    return (
        runs.groupBy((F.col("first_run") + F.col("restarts")).alias("run"))
        .agg(
            F.min("started_ms").alias("started_ms"),
            F.max("ended_ms").alias("ended_ms"),
            F.max("last_id").alias("last_message_id"),
            F.sum("received").alias("received"),
        )
        .withColumn("missing", F.col("last_message_id") - F.col("received"))
    )
