"""Deliveries that arrive far behind the newest event time already seen.

"Newest so far" is a running maximum over the whole topic in arrival order,
a scan that a window without partitions would run in one task. It is
computed as a distributed prefix scan instead:

1. range-partition the valid deliveries by (received_at, msg_offset) and
   sort each partition, materialised once with ``checkpoint`` so every later
   step sees the same partitions;
2. take each partition's largest event time (one row per partition);
3. the carry of a partition is the largest event time of all partitions
   before it (a scan over one number per partition);
4. each partition then runs its own vectorised running maximum, seeded with
   its carry, in ``mapInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickhaven.storage import checkpointed

from clickhaven.operators.ingest import DECODED_MESSAGES_SQL

LATE_BEHIND_MS = 7_200_000

LATE_MESSAGES_SQL = f"""
WITH v AS (
  SELECT msg_offset, received_at, "timestamp" AS ms
  FROM ({DECODED_MESSAGES_SQL}) m WHERE reason IS NULL
), w AS (
  SELECT *, max(ms) OVER (ORDER BY received_at, msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM v
)
SELECT msg_offset, received_at, make_timestamptz(ms * 1000) AS event_time, newest - ms AS behind_ms
FROM w WHERE newest - ms > 7200000
"""
_NONE = np.iinfo(np.int64).min

LATE_OUTPUT = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_us", T.LongType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("behind_ms", T.LongType()),
    ]
)


def _late_in_partition(carry: dict[int, int], threshold_ms: int):
    def run(batches):
        newest = None
        for pdf in batches:
            if pdf.empty:
                continue
            if newest is None:
                newest = carry.get(int(pdf["_part"].iloc[0]), _NONE)
            ts = pdf["event_ms"].to_numpy(dtype=np.int64)
            before = np.empty_like(ts)
            before[0] = newest
            if len(ts) > 1:
                before[1:] = np.maximum.accumulate(ts[:-1])
                before[1:] = np.maximum(before[1:], newest)
            newest = max(newest, int(ts.max()))
            seen = before != _NONE
            behind = np.where(seen, before - ts, 0)
            late = seen & (behind > threshold_ms)
            if late.any():
                yield pd.DataFrame(
                    {
                        "msg_offset": pdf["msg_offset"].to_numpy()[late],
                        "received_us": pdf["received_us"].to_numpy()[late],
                        "event_ms": ts[late],
                        "behind_ms": behind[late],
                    }
                )

    return run


def late_deliveries(
    valid: DataFrame,
    threshold_ms: int = LATE_BEHIND_MS,
    partitions: int | None = None,
) -> DataFrame:
    """Valid deliveries whose event time is more than ``threshold_ms`` behind the newest seen before.

    ``valid`` holds msg_offset, received_at and event_ms (epoch ms of the
    event). Order is (received_at, msg_offset); the first delivery is never late.
    """
    # Instants travel as microseconds: pandas would read them in the session's zone.
    # Ranges are found by sampling, so the rows are stored first and decoded only once.
    rows = checkpointed(
        valid.select("msg_offset", F.unix_micros("received_at").alias("received_us"), F.col("event_ms").cast("long").alias("event_ms"))
    )
    # Without an explicit count, adaptive execution sizes the range partitions;
    # it only merges neighbouring ranges, so partition ids keep arrival order.
    if partitions:
        rows = rows.repartitionByRange(partitions, "received_us", "msg_offset")
    else:
        rows = rows.repartitionByRange("received_us", "msg_offset")
    ranged = (
        rows.sortWithinPartitions("received_us", "msg_offset")
        .withColumn("_part", F.spark_partition_id())
    )
    ordered = checkpointed(ranged)
    block = ordered.groupBy("_part").agg(F.max("event_ms").alias("block_max"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, not by the data.
    carry_rows = block.select("_part", F.max("block_max").over(before).alias("carry")).collect()
    carry = {int(r["_part"]): int(r["carry"]) for r in carry_rows if r["carry"] is not None}
    late = ordered.mapInPandas(_late_in_partition(carry, threshold_ms), LATE_OUTPUT)
    return late.select("msg_offset", F.timestamp_micros("received_us").alias("received_at"), "event_ms", "behind_ms")
