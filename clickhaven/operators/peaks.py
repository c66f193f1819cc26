"""Busiest stretches of time, wherever they start.

An event opens a stretch that holds all events of its location in the time after it.
Events are dealt to blocks as long as a stretch: those that open stretches in a block
are ranked with the events of that block and the next, which hold every stretch's end.
No task needs more of a busy location than two blocks, and events of one instant are
counted before they are sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickhaven import schemas

BUSIEST_60_MINUTES_SQL = """
WITH distinct_events AS (
  SELECT DISTINCT message_id, "timestamp", visit_origin, location, department, product_id, quantity,
         action, transaction_id, payment_type, shipment_type
  FROM raw_events WHERE epoch_us("timestamp") <> 0
), stretches AS (
  SELECT location, "timestamp" AS window_start, count(*) OVER (
    PARTITION BY location ORDER BY epoch_us("timestamp") RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS events
  FROM distinct_events
)
SELECT location, min(window_start) AS window_start, events::BIGINT AS events
FROM stretches s
WHERE events = (SELECT max(events) FROM stretches t WHERE t.location IS NOT DISTINCT FROM s.location)
GROUP BY location, events
"""


def busiest_stretch(raw: DataFrame, minutes: int = 60) -> DataFrame:
    """location, window_start and events of each location's busiest stretch of so many minutes, the earliest if several are.

    Copies of an event count once. Events whose time was lost (the epoch) don't count.
    """
    length = minutes * 60_000_000
    events = raw.select(*schemas.EVENT_IDENTITY).distinct()
    at = F.unix_micros("timestamp").alias("at")
    instants = events.select("location", at).where("at <> 0").groupBy("location", "at").agg(F.count(F.lit(1)).alias("n"))
    block = F.expr(f"(at - pmod(at, {length})) div {length}")
    # Each instant opens a stretch in its own block and may end one of the block before.
    dealt = instants.select("location", "at", "n", F.explode(F.array(F.lit(True), F.lit(False))).alias("opens"))
    dealt = dealt.withColumn("block", block - F.when(F.col("opens"), 0).otherwise(1))
    stretch = Window.partitionBy("location", "block").orderBy("at").rangeBetween(0, length - 1)
    counted = dealt.withColumn("events", F.sum("n").over(stretch)).where("opens")
    best = F.max(F.struct("events", (-F.col("at")).alias("earlier"))).alias("best")
    found = counted.groupBy("location").agg(best)
    return found.select("location", F.timestamp_micros(-F.col("best.earlier")).alias("window_start"), F.col("best.events").alias("events"))
