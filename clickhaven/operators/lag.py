"""Ingest lag: how long stored events took from occurrence to storage.

The ingest instant of a row is the clock of its version-1 event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.functions import calendar, ids
from clickhaven.operators.quantile import kth_smallest
from clickhaven.storage import new_run_dir

LATE_THRESHOLD_MS = 7_200_000
# Relative accuracy of approximate quantiles: rank error at most rows / accuracy.
APPROX_ACCURACY = 10_000

_TICKS = """
((('x' || substr(event_id, 15, 4))::BIT::BIGINT & 4095) << 48)
| (('x' || substr(event_id, 10, 4))::BIT::BIGINT << 32)
| ('x' || substr(event_id, 1, 8))::BIT::BIGINT
"""

LATE_RAW_ROWS_SQL = f"""
WITH t AS (
  SELECT event_id, "timestamp", (({_TICKS}) - 122192928000000000) // 10000 AS ims FROM raw_events
)
SELECT event_id, "timestamp", make_timestamptz(ims * 1000) AS ingested_at,
       ims - epoch_us("timestamp") // 1000 AS lag_ms
FROM t
WHERE ims - epoch_us("timestamp") // 1000 > 7200000
"""

INGEST_LAG_BY_DAY_SQL = f"""
WITH t AS (
  SELECT timezone('UTC', "timestamp")::DATE AS event_date,
         ((({_TICKS}) - 122192928000000000) // 10000) - epoch_us("timestamp") // 1000 AS lag_ms
  FROM raw_events
)
SELECT event_date, count(*)::BIGINT AS rows, min(lag_ms) AS min_lag_ms,
       quantile_disc(lag_ms, 0.5) AS median_lag_ms, max(lag_ms) AS max_lag_ms
FROM t GROUP BY event_date
"""


def with_lag(raw: DataFrame) -> DataFrame:
    """Adds ``ingested_ms`` and ``lag_ms`` (ingest instant minus event time)."""
    ims = ids.ingested_ms(F.col("event_id"))
    return raw.withColumn("ingested_ms", ims).withColumn(
        "lag_ms", F.col("ingested_ms") - F.unix_millis(F.col("timestamp"))
    )


def late_raw_rows(raw: DataFrame, threshold_ms: int = LATE_THRESHOLD_MS) -> DataFrame:
    """Rows stored more than ``threshold_ms`` after their event time."""
    lagged = with_lag(raw.select("event_id", "timestamp"))
    return lagged.filter(F.col("lag_ms") > threshold_ms).select(
        "event_id", "timestamp", F.timestamp_millis("ingested_ms").alias("ingested_at"), "lag_ms"
    )


def ingest_lag_by_day(raw: DataFrame) -> DataFrame:
    """Per UTC event date: rows, min, lower median and max lag in ms (all exact)."""
    lagged = with_lag(raw.select("event_id", "timestamp")).select(
        calendar.utc_date(F.col("timestamp")).alias("event_date"), "lag_ms"
    )
    # The median takes several passes: over dates and lags alone, not over the raw table.
    path = f"{new_run_dir(raw.sparkSession, 'ingest-lag')}/lags"
    lagged.write.parquet(path)
    lagged = raw.sparkSession.read.parquet(path)
    stats = lagged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    # Lower median: the value at position ceil(rows / 2).
    ranks = stats.select("event_date", F.call_function("div", F.col("rows") + 1, F.lit(2)).alias("k"))
    median = kth_smallest(lagged, ["event_date"], "lag_ms", ranks)
    return stats.join(median.withColumnRenamed("value", "median_lag_ms"), "event_date").select(
        "event_date", "rows", "min_lag_ms", "median_lag_ms", "max_lag_ms"
    )


def ingest_lag_quantiles_approx(raw: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per location: exact row count and approximate p50, p90, p99 lag.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks; each returned value's rank is within
    rows / ``accuracy`` of the exact rank.
    """
    lagged = with_lag(raw.select("event_id", "timestamp", "location"))
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return lagged.groupBy("location").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "location",
        "rows",
        F.col("q")[0].alias("p50_lag_ms"),
        F.col("q")[1].alias("p90_lag_ms"),
        F.col("q")[2].alias("p99_lag_ms"),
    )
