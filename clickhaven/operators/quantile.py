"""Exact k-th smallest value per group without gathering a large group in one task.

A group with at most ``finish_rows`` candidate values is finished by ranking
its values with a window (bounded work per task). A larger group is first
narrowed by histogram passes: each pass counts the group's candidate values
in ``buckets`` equal-width buckets of its current value range (a hash
aggregation with partial aggregation, so even a group holding a third of
all rows is pre-counted in every task), picks the bucket holding the wanted
rank and keeps only the values inside it. The range shrinks by the bucket
factor each pass, so any 64-bit range needs at most ceil(64 / log2(buckets))
passes, and most data needs one.

Per-pass state is small (one row per group, one row per non-empty bucket)
and is written to the work folder, which cuts the lineage between passes.
Per-row arithmetic stays in 64-bit integers without overflow for any range;
range updates on the per-group state use exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickhaven.storage import new_run_dir

DEFAULT_BUCKETS = 65_536
DEFAULT_FINISH_ROWS = 200_000
_WIDE = "decimal(38,0)"


def _floor_div(x: Column, d: Column) -> Column:
    # Floor division of longs by a positive long, from truncating div and remainder.
    q = F.call_function("div", x, d)
    return q - F.when((x % d != 0) & (x < 0), F.lit(1)).otherwise(F.lit(0))


def _bucket(v: Column, lo: Column, w: Column) -> Column:
    """floor((v - lo) / w) for lo <= v, without forming v - lo."""
    carry = F.when(F.pmod(v, w) < F.pmod(lo, w), F.lit(1)).otherwise(F.lit(0))
    return _floor_div(v, w) - _floor_div(lo, w) - carry


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _finish_by_rank(cand: DataFrame, groups: DataFrame, group_cols: list[str]) -> DataFrame:
    """k-th value of groups whose candidates are few: rank them within the group."""
    scoped = cand.join(groups.select(*group_cols, "lo", "hi", "k"), group_cols, "inner").filter(
        F.col("v").between(F.col("lo"), F.col("hi"))
    )
    rn = F.row_number().over(Window.partitionBy(*group_cols).orderBy("v"))
    return scoped.withColumn("rn", rn).filter(F.col("rn") == F.col("k")).select(*group_cols, F.col("v").alias("value"))


def kth_smallest(
    values: DataFrame,
    group_cols: list[str],
    value_col: str,
    ranks: DataFrame,
    buckets: int = DEFAULT_BUCKETS,
    finish_rows: int = DEFAULT_FINISH_ROWS,
) -> DataFrame:
    """The value of 1-based rank ``k`` in ascending order, per group.

    ``values`` holds the group columns and a long ``value_col``; ``ranks``
    holds the group columns and ``k`` (1 <= k <= rows of the group).
    Returns the group columns and ``value``.
    """
    if buckets < 2:
        raise ValueError("buckets must be at least 2")
    spark = values.sparkSession
    run = new_run_dir(spark, "kth_smallest")
    cand = values.select(*group_cols, F.col(value_col).cast("long").alias("v"))
    bounds = cand.groupBy(*group_cols).agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    state = _written(
        bounds.join(ranks.select(*group_cols, F.col("k").cast("long").alias("k")), group_cols),
        f"{run}/state-0",
    )
    finished = []
    b = F.lit(buckets).cast(_WIDE)
    step = 0
    while True:
        converged = state.filter(F.col("lo") >= F.col("hi")).select(*group_cols, F.col("lo").alias("value"))
        small = state.filter((F.col("lo") < F.col("hi")) & (F.col("n") <= finish_rows))
        large = state.filter((F.col("lo") < F.col("hi")) & (F.col("n") > finish_rows))
        finished.append(converged)
        if small.limit(1).count() > 0:
            finished.append(_written(_finish_by_rank(cand, small, group_cols), f"{run}/ranked-{step}"))
        if large.limit(1).count() == 0:
            break
        step += 1
        width = (
            F.call_function("div", F.col("hi").cast(_WIDE) - F.col("lo").cast(_WIDE), b) + F.lit(1)
        ).cast("long")
        scope = large.select(*group_cols, "lo", "hi", "k", width.alias("w"))
        scoped = cand.join(scope, group_cols, "inner").filter(F.col("v").between(F.col("lo"), F.col("hi")))
        bucket = _bucket(F.col("v"), F.col("lo"), F.col("w")).alias("bucket")
        hist = scoped.groupBy(*group_cols, "lo", "hi", "k", "w", bucket).agg(F.count(F.lit(1)).alias("n"))
        # At most `buckets` rows per group: this running sum is bounded per group.
        order = Window.partitionBy(*group_cols).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("upto", F.sum("n").over(order))
        chosen = hist.filter((F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("n") < F.col("k")))
        lo_wide = F.col("lo").cast(_WIDE) + F.col("bucket").cast(_WIDE) * F.col("w").cast(_WIDE)
        state = _written(
            chosen.select(
                *group_cols,
                lo_wide.cast("long").alias("lo"),
                F.least(F.col("hi").cast(_WIDE), lo_wide + F.col("w").cast(_WIDE) - F.lit(1)).cast("long").alias("hi"),
                "n",
                (F.col("k") - (F.col("upto") - F.col("n"))).alias("k"),
            ),
            f"{run}/state-{step}",
        )
        # Candidates left: values inside each open group's chosen bucket.
        cand = _written(
            cand.join(state.filter(F.col("lo") < F.col("hi")), group_cols, "inner")
            .filter(F.col("v").between(F.col("lo"), F.col("hi")))
            .select(*group_cols, "v"),
            f"{run}/cand-{step}",
        )
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out
