"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for every node of the edges (a, b).

    Each round gives a node the smallest root among its neighbours, then that root's
    own root, so the rounds grow with the logarithm of the longest path. Every round
    is stored, and only its counts reach the driver.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).union(edges.select("a", F.col("a"))).union(edges.select("b", F.col("b"))).toDF("node", "next")
    both = stored(both.distinct(), "edges")
    roots = stored(both.groupBy("node").agg(F.min("next").alias("root")), "roots")
    while True:
        around = both.join(roots.toDF("next", "root"), "next").groupBy("node").agg(F.min("root").alias("near"))
        jumped = around.join(roots.toDF("near", "far"), "near").select("node", F.least("near", "far").alias("root"))
        new = stored(jumped, "roots")
        if new.join(roots.withColumnRenamed("root", "old"), "node").where("root != old").isEmpty():
            return new
        roots = new
