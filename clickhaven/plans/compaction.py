"""Rewrite a raw table of many small files into few, laid out for reads by region and product.

Rows are put in one order and cut into files of like size. The order starts with a group
of locations and goes on with the product, so a location's rows lie in the files of one
group, and a range of products takes a short stretch of each group. The more groups
there are, the fewer files a location needs and the more a range of products.

Within a file rows are sorted by time, so reads of a period still skip row groups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickhaven import schemas

COMPACTED = T.StructType([*schemas.RAW.fields, T.StructField("file_no", T.IntegerType())])

#: A location with at least this share of all rows is put into a group by its size.
COMMON = 0.001


def location_groups(raw: DataFrame, rows: int, groups: int) -> Column:
    """Number of a row's group of locations, so that groups hold about equally many of the ``rows`` rows.

    Common locations, largest first, each join the group that is smallest so far. All
    others, however many they are, are spread by their hash.
    """
    sizes = raw.groupBy("location").count()
    # At most 1 / COMMON locations can be common.
    common = sizes.where(F.col("location").isNotNull() & (F.col("count") >= COMMON * rows)).collect()
    held, members = [0] * groups, [[] for _ in range(groups)]
    for row in sorted(common, key=lambda r: (-r["count"], r["location"])):
        smallest = held.index(min(held))
        held[smallest] += row["count"]
        members[smallest].append(row["location"])
    number = F.pmod(F.xxhash64("location"), F.lit(groups)).cast("int")
    for group, own in enumerate(members):
        if own:
            number = F.when(F.col("location").isin(own), group).otherwise(number)
    return number


def compact_raw(spark: SparkSession, raw: DataFrame, path: str, files: int = 64, least_rows: int = 100) -> DataFrame:
    """Write ``raw`` to a new table at ``path`` in ``files`` files and return it with each row's ``file_no``.

    Small tables get fewer files, of ``least_rows`` rows or more on average. The
    folder ``path`` must not exist: the table that ``raw`` reads stays as it is, and
    readers can move to the new one when this returns. Choose ``files`` so that
    one holds some hundred megabytes.
    """
    rows = raw.count()
    files = max(1, min(files, rows // least_rows))
    group = location_groups(raw, rows, max(1, round(math.sqrt(files) / 2)))
    laid_out = raw.select(*schemas.RAW_COLUMNS).repartitionByRange(files, group, "product_id", "location", F.xxhash64("event_id"))
    numbered = laid_out.withColumn("file_no", F.spark_partition_id())
    by_time = numbered.sortWithinPartitions("file_no", "year", "month", "day", "hour", "location")
    by_time.write.partitionBy("file_no").parquet(path)
    return spark.read.schema(COMPACTED).parquet(path).select(*COMPACTED.names)
