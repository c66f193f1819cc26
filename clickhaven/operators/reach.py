"""How many different products a region's visitors touch, from small summaries.

Every hour and location gets a sketch of the products seen, of bounded size however
many events there were. Sketches join without counting a product twice, so days, months
and years come from the stored hours alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.functions import calendar

#: Base-2 logarithm of a sketch's registers: an estimate is off by 1.6 % on average.
REGISTERS = 12


def hourly_products(raw: DataFrame) -> DataFrame:
    """A sketch of the products of each UTC hour and location. Rows without a product id (0) don't count."""
    parts = calendar.parts_from_ts(F.col("timestamp"), "UTC", minutes=False)
    rows = raw.where("product_id <> 0").select(*[v.alias(k) for k, v in parts.items()], "location", "product_id")
    return rows.groupBy(*schemas.GRAIN_KEYS["hour"]).agg(F.hll_sketch_agg("product_id", REGISTERS).alias("products"))


def product_reach(summaries: DataFrame) -> DataFrame:
    """grain, calendar parts, location and estimated products of every hour, day, month and year in the summaries."""
    keys = schemas.GRAIN_KEYS["hour"]
    days = summaries.groupBy(*schemas.GRAIN_KEYS["day"]).agg(F.hll_union_agg("products").alias("products"))
    months = days.groupBy(*schemas.GRAIN_KEYS["month"]).agg(F.hll_union_agg("products").alias("products"))
    years = months.groupBy(*schemas.GRAIN_KEYS["year"]).agg(F.hll_union_agg("products").alias("products"))
    found = None
    for grain, rows in (("hour", summaries), ("day", days), ("month", months), ("year", years)):
        parts = [F.col(k) if k in rows.columns else F.lit(None).cast("int").alias(k) for k in keys]
        own = rows.select(F.lit(grain).alias("grain"), *parts, F.hll_sketch_estimate("products").alias("products"))
        found = own if found is None else found.unionByName(own)
    return found
