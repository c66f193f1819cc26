"""Monthly shop reports: how visits turn into purchases, and what sells best.

Redelivered copies of an event count once. Both reports count per detail key
first, so that subtotals and ranks work on one row per key and not on events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.functions import calendar

CLICKS = ("click product", "click ad")
CART = "add to cart"
PURCHASE = "purchase"

SHOP_FUNNEL_MONTH_SQL = """
WITH d AS (
  SELECT DISTINCT message_id, "timestamp", visit_origin, location, department, product_id,
         quantity, action, transaction_id, payment_type, shipment_type
  FROM raw_events
), t AS (SELECT *, timezone('UTC', "timestamp") AS ut FROM d), g AS (
  SELECT year(ut)::INTEGER AS year, month(ut)::INTEGER AS month, visit_origin, department, count(*)::BIGINT AS events,
         count(*) FILTER (action IN ('click product', 'click ad'))::BIGINT AS clicks,
         count(*) FILTER (action = 'add to cart')::BIGINT AS carts,
         count(*) FILTER (action = 'purchase')::BIGINT AS purchases,
         coalesce(sum(quantity) FILTER (action = 'purchase'), 0)::BIGINT AS units
  FROM t GROUP BY GROUPING SETS ((year(ut), month(ut), visit_origin, department), (year(ut), month(ut), visit_origin),
                                 (year(ut), month(ut), department), (year(ut), month(ut)))
)
SELECT *, CASE WHEN clicks > 0 THEN purchases / clicks END AS purchase_rate FROM g
"""

BEST_SELLERS_MONTH_SQL = """
WITH d AS (
  SELECT DISTINCT message_id, "timestamp", visit_origin, location, department, product_id,
         quantity, action, transaction_id, payment_type, shipment_type
  FROM raw_events WHERE action = 'purchase' AND quantity > 0 AND product_id <> 0
), u AS (
  SELECT date_trunc('month', timezone('UTC', "timestamp"))::DATE AS m, department, product_id, sum(quantity)::BIGINT AS units
  FROM d GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY m, department ORDER BY units DESC, product_id)::INTEGER AS rank FROM u
)
SELECT year(r.m)::INTEGER AS year, month(r.m)::INTEGER AS month, r.department, r.rank, r.product_id, r.units,
       p.rank AS previous_rank
FROM r LEFT JOIN r p ON p.m = r.m - INTERVAL 1 MONTH AND p.department = r.department AND p.product_id = r.product_id
WHERE r.rank <= 10
"""


def distinct_events(raw: DataFrame) -> DataFrame:
    """Each event once, without the columns that ingest made, with ``year`` and ``month`` in UTC."""
    parts = calendar.parts_from_ts(F.col("timestamp"), "UTC", minutes=False)
    events = raw.select(*schemas.EVENT_IDENTITY).distinct()
    return events.withColumns({k: parts[k] for k in ("year", "month")})


def shop_funnel(raw: DataFrame) -> DataFrame:
    """Events, clicks, carts, purchases and units per month, visit channel and department.

    Subtotals have NULL in the column that they sum over.
    """
    bought = F.col("action") == PURCHASE
    detail = distinct_events(raw).groupBy("year", "month", "visit_origin", "department").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action").isin(*CLICKS)).alias("clicks"),
        F.count_if(F.col("action") == CART).alias("carts"),
        F.count_if(bought).alias("purchases"),
        F.coalesce(F.sum(F.when(bought, F.col("quantity"))), F.lit(0)).alias("units"),
    )
    keys = ["year", "month", "visit_origin", "department"]
    sets = [keys, keys[:3], ["year", "month", "department"], keys[:2]]
    measures = ["events", "clicks", "carts", "purchases", "units"]
    totals = detail.groupingSets(sets, *keys).agg(*[F.sum(m).alias(m) for m in measures])
    rate = F.when(F.col("clicks") > 0, F.col("purchases") / F.col("clicks"))
    return totals.select(*keys, *measures, rate.alias("purchase_rate"))


def best_sellers(raw: DataFrame, top: int = 10) -> DataFrame:
    """Each department's ``top`` products by units sold in a month, with their rank of the month before.

    Equal units rank by the smaller product id. Product id 0 stands for a lost
    id and takes no part.
    """
    sold = (F.col("action") == PURCHASE) & (F.col("quantity") > 0) & (F.col("product_id") != 0)
    units = (
        distinct_events(raw.where(sold))
        .groupBy("year", "month", "department", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    by_units = Window.partitionBy("year", "month", "department").orderBy(F.desc("units"), "product_id")
    ranked = units.withColumn("rank", F.row_number().over(by_units)).withColumn(
        "month_number", F.col("year") * 12 + F.col("month")
    )
    history = Window.partitionBy("department", "product_id").orderBy("month_number")
    last_sold = F.lag("month_number").over(history)
    previous = F.when(last_sold == F.col("month_number") - 1, F.lag("rank").over(history))
    return (
        ranked.withColumn("previous_rank", previous)
        .where(F.col("rank") <= top)
        .select("year", "month", "department", "rank", "product_id", "units", "previous_rank")
    )
