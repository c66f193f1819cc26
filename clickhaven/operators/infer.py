"""Schema inference over all message payloads.

Each payload that is exactly one JSON object contributes one row per
top-level key with the JSON kind of its value; kinds are then folded per
key with counting aggregates, which pre-aggregate in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.functions import wire

JSON_INFER_SQL = """
WITH o AS (
  SELECT TRY_CAST(payload AS JSON) AS pj FROM event_messages
), e AS (
  SELECT k.key AS field, k.type AS t, k.value AS v
  FROM o, json_each(o.pj) AS k
  WHERE json_type(o.pj) = 'OBJECT'
), c AS (
  SELECT field, t,
    t = 'BIGINT' OR (t = 'UBIGINT' AND TRY_CAST(v::VARCHAR AS HUGEINT) <= 9223372036854775807) AS is_int,
    t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_num
  FROM e
)
SELECT field,
  CASE
    WHEN count(*) FILTER (WHERE t <> 'NULL') = 0 THEN 'string'
    WHEN count(*) FILTER (WHERE is_int) = count(*) FILTER (WHERE t <> 'NULL') THEN 'bigint'
    WHEN count(*) FILTER (WHERE is_num) = count(*) FILTER (WHERE t <> 'NULL') THEN 'double'
    WHEN count(*) FILTER (WHERE t = 'BOOLEAN') = count(*) FILTER (WHERE t <> 'NULL') THEN 'boolean'
    ELSE 'string'
  END AS data_type,
  count(*)::BIGINT AS objects
FROM c GROUP BY field
"""


def infer_payload_schema(messages: DataFrame) -> DataFrame:
    """One row per top-level key: field, data_type (bigint/double/boolean/string) and objects."""
    kinds = wire.top_level_kinds(messages, "payload")
    k = F.col("kind")
    is_null = k == F.lit("VOID")
    is_int = k == F.lit("BIGINT")
    is_num = is_int | k.startswith("DECIMAL") | (k == F.lit("DOUBLE")) | (k == F.lit("FLOAT"))
    is_bool = k == F.lit("BOOLEAN")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    agg = kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("objects"),
        n(~is_null).alias("non_null"),
        n(is_int).alias("ints"),
        n(is_num).alias("numbers"),
        n(is_bool).alias("bools"),
    )
    data_type = (
        F.when(F.col("non_null") == 0, F.lit("string"))
        .when(F.col("ints") == F.col("non_null"), F.lit("bigint"))
        .when(F.col("numbers") == F.col("non_null"), F.lit("double"))
        .when(F.col("bools") == F.col("non_null"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return agg.select("field", data_type.alias("data_type"), "objects")
