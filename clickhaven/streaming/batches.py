"""What a stream stores from micro-batch to micro-batch, so that a repeated batch changes nothing.

After a failure Spark runs the last micro-batch again, with the same id and the same
deliveries. Rows therefore lie in folders named after the batch, which a repeat
overwrites, and a stream's memory is written anew for each batch, beside that of the
batch before, from which a repeat starts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickhaven.storage import path_exists


def write_batch(rows: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    """Add a micro-batch's rows to the table at ``path``, partitioned by ``parts`` and then by batch.

    With ``parts`` rows are dealt to tasks by them first, so that each writes few
    folders, and a busy one is shared by several.
    """
    numbered = rows.withColumn("batch", F.lit(batch_id).cast("long"))
    if parts:
        numbered = numbered.repartitionByRange(*parts, F.xxhash64(*rows.columns))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts, "batch").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all micro-batches, in the columns of ``schema``; none if no batch ran yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


class Memory:
    """A table that each micro-batch reads as the last one left it. Two copies take turns."""

    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.schema = path.rstrip("/"), schema

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before left; nothing for the first."""
        return read_batches(spark, f"{self.path}/{(batch_id - 1) % 2}", self.schema) if batch_id else spark.createDataFrame([], self.schema)

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/{batch_id % 2}")
