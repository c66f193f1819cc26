"""Intermediate tables in the shared work folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickhaven import storage


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared folder and read back.

    The rows then have a known size, which lets Spark choose joins well, and no
    later step computes them again.
    """
    spark = df.sparkSession
    path = f"{storage.new_run_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
