"""Readers for the captured topic, the raw event table and the two reference lists.

All reads use declared schemas; ``tables_dir`` holds one Parquet file (or
folder) per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickhaven import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured topic: msg_offset, topic_partition, received_at, payload."""
    return spark.read.schema(schemas.MESSAGES).parquet(table_path(tables_dir, "event_messages"))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """A raw event table, flat or partitioned by calendar parts, in stored column order."""
    df = spark.read.schema(schemas.RAW).parquet(path)
    return df.select(*schemas.RAW_COLUMNS)


def read_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, table_path(tables_dir, "raw_events"))


def read_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.LOCATIONS).parquet(table_path(tables_dir, "locations"))


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The region list as a headerless CSV file: upper-case name, name, code.

    Lines may end in a bare carriage return, as in the producer's file, and
    fields may carry padding; ``operators.quality.location_dimension`` trims
    them.
    """
    return spark.read.schema(schemas.LOCATIONS).option("header", "false").csv(path)


def read_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.DEPARTMENTS).parquet(table_path(tables_dir, "departments"))
