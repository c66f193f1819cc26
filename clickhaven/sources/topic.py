"""The event topic as a stream source and as a sink for published messages.

Three transports share one shape (msg_offset, topic_partition, received_at,
payload):

* ``parquet`` - a captured log of the topic (a Parquet file or folder);
* ``text``    - a folder of one-message-per-line files;
* ``kafka``   - a live topic; needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.storage import is_file, make_folder, move_own


def _stream_glob(spark: SparkSession, path: str) -> str:
    # A file stream source watches a folder; a single captured file is
    # watched through a glob that matches only that file.
    if is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/{name[:-1]}[{name[-1]}]"
    return path


def read_topic_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame of deliveries."""
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", path)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load().select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("topic_partition"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("payload"),
        )
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    if fmt == "parquet":
        return reader.schema(schemas.MESSAGES).parquet(_stream_glob(spark, path))
    if fmt == "text":
        return reader.text(path).select(
            F.lit(None).cast("long").alias("msg_offset"),
            F.lit(None).cast("int").alias("topic_partition"),
            F.current_timestamp().alias("received_at"),
            F.col("value").alias("payload"),
        )
    raise ValueError(f"unknown topic format {fmt!r}")


#: Options for reading the folder of a replay.
REPLAYED = {"recursiveFileLookup": "true"}


def replay_by_arrival(messages: DataFrame, folder: str, slices: int) -> Iterator[str]:
    """Captured messages put into a topic folder slice by slice, each of equal arrival time; gives the folder after each.

    Running a stream to the end between two slices makes each a micro-batch of
    its own. All slices are written in one pass, then moved to the folder in
    turn. Messages without an arrival time come with the first slice.
    """
    spark, at = messages.sparkSession, F.unix_micros("received_at")
    low, high = messages.agg(F.min(at), F.max(at)).first()
    low, width = low or 0, ((high or 0) - (low or 0)) // slices + 1
    number = F.coalesce(F.expr(f"(unix_micros(received_at) - {low}) div {width}"), F.lit(0))
    messages.withColumn("slice", number).write.partitionBy("slice").parquet(f"{folder}-slices")
    make_folder(spark, folder)
    for k in range(slices):
        move_own(spark, f"{folder}-slices/slice={k}", f"{folder}/slice-{k}")
        yield folder


def publish(
    messages: DataFrame,
    target: str,
    fmt: str = "text",
    options: dict[str, str] | None = None,
) -> None:
    """Send ``messages.payload`` to the topic, keyless, one message per record.

    ``text`` appends one-message-per-line files to the folder ``target`` in a
    committed job; ``kafka`` sends to the topic ``target`` with ``acks=all``.
    """
    options = dict(options or {})
    if fmt == "kafka":
        writer = (
            messages.select(F.col("payload").alias("value"))
            .write.format("kafka")
            .option("topic", target)
            .option("kafka.acks", "all")
        )
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if fmt == "text":
        messages.select("payload").write.mode("append").text(target)
        return
    raise ValueError(f"unknown topic format {fmt!r}")
