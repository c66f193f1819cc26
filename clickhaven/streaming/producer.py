"""Continuous event publishing: the producer as a streaming query.

Spark's ``rate`` source supplies consecutive ids at a steady rate; each id
becomes the same event the batch generator gives it, encoded as wire JSON
and sent keyless to the topic: Kafka with ``acks=all``, or a folder of
JSON-lines files through the exactly-once file sink. The checkpoint keeps
the id sequence across restarts, so no id is published twice to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickhaven.operators import synthetic

# One event per second unless a rate is given.
DEFAULT_ROWS_PER_SECOND = 1


def start_producer(
    spark: SparkSession,
    locations: DataFrame,
    departments: DataFrame,
    target: str,
    checkpoint_dir: str,
    fmt: str = "kafka",
    rows_per_second: int = DEFAULT_ROWS_PER_SECOND,
    seed: int = 0,
    start_ms: int = synthetic.DEFAULT_START_MS,
    step_ms: int = synthetic.DEFAULT_STEP_MS,
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish generated events to ``target`` continuously until stopped."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    ids = ticks.select((F.col("value") + 1).alias("id"))
    events = synthetic.events_for_ids(ids, locations, departments, seed, start_ms, step_ms)
    payloads = synthetic.encode_wire(events).select("payload")
    if fmt == "kafka":
        writer = (
            payloads.select(F.col("payload").alias("value"))
            .writeStream.format("kafka")
            .option("topic", target)
            .option("kafka.acks", "all")
        )
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
    elif fmt == "text":
        writer = payloads.writeStream.format("text").option("path", target)
    else:
        raise ValueError(f"unknown topic format {fmt!r}")
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()
