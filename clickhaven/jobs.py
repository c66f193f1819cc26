"""Jobs over a folder of tables: one function per job, each taking (spark, tables_dir).

``tables_dir`` holds ``event_messages``, ``raw_events``, ``locations`` and
``departments`` as ``<name>.parquet``. Jobs that store something (raw
tables, views, quarantine, checkpoints, a topic folder) write under a fresh
folder in ``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.functions import calendar, ids, wire
from clickhaven.operators import (
    arrival,
    counts,
    infer,
    ingest,
    lag,
    peaks,
    producer_runs,
    quality,
    reach,
    redelivery,
    sales,
    shifts,
    synthetic,
    traffic,
)
from clickhaven.plans import compaction, curation, recovery, refresh, serving
from clickhaven.sources import raw_table, topic, views
from clickhaven.sources.tables import (
    read_departments,
    read_locations,
    read_messages,
    read_raw,
    read_raw_events,
    table_path,
)
from clickhaven.storage import checkpointed, new_run_dir, path_exists, remove_own
from clickhaven.streaming import batches, live_view, silence
from clickhaven.streaming import ingest as stream_ingest

AVAILABLE_NOW = {"availableNow": True}

# DuckDB reference SQL for jobs defined here, over views named like the tables.

VIEW_UPSERT_SQL = """
WITH stored AS (
  SELECT year, month, day, location, count(*)::BIGINT AS count FROM raw_events
  WHERE "timestamp" < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY ALL
), fresh AS (
  SELECT year, month, day, location, count(*)::BIGINT AS count FROM raw_events
  WHERE year > 2024 OR (year = 2024 AND month >= 6) GROUP BY ALL
)
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM stored s
WHERE NOT EXISTS (
  SELECT 1 FROM fresh f
  WHERE f.year = s.year AND f.month = s.month AND f.day = s.day
    AND f.location IS NOT DISTINCT FROM s.location)
"""

VIEW_READ_BY_PERIOD_SQL = """
SELECT year, month, day, hour, location, count(*)::BIGINT AS count
FROM raw_events
WHERE year * 1000000 + month * 10000 + day * 100 + hour >= 2024110100
  AND year * 1000000 + month * 10000 + day * 100 + hour < 2024120100
  AND location IN ('GR', 'CR', 'VE')
GROUP BY ALL
"""

RAW_READ_BY_PERIOD_SQL = """
SELECT event_id, year, month, day, hour, minutes, message_id, "timestamp", visit_origin, location,
       department, product_id, quantity, action, transaction_id, payment_type, shipment_type
FROM raw_events
WHERE year * 10000 + month * 100 + day BETWEEN 20241220 AND 20250105
"""


def _json_text(col: str) -> str:
    # DuckDB rendering of a JSON string: quote, backslash and control characters escaped.
    expr = f"replace(replace({col}, '\\', '\\\\'), '\"', '\\\"')"
    for i in range(0x20):
        expr = f"replace({expr}, chr({i}), '\\u{i:04x}')"
    return f"'\"' || {expr} || '\"'"


def _json_member(key: str, value: str) -> str:
    return f"CASE WHEN {value} IS NOT NULL THEN '\"{key}\":' || {value} END"


JSON_ENCODE_SQL = (
    "SELECT event_id, '{' || concat_ws(',', "
    + ", ".join(
        _json_member(k, _json_text(c) if t == "string" else f"({c})::VARCHAR")
        for k, c, t in [
            ("messageId", "message_id", "long"),
            ("timestamp", 'epoch_us("timestamp") // 1000', "long"),
            ("visitOrigin", "visit_origin", "string"),
            ("location", "location", "string"),
            ("department", "department", "string"),
            ("productId", "product_id", "long"),
            ("quantity", "quantity", "long"),
            ("action", "action", "string"),
            ("transactionId", "transaction_id", "long"),
            ("paymentType", "payment_type", "string"),
            ("shipmentType", "shipment_type", "string"),
        ]
    )
    + ") || '}' AS payload FROM raw_events"
)

RAW_ID_FIRST = ["event_id"] + [c for c in schemas.RAW_COLUMNS if c != "event_id"]


# --- ingest -----------------------------------------------------------------


def raw_ingest_stream(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Stream the captured topic into a raw table and a quarantine, then read the raw table."""
    run = new_run_dir(spark, "raw_ingest_stream")
    deliveries = topic.read_topic_stream(spark, table_path(tables_dir, "event_messages"), "parquet")
    stream_ingest.start_stream_ingest(
        deliveries, f"{run}/raw", f"{run}/rejects", f"{run}/checkpoint", zone, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return batches.read_batches(spark, f"{run}/raw", schemas.RAW).select(*schemas.RAW_COLUMNS)


def exactly_once_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the captured topic into a raw table without redelivered copies, beside live counts and a quarantine."""
    run = new_run_dir(spark, "exactly_once_ingest")
    deliveries = topic.read_topic_stream(spark, table_path(tables_dir, "event_messages"), "parquet")
    stream_ingest.start_exactly_once_ingest(
        deliveries, f"{run}/raw", f"{run}/rejects", f"{run}/counts", f"{run}/checkpoint", trigger=AVAILABLE_NOW
    ).awaitTermination()
    return batches.read_batches(spark, f"{run}/raw", stream_ingest.STORED_ONCE)


def silent_region_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the captured topic for regions that send nothing for half a day, and read the alerts raised."""
    run = new_run_dir(spark, "silent_region_alerts")
    deliveries = topic.read_topic_stream(spark, table_path(tables_dir, "event_messages"), "parquet")
    silence.start_silence_watch(
        deliveries, read_locations(spark, tables_dir), f"{run}/alerts", f"{run}/checkpoint", trigger=AVAILABLE_NOW
    ).awaitTermination()
    return silence.read_alerts(spark, f"{run}/alerts")


def raw_ingest_backfill(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Load the whole captured topic into a raw table and a quarantine in one batch."""
    run = new_run_dir(spark, "raw_ingest_backfill")
    _store_deliveries(spark, read_messages(spark, tables_dir), run, zone)
    return read_raw(spark, f"{run}/raw")


def _store_deliveries(spark: SparkSession, messages: DataFrame, run: str, zone: str = "UTC") -> None:
    """Write valid deliveries to ``raw`` and the others, with their reason, to ``rejects`` in the folder ``run``."""
    # Decoded once into the shared folder; only rejected deliveries keep their payload.
    payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    decoded = ingest.decode_messages(messages)
    staged = f"{run}/staged"
    ingest.to_raw_rows(decoded, zone, F.col("msg_offset"), F.col("received_at"), payload, F.col("reason")).write.parquet(staged)
    rows = spark.read.parquet(staged)
    raw_table.write_raw(ingest.valid_deliveries(rows).select(*schemas.RAW_COLUMNS), f"{run}/raw", mode="overwrite", cluster=True)
    batches.write_batch(ingest.rejected_deliveries(rows), f"{run}/rejects", raw_table.BACKFILL)
    remove_own(spark, staged)


def reject_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the topic, then repair what was rejected and append it to the raw table; returns the recovered rows."""
    run = new_run_dir(spark, "reject_recovery")
    _store_deliveries(spark, read_messages(spark, tables_dir), run)
    rejects = spark.read.schema(schemas.REJECTS).parquet(f"{run}/rejects")
    return recovery.recover_rejects(spark, rejects, f"{run}/raw", f"{run}/recovered", f"{run}/quarantine")


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.payload_rejects(read_messages(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.reject_summary(ingest.payload_rejects(read_messages(spark, tables_dir)))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.json_decode(read_messages(spark, tables_dir))


def json_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return infer.infer_payload_schema(read_messages(spark, tables_dir))


def event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.event_ids(read_messages(spark, tables_dir))


def message_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery.message_redeliveries(read_messages(spark, tables_dir))


def producer_run_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages of each producer run never arrived as usable events."""
    return producer_runs.producer_run_gaps(ingest.valid_deliveries(ingest.decode_messages(read_messages(spark, tables_dir))))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid deliveries more than two hours behind the newest event time seen before them."""
    decoded = ingest.valid_deliveries(ingest.decode_messages(read_messages(spark, tables_dir)))
    valid = decoded.select("msg_offset", "received_at", F.col("timestamp").alias("event_ms"))
    late = arrival.late_deliveries(valid)
    return late.select(
        "msg_offset",
        "received_at",
        F.timestamp_millis("event_ms").alias("event_time"),
        "behind_ms",
    )


# --- stored events ----------------------------------------------------------


def calendar_parts(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    return quality.calendar_parts(read_raw_events(spark, tables_dir), zone)


def transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.transaction_ids(read_raw_events(spark, tables_dir))


def location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.location_dimension(read_locations(spark, tables_dir))


def action_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.action_masking(read_raw_events(spark, tables_dir))


def masking_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.masking_violations(read_raw_events(spark, tables_dir))


def calendar_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.calendar_mismatch_rows(read_raw_events(spark, tables_dir))


def unknown_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_locations(read_raw_events(spark, tables_dir), read_locations(spark, tables_dir))


def product_department_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.product_department_mismatch(
        read_raw_events(spark, tables_dir), read_departments(spark, tables_dir)
    )


def redelivered_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery.redelivered_raw_rows(read_raw_events(spark, tables_dir))


def raw_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw table with one row per event, as a new partitioned raw table."""
    run = new_run_dir(spark, "raw_dedup")
    kept = redelivery.dedup_raw(read_raw_events(spark, tables_dir))
    raw_table.write_raw(kept, f"{run}/raw", mode="overwrite", cluster=True)
    return read_raw(spark, f"{run}/raw").select(*RAW_ID_FIRST)


def ingest_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag.ingest_lag_by_day(read_raw_events(spark, tables_dir))


def ingest_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag.ingest_lag_quantiles_approx(read_raw_events(spark, tables_dir))


def late_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag.late_raw_rows(read_raw_events(spark, tables_dir))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events as wire JSON messages, keyed by event id."""
    raw = read_raw_events(spark, tables_dir)
    return raw.select("event_id", wire.encode_event(wire.raw_to_wire(raw)).alias("payload"))


def raw_read_by_period(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2024, 12, 20),
    last: dt.date = dt.date(2025, 1, 5),
) -> DataFrame:
    """Raw rows of the stored days [first, last], read with the declared raw schema.

    On a table partitioned by calendar parts only the folders of those days
    are listed and read; on a flat file the day predicate is pushed down to
    Parquet row groups.
    """
    path = table_path(tables_dir, "raw_events")
    return raw_table.read_raw_by_days(spark, path, first, last).select(*RAW_ID_FIRST)


def curated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a clean event table for analysis, and a quarantine of the events that can't be part of it."""
    run = new_run_dir(spark, "curated_events")
    raw, locations = read_raw_events(spark, tables_dir), read_locations(spark, tables_dir)
    departments = read_departments(spark, tables_dir)
    return curation.store_curated(spark, raw, locations, departments, f"{run}/clean", f"{run}/quarantine")


# --- reports ----------------------------------------------------------------


def shop_funnel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.shop_funnel(read_raw_events(spark, tables_dir))


def best_sellers_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.best_sellers(read_raw_events(spark, tables_dir))


def traffic_baseline_day(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2023, 10, 1), last: dt.date = dt.date(2025, 3, 31)
) -> DataFrame:
    return traffic.traffic_baseline(read_raw_events(spark, tables_dir), read_locations(spark, tables_dir), first, last)


def traffic_level_shifts(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2023, 10, 1), last: dt.date = dt.date(2025, 3, 31)
) -> DataFrame:
    """The dates on which each region's traffic moved lastingly to another level."""
    days = traffic.region_days(read_raw_events(spark, tables_dir), read_locations(spark, tables_dir), first, last)
    return shifts.level_shifts(days)


def product_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of the products of each hour and location, and estimate all grains from it."""
    path = f"{new_run_dir(spark, 'product_reach_approx')}/hourly-products"
    summaries = reach.hourly_products(read_raw_events(spark, tables_dir))
    summaries.write.parquet(path)
    return reach.product_reach(spark.read.schema(summaries.schema).parquet(path))


def busiest_60_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peaks.busiest_stretch(read_raw_events(spark, tables_dir))


def load_forecast_day(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    return traffic.load_forecast(read_raw_events(spark, tables_dir), read_locations(spark, tables_dir), cutoff)


# --- batch views ------------------------------------------------------------


def location_counts_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.location_counts(read_raw_events(spark, tables_dir), "hour")


def location_counts_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.location_counts(read_raw_events(spark, tables_dir), "day")


def location_counts_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.location_counts(read_raw_events(spark, tables_dir), "month")


def location_counts_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.location_counts(read_raw_events(spark, tables_dir), "year")


def location_counts_hour_zoned(
    spark: SparkSession, tables_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    return counts.location_counts_zoned(read_raw_events(spark, tables_dir), zone)


def dedup_location_counts_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.dedup_location_counts_hour(read_raw_events(spark, tables_dir))


def raw_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw table into few files, laid out for reads by region and product, and read it back."""
    run = new_run_dir(spark, "raw_table_compaction")
    return compaction.compact_raw(spark, read_raw_events(spark, tables_dir), f"{run}/raw")


def batch_views_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and store the four views from the whole raw table; return the stored views."""
    run = new_run_dir(spark, "batch_views_refresh")
    return refresh.refresh_views(spark, read_raw_events(spark, tables_dir), f"{run}/views")


def incremental_view_refresh(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2024, 11, 25),
    last: dt.date = dt.date(2024, 12, 2),
) -> DataFrame:
    """Refresh the views for stored days [first, last] only and upsert the touched rows."""
    run = new_run_dir(spark, "incremental_view_refresh")
    return refresh.refresh_days(spark, read_raw_events(spark, tables_dir), f"{run}/views", first, last)


# From then on, arriving events are new to the stored views, or belong to the live view.
HANDOVER = dt.datetime(2025, 1, 15, 12, tzinfo=dt.timezone.utc)


def standing_view_refresh(spark: SparkSession, tables_dir: str, since: dt.datetime = HANDOVER) -> DataFrame:
    """Store the views of the events ingested before ``since``, refresh them with the later ones, and compare."""
    path = f"{new_run_dir(spark, 'standing_view_refresh')}/views"
    raw = read_raw_events(spark, tables_dir)
    known = raw.where(ids.ingested_ms(F.col("event_id")) < int(since.timestamp() * 1000))
    before = checkpointed(refresh.refresh_views(spark, known, path), merge_partitions=True).withColumnRenamed("count", "previous_count")
    refresh.refresh_since(spark, raw, path, since)
    after = refresh.read_all_views(spark, path)
    keys = ["grain", "year", "month", "day", "hour", "location"]
    same = [after[k].eqNullSafe(before[k]) for k in keys]
    return after.join(before, same, "left").select(*[after[k] for k in keys], "previous_count", "count")


# Stored day view before, fresh rows from: the example upsert splits history here.
UPSERT_STORED_BEFORE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
UPSERT_FRESH_FROM = (2024, 6)


def view_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a day view of older events, upsert a fresh day view of recent months, read it back."""
    run = new_run_dir(spark, "view_upsert")
    raw = read_raw_events(spark, tables_dir)
    cutoff_ms = int(UPSERT_STORED_BEFORE.timestamp() * 1000)
    stored = counts.location_counts(raw.filter(F.unix_millis("timestamp") < cutoff_ms), "day")
    y, m = UPSERT_FRESH_FROM
    fresh_rows = raw.filter((F.col("year") > y) | ((F.col("year") == y) & (F.col("month") >= m)))
    fresh = counts.location_counts(fresh_rows, "day")
    path = f"{run}/day"
    views.replace_view(spark, path, stored, "day")
    views.upsert_view(spark, path, fresh, "day")
    return views.read_view(spark, path, "day")


def view_read_by_period(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = dt.datetime(2024, 11, 1, 0),
    end: dt.datetime = dt.datetime(2024, 12, 1, 0),
    locations: tuple[str, ...] = ("GR", "CR", "VE"),
) -> DataFrame:
    """Store the hourly view, then read one period for a few locations from it."""
    run = new_run_dir(spark, "view_read_by_period")
    path = f"{run}/hour"
    views.replace_view(spark, path, counts.location_counts(read_raw_events(spark, tables_dir), "hour"), "hour")
    return views.read_hour_view_period(spark, path, start, end, list(locations))


# --- live view --------------------------------------------------------------


def _live_rows_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = ingest.valid_deliveries(ingest.decode_messages(read_messages(spark, tables_dir)))
    return counts.hourly_counts_from_ms(valid.select("timestamp", "location"))


def live_hour_view(spark: SparkSession, tables_dir: str, watermark: str | None = None) -> DataFrame:
    """Run the live hourly view over the captured topic to the end and read the stored view."""
    run = new_run_dir(spark, "live_hour_view")
    deliveries = topic.read_topic_stream(spark, table_path(tables_dir, "event_messages"), "parquet")
    q = live_view.start_live_hour_view(
        deliveries, f"{run}/hour", f"{run}/checkpoint", trigger=AVAILABLE_NOW, watermark=watermark
    )
    q.awaitTermination()
    return views.read_view(spark, f"{run}/hour", "hour")


ARRIVAL_SLICES = 6


def live_hour_view_watermark(
    spark: SparkSession, tables_dir: str, watermark: str = "2 hours", slices: int = ARRIVAL_SLICES
) -> DataFrame:
    """The live hourly view with an event-time watermark: events later than that are dropped.

    The captured topic arrives in ``slices`` micro-batches of equal time, in
    order, so that an event can be late for its own.
    """
    run = new_run_dir(spark, "live_hour_view_watermark")
    for folder in topic.replay_by_arrival(read_messages(spark, tables_dir), f"{run}/topic", slices):
        deliveries = topic.read_topic_stream(spark, folder, "parquet", options=topic.REPLAYED)
        live_view.start_live_hour_view(
            deliveries, f"{run}/hour", f"{run}/checkpoint", trigger=AVAILABLE_NOW, watermark=watermark
        ).awaitTermination()
    return views.read_view(spark, f"{run}/hour", "hour")


def microbatch_hour_counts(spark: SparkSession, tables_dir: str, slices: int = ARRIVAL_SLICES) -> DataFrame:
    """Hourly counts of each micro-batch on its own, with the batch id; micro-batches as in ``live_hour_view_watermark``."""
    run = new_run_dir(spark, "microbatch_hour_counts")
    for folder in topic.replay_by_arrival(read_messages(spark, tables_dir), f"{run}/topic", slices):
        deliveries = topic.read_topic_stream(spark, folder, "parquet", options=topic.REPLAYED)
        live_view.start_microbatch_counts(deliveries, f"{run}/counts", f"{run}/checkpoint", AVAILABLE_NOW).awaitTermination()
    if not path_exists(spark, f"{run}/counts"):
        return spark.createDataFrame([], live_view.BATCH_COUNTS)
    return spark.read.schema(live_view.BATCH_COUNTS).parquet(f"{run}/counts").select(
        *[f.name for f in live_view.BATCH_COUNTS.fields]
    )


def live_view_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the live hourly view in batch from the captured topic and replace the stored one."""
    run = new_run_dir(spark, "live_view_rebuild")
    path = f"{run}/hour"
    views.replace_view(spark, path, _live_rows_batch(spark, tables_dir), "hour")
    return views.read_view(spark, path, "hour")


SERVING_CUTOFF = dt.datetime(2025, 1, 1, 0)


def serving_hour_view(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = SERVING_CUTOFF) -> DataFrame:
    batch = counts.location_counts(read_raw_events(spark, tables_dir), "hour")
    return serving.serving_hour_view(batch, _live_rows_batch(spark, tables_dir), cutoff)


def hour_count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour keys where the batch view (raw rows) and the live view (topic) disagree."""
    raw = read_raw_events(spark, tables_dir).select(*serving.HOUR_KEYS, F.lit(1).alias("count"))
    valid = ingest.valid_deliveries(ingest.decode_messages(read_messages(spark, tables_dir)))
    parts = calendar.parts_from_ms(F.col("timestamp"), "UTC", minutes=False)
    live = valid.select(*[v.alias(k) for k, v in parts.items()], "location", F.lit(1).alias("count"))
    return serving.reconcile_hourly(raw, live)


def lambda_end_to_end(spark: SparkSession, tables_dir: str, handover: dt.datetime = HANDOVER) -> DataFrame:
    """Event counts at every grain: batch views of what arrived before ``handover``, the live view of the rest."""
    run = new_run_dir(spark, "lambda_end_to_end")
    messages = read_messages(spark, tables_dir)
    later = F.col("received_at") >= F.timestamp_seconds(F.lit(int(handover.timestamp())))
    _store_deliveries(spark, messages.where(~later), run)
    batch = refresh.refresh_views(spark, read_raw(spark, f"{run}/raw"), f"{run}/views")
    arriving = topic.read_topic_stream(spark, table_path(tables_dir, "event_messages"), "parquet").where(later)
    stream_ingest.start_live_counts(
        arriving, f"{run}/live", f"{run}/rejects", f"{run}/checkpoint", trigger=AVAILABLE_NOW
    ).awaitTermination()
    live = counts.roll_up(stream_ingest.read_live_counts(spark, f"{run}/live"))
    return serving.both_sides(batch, live)


# --- generation -------------------------------------------------------------


def synthetic_events(spark: SparkSession, tables_dir: str, n: int = synthetic.DEFAULT_ROWS, seed: int = 42) -> DataFrame:
    """A synthetic table of ``n`` events."""
    return synthetic.synthetic_events(
        spark,
        read_locations(spark, tables_dir),
        read_departments(spark, tables_dir),
        n=n,
        seed=seed,
    )


def event_publish(spark: SparkSession, tables_dir: str, n: int = synthetic.DEFAULT_ROWS, seed: int = 42) -> DataFrame:
    """Generate events, publish them as JSON lines to a topic folder, and read the payloads back."""
    run = new_run_dir(spark, "event_publish")
    events = synthetic_events(spark, tables_dir, n, seed)
    messages = synthetic.encode_wire(events)
    topic.publish(messages, f"{run}/topic", "text")
    published = spark.read.text(f"{run}/topic").select(F.col("value").alias("payload"))
    return published.select(
        F.expr("variant_get(parse_json(payload), '$.messageId', 'bigint')").alias("messageId"), "payload"
    )
