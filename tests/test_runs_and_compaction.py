"""Producer runs cut at any place, and the layout of a rewritten raw table. Events are made up for the tests."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from clickhaven import jobs, schemas
from clickhaven.functions.ids import TICKS_PER_MS, UUID_EPOCH_OFFSET_TICKS
from clickhaven.operators import producer_runs
from clickhaven.plans import compaction
from clickhaven.sources.tables import read_raw, read_raw_events
from tests.helpers import assert_same_rows, data_dir, spark_rows


def _plain_runs(events):
    runs, last = [], None
    for clock, number in sorted(events):
        if last is None or number <= last:
            runs.append([clock, clock, number, 0])
        runs[-1][1:] = [clock, number, runs[-1][3] + 1]
        last = number
    return [(i + 1, a, b, n, got, n - got) for i, (a, b, n, got) in enumerate(runs)]


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_runs_equal_a_plain_pass_over_all_events(spark, partitions):
    rng = random.Random(7)
    events, clock = [], -50
    for length in (30, 1, 1, 200, 2, 90):
        for number in range(1, length + 1):
            clock += rng.randint(0, 2)
            if rng.random() < 0.8:
                events.append((clock, number))
    events += [(clock + 9, 4)] * 20  # different events of one clock and number: each begins a run
    rows = [(f"p{i}", n, c * TICKS_PER_MS + UUID_EPOCH_OFFSET_TICKS + rng.randrange(TICKS_PER_MS)) for i, (c, n) in enumerate(events)]
    rows += rng.choices(rows, k=50) + [("no number", None, 5), ("no clock", 5, None)]
    rng.shuffle(rows)
    valid = spark.createDataFrame(rows, "payload string, messageId long, transactionId long")
    found = producer_runs.producer_run_gaps(valid, partitions).orderBy("run").collect()
    assert [tuple(r) for r in found] == _plain_runs(events)


def test_runs_do_not_depend_on_the_size_of_batches(spark):
    rows = [(f"p{i}", i % 7 + 1, i * TICKS_PER_MS) for i in range(100)]
    valid = spark.createDataFrame(rows, "payload string, messageId long, transactionId long")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    size = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        found = producer_runs.producer_run_gaps(valid, 2).collect()
    finally:
        spark.conf.set(key, size)
    assert len(found) == 15 and sum(r.received for r in found) == 100
    assert {r.missing for r in found} == {0}


def test_extreme_clocks(spark):
    rows = [("a", 1, -(2**63)), ("b", 2, 2**63 - 1), ("c", 2**63 - 1, -1)]
    valid = spark.createDataFrame(rows, "payload string, messageId long, transactionId long")
    found = producer_runs.producer_run_gaps(valid).orderBy("run").collect()
    assert [(r.received, r.last_message_id) for r in found] == [(2, 2**63 - 1), (1, 2)]


def _spread(rows, key):
    files = collections.defaultdict(set)
    for r in rows:
        files[key(r)].add(r.file_no)
    return sum(len(files[key(r)]) for r in rows) / len(rows)


def _check_layout(rows, files):
    sizes = collections.Counter(r.file_no for r in rows)
    assert sorted(sizes) == list(range(files))
    assert max(sizes.values()) <= 2 * len(rows) / files
    assert _spread(rows, lambda r: r.location) <= 20
    assert _spread(rows, lambda r: r.product_id // 5000) <= 20


def test_rewritten_table_keeps_all_rows_in_few_files_for_each_region_and_product(spark):
    folder = data_dir("sf0.01")
    written = jobs.raw_table_compaction(spark, folder)
    assert written.columns == [*schemas.RAW_COLUMNS, "file_no"]
    assert_same_rows(spark_rows(read_raw_events(spark, folder))[1], spark_rows(written.drop("file_no"))[1])
    _check_layout(written.select("location", "product_id", "file_no").collect(), 64)


@pytest.mark.parametrize("locations, ranges", [(4, 4), (5, 5), (4, 1000), (5000, 4)])
def test_layout_with_few_or_very_many_values(spark, tmp_path, locations, ranges):
    made_up = {
        "location": F.concat(F.lit("L"), F.pmod(F.xxhash64("id"), F.lit(locations))),
        "product_id": (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(ranges)) * 5000 + F.col("id") % 5000).cast("int"),
        "event_id": F.col("id").cast("string"),
    }
    columns = [made_up.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.RAW.fields]
    raw = spark.range(20_000).select(*columns)
    rows = compaction.compact_raw(spark, raw, str(tmp_path / "raw")).select("location", "product_id", "file_no").collect()
    _check_layout(rows, 64)
    assert read_raw(spark, str(tmp_path / "raw")).count() == 20_000


def test_small_table_gets_fewer_files(spark):
    folder = data_dir("odd")
    written = jobs.raw_table_compaction(spark, folder)
    rows = read_raw_events(spark, folder).count()
    assert written.count() == rows
    assert written.select("file_no").distinct().count() <= max(1, min(64, rows // 100))
