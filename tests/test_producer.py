"""The streaming producer publishes the same events as the batch generator."""

import json
import time

from clickhaven.operators import synthetic
from clickhaven.sources.tables import read_departments, read_locations
from clickhaven.streaming import producer
from tests.helpers import data_dir


def test_streamed_events_equal_generated_ones(spark, tmp_path):
    folder = data_dir("sf0.001")
    locs, depts = read_locations(spark, folder), read_departments(spark, folder)
    out = str(tmp_path / "topic")
    q = producer.start_producer(
        spark, locs, depts, out, str(tmp_path / "ckpt"), fmt="text", rows_per_second=50, seed=3,
        trigger={"processingTime": "1 second"},
    )
    try:
        deadline = time.time() + 60
        while time.time() < deadline and len(q.recentProgress) < 4:
            time.sleep(1)
    finally:
        q.stop()
    payloads = [r[0] for r in spark.read.text(out).collect()]
    assert payloads, "nothing was published"
    ids = sorted(json.loads(p)["messageId"] for p in payloads)
    assert ids == list(range(1, len(ids) + 1))
    expected = synthetic.encode_wire(synthetic.synthetic_events(spark, locs, depts, n=len(ids), seed=3))
    assert sorted(payloads) == sorted(r["payload"] for r in expected.collect())
