"""Properties: encoding round trip, repeatable generation, counts that add up."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.functions import wire
from clickhaven.operators import counts, ingest, synthetic
from clickhaven.sources.tables import read_departments, read_locations, read_raw_events
from tests.helpers import data_dir

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
maybe_text = st.one_of(st.none(), text)
maybe_long = st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1))
event = st.fixed_dictionaries(
    {
        "messageId": maybe_long,
        "timestamp": st.integers(0, 95_617_583_999_999),
        "visitOrigin": maybe_text,
        "location": text,
        "department": maybe_text,
        "productId": st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
        "quantity": st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
        "action": maybe_text,
        "transactionId": maybe_long,
        "paymentType": maybe_text,
        "shipmentType": maybe_text,
    }
)


@settings(max_examples=5, deadline=None)
@given(st.lists(event, min_size=1, max_size=25))
def test_encode_then_decode_returns_the_event(spark, events):
    df = spark.createDataFrame(events, schemas.WIRE)
    encoded = df.select(wire.encode_event({c: F.col(c) for c in df.columns}).alias("payload"))
    rows = encoded.collect()
    for r, e in zip(rows, events):
        # Python's parser agrees on the text, keys absent for NULLs and in wire order.
        parsed = json.loads(r["payload"])
        assert parsed == {k: v for k, v in e.items() if v is not None}
        assert list(parsed) == [f.name for f in schemas.WIRE.fields if e[f.name] is not None]
        assert "\\u0026" not in r["payload"]
    messages = encoded.select(
        F.monotonically_increasing_id().alias("msg_offset"),
        F.lit(0).alias("topic_partition"),
        F.current_timestamp().alias("received_at"),
        "payload",
    )
    back = ingest.decode_messages(messages).collect()
    assert all(b["parsed"] for b in back)
    assert sorted((tuple(b[f.name] for f in schemas.WIRE.fields) for b in back), key=repr) == sorted(
        (tuple(e[f.name] for f in schemas.WIRE.fields) for e in events), key=repr
    )


def test_synthetic_events_independent_of_partitioning(spark):
    folder = data_dir("sf0.001")
    locs, depts = read_locations(spark, folder), read_departments(spark, folder)
    a = synthetic.synthetic_events(spark, locs, depts, n=3000, seed=5, partitions=1)
    b = synthetic.synthetic_events(spark, locs, depts, n=3000, seed=5, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    c = synthetic.synthetic_events(spark, locs, depts, n=3000, seed=6, partitions=3)
    assert sorted(a.collect()) != sorted(c.collect())


def test_synthetic_events_follow_the_rules(spark):
    folder = data_dir("sf0.001")
    locs, depts = read_locations(spark, folder), read_departments(spark, folder)
    ev = synthetic.synthetic_events(spark, locs, depts, n=5000, seed=1, start_ms=1_735_689_600_000, step_ms=1000)
    codes = {r[0].strip() for r in locs.select("code").collect()}
    ranges = {r["dept_name"]: r["dept_id"] for r in depts.collect()}
    rows = ev.collect()
    assert [r["messageId"] for r in sorted(rows)] == list(range(1, 5001))
    for r in rows:
        assert r["timestamp"] == 1_735_689_600_000 + (r["messageId"] - 1) * 1000
        assert r["transactionId"] == r["timestamp"] * 10000 + 122192928000000000 + r["messageId"] % 10000
        assert r["location"] in codes
        assert ranges[r["department"]] <= r["productId"] <= ranges[r["department"]] + 4997
        assert r["visitOrigin"] in synthetic.VISIT_ORIGINS and r["action"] in synthetic.ACTIONS
        if r["action"] in ("save for later", "click"):
            assert (r["quantity"], r["paymentType"], r["shipmentType"]) == (0, "none", "none")
        else:
            assert 0 <= r["quantity"] <= 19 and r["paymentType"] in synthetic.PAYMENT_TYPES
        assert all(v is not None for v in r)
    payloads = synthetic.encode_wire(ev).collect()
    assert all(json.loads(p["payload"])["messageId"] == p["messageId"] for p in payloads)


def test_each_grain_sums_to_the_raw_rows(spark):
    raw = read_raw_events(spark, data_dir("odd"))
    total = raw.count()
    allv = counts.all_views(raw)
    sums = {r["grain"]: r["s"] for r in allv.groupBy("grain").agg(F.sum("count").alias("s")).collect()}
    assert sums == {g: total for g in counts.GRAINS}


def test_masking_is_idempotent(spark):
    from clickhaven.functions import masking

    df = spark.createDataFrame(
        [("click", 4, "visa", "pickup"), ("click ad", 4, None, None), ("save for later", 2, None, "x")],
        "action string, quantity int, payment_type string, shipment_type string",
    )
    once = df.select("action", *[c.alias(n) for c, n in zip(masking.mask_columns(*[F.col(c) for c in df.columns]), df.columns[1:])])
    twice = once.select("action", *[c.alias(n) for c, n in zip(masking.mask_columns(*[F.col(c) for c in once.columns]), once.columns[1:])])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [
        ("click", 0, "none", "none"),
        ("click ad", 4, None, None),
        ("save for later", 0, "none", "none"),
    ]
    _ = dt
