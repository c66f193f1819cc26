"""The custom distributed algorithms against brute force on small made-up inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickhaven.operators import arrival, lag
from clickhaven.operators.quantile import kth_smallest


def test_kth_smallest_matches_sorting(spark):
    rnd = random.Random(7)
    rows = []
    # A hot group with most rows, ties, negatives, a single-row group and extreme values.
    for g, n in (("hot", 3000), ("small", 7), ("one", 1), ("ties", 50)):
        for _ in range(n):
            if g == "ties":
                v = rnd.choice([5, 5, 5, 9])
            else:
                v = rnd.choice([rnd.randint(-10**6, 10**6), rnd.randint(0, 100), 2**62, -(2**62)])
            rows.append((g, v))
    values = spark.createDataFrame(rows, "g string, v long")
    wanted = {}
    for g in {r[0] for r in rows}:
        vs = sorted(v for gg, v in rows if gg == g)
        for k in {1, len(vs), (len(vs) + 1) // 2, max(1, len(vs) // 3)}:
            wanted[(g, k)] = vs[k - 1]
    for k_kind in ("last", "median"):
        ks = {}
        for g in {r[0] for r in rows}:
            n = sum(1 for gg, _ in rows if gg == g)
            ks[g] = {"first": 1, "last": n, "median": (n + 1) // 2, "third": max(1, n // 3)}[k_kind]
        ranks = spark.createDataFrame(list(ks.items()), "g string, k long")
        # Small bucket and finish limits force several narrowing passes.
        got = {r["g"]: r["value"] for r in kth_smallest(values, ["g"], "v", ranks, buckets=1024, finish_rows=20).collect()}
        for g, k in ks.items():
            assert got[g] == wanted[(g, k)], (g, k)


def _brute_late(rows, threshold):
    out = []
    newest = None
    for off, rec, ms in sorted(rows, key=lambda r: (r[1], r[0])):
        if newest is not None and newest - ms > threshold:
            out.append((off, newest - ms))
        newest = ms if newest is None else max(newest, ms)
    return sorted(out)


@pytest.mark.parametrize("partitions", [None, 1, 3, 8])
def test_late_deliveries_matches_sequential_scan(spark, partitions):
    import datetime as dt

    rnd = random.Random(partitions)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for off in range(600):
        rec = base + dt.timedelta(seconds=rnd.randint(0, 400))  # many equal arrival times
        ms = 1_704_067_200_000 + rnd.randint(0, 3) * 3_600_000 + rnd.randint(0, 1000)
        rows.append((off, rec, ms))
    df = spark.createDataFrame(rows, "msg_offset long, received_at timestamp, event_ms long")
    got = sorted((r["msg_offset"], r["behind_ms"]) for r in arrival.late_deliveries(df, 7_200_000, partitions).collect())
    assert got == _brute_late(rows, 7_200_000)


def test_approx_lag_quantiles_within_rank_tolerance(spark):
    from clickhaven.functions import ids

    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        loc = "GR" if i % 3 else rnd.choice(["CR", "VE", " gr"])
        event_ms = 1_704_067_200_000 + i * 1000
        lag_ms = int(rnd.expovariate(1 / 60000))
        ticks = (event_ms + lag_ms) * 10000 + ids.UUID_EPOCH_OFFSET_TICKS
        h = f"{ticks:015x}"
        event_id = f"{h[7:15]}-{h[3:7]}-1{h[0:3]}-8000-{i:012x}"
        rows.append((event_id, loc, event_ms))
    raw = spark.createDataFrame(rows, "event_id string, location string, ms long").select(
        "event_id", "location", F.timestamp_millis("ms").alias("timestamp")
    )
    exact = {}
    for r in lag.with_lag(raw).select("location", "lag_ms").collect():
        exact.setdefault(r["location"], []).append(r["lag_ms"])
    for r in lag.ingest_lag_quantiles_approx(raw).collect():
        vs = np.sort(np.array(exact[r["location"]]))
        n = len(vs)
        assert r["rows"] == n
        for q, col in ((0.5, "p50_lag_ms"), (0.9, "p90_lag_ms"), (0.99, "p99_lag_ms")):
            target = int(np.ceil(q * n))
            lo = np.searchsorted(vs, r[col], "left") + 1
            hi = np.searchsorted(vs, r[col], "right")
            assert lo <= hi, "returned value must occur in the data"
            best = min(abs(rank - target) for rank in (lo, hi, min(max(target, lo), hi)))
            assert best <= 0.01 * n + 1
