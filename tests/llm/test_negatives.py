"""Hard negatives against a search of all pairs. Vectors are made up for the tests unless read from the test tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickhaven.llm import negatives, queries
from tests.helpers import data_dir


def plain_negatives(rows, every):
    """rows: (id, label, vector), ids unlike."""
    sound = [(i, x, np.floor(256 * np.array(v, float)).astype(int)) for i, x, v in rows if x is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)]
    out = []
    for i, label, v in sound:
        if i % every:
            continue
        near = sorted((-int(w @ v), j, x) for j, x, w in sound if j != i)
        for p, positive, _ in [n for n in near if n[2] == label][:5]:
            fits = [(n, j) for n, j, x in near if x != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(i, positive, k + 1, j, -p, -n) for k, (n, j) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("bucket, block", [(negatives.BUCKET, negatives.ANCHOR_BLOCK), (16, 7)])
def test_negatives_equal_all_pairs(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(negatives, "BUCKET", bucket)
    monkeypatch.setattr(negatives, "CHUNK", 100)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 6)) * rng.choice([0.1, 1, 4], (400, 1)) + rng.normal(size=(4, 6))[rng.integers(0, 4, 400)]
    points[50:80] = points[50]  # ties
    points[90] = 0
    rows = [(k, int(rng.integers(0, 4)), v.tolist()) for k, v in enumerate(points)]
    odd = [(410, None, [1.0] * 6), (420, 1, None), (430, 1, [float("nan")] * 6), (440, 1, [1.0, None] * 3), (450, 77, [1.0] * 6)]
    short = [(460, 1, [1.0]), (None, 1, [1.0] * 6), rows[20]]
    table = spark.createDataFrame([(*r, 0.5) for r in rows + odd + short], "vec_id long, label int, v array<double>, score double")
    found = negatives.hard_negatives(table, "vec_id", "v", F.col("label"), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows + odd, 10)
    assert negatives.hard_negatives(table.limit(0), "vec_id", "v", F.col("label"), F.lit(True)).count() == 0
    assert negatives.hard_negatives(table, "vec_id", "v", F.col("label"), F.lit(False)).count() == 0


def test_feasible_ranges_lose_nothing_and_prune():
    rng = np.random.default_rng(4)
    center = rng.normal(size=(20, 8))
    vectors = np.floor(256 * (center[rng.integers(0, 20, 4_000)] + 0.2 * rng.normal(size=(4_000, 8))))
    left = 0
    for bucket in negatives.length_buckets(np.arange(4_000), np.zeros(4_000), vectors):
        for anchor in vectors[:50]:
            exact = bucket.vectors @ anchor
            score = np.sort(vectors @ anchor)[-20]
            found = bucket.may_reach(anchor, np.sqrt(anchor @ anchor), score)
            assert set(np.flatnonzero(exact >= score)) <= set(found.tolist())
            left += len(found)
    assert left < 0.5 * 50 * 4_000


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_negatives_of_the_table(spark, name):
    tables = data_dir(name)
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in queries.table(spark, tables, "embeddings").collect()]
    moved = [(i, x if x is None or i % 7 else (x + 1) % 10, v) for i, x, v in rows]
    found = queries.hard_negatives(spark, tables)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain_negatives(moved, 100)
