"""Vectors, chats, URLs and the whole pipeline. All rows are made up for the tests unless read from the test tables."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickhaven.llm import chats, queries, urls, vectors
from tests.helpers import data_dir


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 8))
    points[100:140] = points[100]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(points)]
    odd = [(900, None, "x"), (1000, [0.0] * 8, "x"), (1100, [float("nan")] * 8, "x"), (1200, [None] * 8, "x"), (1300, [1.0], "x"), (None, [1.0] * 8, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>, score string")
    found = vectors.nearest_vectors(table, "vec_id", "v", F.col("vec_id") % 20 == 0, k=5, share=1)
    got = [tuple(r) for r in found.orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 300, 20):
        far = np.sqrt(((points - points[q]) ** 2).sum(1))
        near = [k for k in np.lexsort((np.arange(300), far)).tolist() if k != q][:5]
        want += [(q, n + 1, k, far[k]) for n, k in enumerate(near)]
    assert got == want
    assert vectors.nearest_vectors(table.limit(0), "vec_id", "v", F.lit(True)).count() == 0


@pytest.mark.parametrize("spread, share, most", [(1.0, 0.5, 0.75), (0.05, 0.02, 0.2)])
def test_few_lists_hold_most_neighbours(spark, monkeypatch, spread, share, most):
    """Vectors without clusters, and clustered ones, of which a small share is enough."""
    rng = np.random.default_rng(2)
    points = spread * rng.normal(size=(6_000, 16)) + (spread < 1) * rng.normal(size=(50, 16))[rng.integers(0, 50, 6_000)]
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 25)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(points)], "vec_id long, v array<double>")
    found = vectors.nearest_vectors(table, "vec_id", "v", F.col("vec_id") % 100 == 0, share=share).collect()
    got = {(r["query_id"], r["vec_id"]) for r in found}
    want = {(q, int(k)) for q in range(0, 6_000, 100) for k in np.argsort(((points - points[q]) ** 2).sum(1))[1:11]}
    assert len(found) == len(got) == 600 and len(got & want) >= 0.9 * len(want)
    # The lists that a query reads hold few entries beyond its share.
    halves = vectors.centroids(points[:, :8], 30), vectors.centroids(points[:, 8:], 30)
    first, second = vectors._squared(points[:, :8], halves[0]), vectors._squared(points[:, 8:], halves[1])
    lists = vectors._Lists(np.arange(6_000), points, first.argmin(1), second.argmin(1))
    sizes = np.zeros((30, 30), int)
    np.add.at(sizes, (first.argmin(1), second.argmin(1)), 1)
    met = [len(lists.within(first[q], second[q], vectors.reach(first[q], second[q], sizes, share * 6_000))) for q in range(0, 6_000, 100)]
    assert share * 6_000 <= min(met) and np.mean(met) <= most * 6_000


def cost(roles, chosen):
    total, before = 0.0, chats.START
    for role, own in zip(roles, chosen, strict=True):
        total += chats._turn_costs(role)[before, own]
        before = own
    return total + chats.ENDING[before]


@pytest.mark.parametrize("seed", range(20))
def test_repair_costs_least(seed):
    rng = random.Random(seed)
    roles = [rng.choice(["system", "user", "assistant", "USER ", "bot", None]) for _ in range(rng.randrange(1, 7))]
    best = min(cost(roles, c) for c in itertools.product((1, 2, 3), repeat=len(roles)))
    assert cost(roles, chats.repaired_roles(roles)) == pytest.approx(best)


def test_chats_are_legal_and_whole_on_any_partitions(spark):
    rng = random.Random(3)
    turns = [(1, k, rng.choice(["user", "assistant", None]), f"t{k}", "x") for k in range(400)]
    turns += [(c, k, rng.choice(chats.ROLES), None if k == 1 else f"t{k}", "x") for c in (2, 3, None) for k in range(5)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, position string")
    partitions = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = chats.repaired_chats(table, "conv_id", "turn", "role", "text").orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions)
    assert len({r["position"] >> 40 for r in rows if r["conv_id"] == 1}) > 1
    for own in (1, 2, 3, None):
        mine = [r for r in rows if r["conv_id"] == own]
        text = "".join(r["rendered"] for r in mine)
        roles = re.findall(r"<\|im_start\|>(\w)\w*\n.*?<\|im_end\|>\n", text, re.S)
        assert re.fullmatch("s?(ua)+", "".join(roles)) and text.count("<|im_end|>") == len(roles)
        chosen = [chats.ROLES.index(r["new_role"]) + 1 for r in mine]
        given = [r["role"] for r in mine]
        assert cost(given, chosen) == pytest.approx(cost(given, chats.repaired_roles(given)))
    assert chats.repaired_chats(table.limit(0), "conv_id", "turn", "role", "text").count() == 0


def test_url_rules_and_mined_rules(spark):
    cases = [
        ("http://WWW.Example.com/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://a.example.com/en/#top", "a.example.com", "/en/", "example.com/en/", "block"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("x://a.net?q", "a.net", "", None, "block"),  # as every labelled page of that domain
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://a.org/fr/2", "a.org", "/fr/2", None, "block"),
    ]
    more = [(f"http://h{k}.net/fr/{k}",) for k in range(50)]
    table = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(cases + more)], "page_id long, url string, host string")
    labels = spark.createDataFrame([(k, "block") for k in range(3, 50)], "number long, verdict string")
    found = urls.url_verdicts(table, "page_id", "url", queries.URL_RULES, labels).where(f"page_id < {len(cases)}").orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [c[1:] for c in cases]
    assert urls.url_verdicts(table.limit(0), "page_id", "url", queries.URL_RULES, labels).count() == 0


def test_labels_and_not_given_rules_teach_url_rules(spark):
    good = [f"https://h{k}.net/{'fr' if k % 2 else 'en'}/{k}{('', '/', '.html', '?x=1')[k % 4]}" for k in range(40)]
    bad = [f"https://bad.org/de/{k}" for k in range(40, 60)]
    table = spark.createDataFrame(list(enumerate([*good, *bad, "https://bad.org/de/900", "https://new.net/en/901"])), "page_id long, url string")
    labels = spark.createDataFrame([(k, "allow" if k < 40 else "block") for k in range(60)], "number long, verdict string")
    found = urls.url_verdicts(table, "page_id", "url", {"net/fr/": "block"}, labels)
    verdict = {r["page_id"]: r["verdict"] for r in found.collect()}
    assert verdict == {k: "block" if (k < 40 and k % 2) or 40 <= k <= 60 else "allow" for k in range(62)}


def test_pipeline_keeps_the_columns_and_clean_documents(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    tables = data_dir("odd")
    docs = first = queries.table(spark, tables, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == first.columns
        docs = docs.checkpoint()
    assert 0.5 * first.count() < docs.count() < first.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
