"""The queries over a folder of tables: every column of every row against plain versions of what they promise."""

import hashlib
import heapq
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickhaven.llm import queries
from tests.helpers import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def tables():
    return data_dir("odd")


@pytest.fixture(scope="module")
def documents(spark, tables):
    return {r["doc_id"]: r["text"] for r in queries.table(spark, tables, "documents").collect()}


@pytest.mark.parametrize(
    "scores, folds, fold, least", [(queries.toxicity_scores, 3, 1, 0.7), (queries.quality_scores, 5, 0, 0.3)]
)
def test_every_document_has_a_score_and_its_fold(spark, tables, documents, scores, folds, fold, least):
    found = scores(spark, tables).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(documents)
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == fold)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= least)


def test_benchmark_hits_of_every_document(spark, tables, documents):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows, lengths = {}, set()
    for item in queries.table(spark, tables, "benchmark").collect():
        own = word.findall((item["text"] or "").translate(LOWER))
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(str(item["item_id"]))
            lengths.add(size)
    found = {r["doc_id"]: r for r in queries.benchmark_hits(spark, tables).collect()}
    assert found.keys() == documents.keys()
    for doc, text in documents.items():
        own, hit, items = word.findall((text or "").translate(LOWER)), set(), set()
        for size in lengths:
            for k in range(len(own) - size + 1):
                if named := windows.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    items |= named
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected = (len(own), len(hit), len(items), digest, bool(hit))
        r = found[doc]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == expected
    assert any(r["contaminated"] for r in found.values()) and not all(r["contaminated"] for r in found.values())


def test_near_duplicate_group_of_every_document(spark, tables, documents):
    sets = {}
    for doc, text in documents.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {doc: doc for doc in sets}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    by_size = sorted((d for d in sets if sets[d]), key=lambda d: len(sets[d]))
    for k, a in enumerate(by_size):
        for b in by_size[k + 1 :]:
            if 100 * len(sets[a]) < 75 * len(sets[b]):
                break
            if top(a) != top(b):
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((top(a), top(b)))
                    root[high] = low
    found = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in queries.near_duplicate_groups(spark, tables).collect()}
    assert found == {(doc, len(sets[doc]), top(doc)) for doc in sets}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_token_files_of_every_document(spark, tables, documents):
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    expected, start = {}, 0
    for doc in sorted(documents):
        ids = [*tokenizer.encode(documents[doc] or "", add_special_tokens=False).ids, queries.END_ID]
        expected[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = queries.token_file_digests(spark, tables).collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in found} == expected


def test_nearest_vectors_of_every_hundredth(spark, tables):
    kept = {}
    for r in queries.table(spark, tables, "embeddings").collect():
        vector = r["embedding"]
        if vector is not None and None not in vector and np.isfinite(vector).all() and np.any(vector):
            kept[r["vec_id"]] = np.array(vector, float)
    found, right, wanted = {}, 0, 0
    for r in queries.nearest_vectors(spark, tables).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"], r["rank"]))
    assert found.keys() == {v for v in kept if v % 100 == 0}
    for query, near in found.items():
        apart = {v: float(np.sqrt(((kept[v] - kept[query]) ** 2).sum())) for v in kept if v != query}
        best = {v for _, v in heapq.nsmallest(10, ((d, v) for v, d in apart.items()))}
        assert [n[2] for n in near] == list(range(1, len(best) + 1)) and near == sorted(near)
        assert all(score == pytest.approx(apart[v], rel=1e-12) for score, v, _ in near)
        right, wanted = right + len(best & {n[1] for n in near}), wanted + len(best)
    assert right >= 0.9 * wanted
