"""The language field against all paths, and on texts that it never saw. Words are made up for the tests."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickhaven.llm import languages, queries, words
from tests.helpers import data_dir

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["schu", "ber", "ung", "er"], "cc": ["ét", "eau", "oi", "que"]}


def sentence(rng, language, n):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(3, 5, 3)), rng.normal(size=(3, 3))
    lengths = [5, 3, 1]
    valid = np.arange(5) < np.array(lengths)[:, None]
    likely, moves = languages.forward_backward(scores * valid[:, :, None], valid, transitions)
    want = np.zeros((3, 3))
    for chain, n in enumerate(lengths):
        weights, places, steps = 0.0, np.zeros((n, 3)), np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=n):
            weight = np.exp(sum(scores[chain, t, y] for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in itertools.pairwise(path)))
            weights += weight
            places[range(n), path] += weight
            for a, b in itertools.pairwise(path):
                steps[a, b] += weight
        assert np.allclose(likely[chain, :n], places / weights)
        want += steps / weights
    assert np.allclose(moves, want)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(k, sentence(rng, own, rng.randrange(5, 60)), own, "x", 1.0) for k in range(300) for own in [rng.choice(["aa", "bb", "cc"])]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, language string, score double")


def test_switches_are_found_within_a_text(spark, docs):
    field = languages.language_field(docs, "doc_id", "text", "lang", F.col("doc_id") < 200)
    rng = random.Random(3)
    parts = [("aa", 30), ("cc", 20), ("bb", 45)]
    mixed = [sentence(rng, own, n) for own, n in parts]
    odd = [None, "", "123 ...", "١٢ \U0001f600", "x", "  " + " 12, ".join(mixed)]
    found = languages.text_languages(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), "doc_id", "text", field).orderBy("doc_id").collect()
    assert [r["language"] for r in found[:4]] == ["und"] * 4 and not any(r["runs"] or r["score"] for r in found[:4])
    assert found[4]["language"] in SYLLABLES and found[5]["language"] == "bb"
    assert found[5]["score"] == pytest.approx(45 / 95, abs=0.05)
    runs, data = found[5]["runs"], odd[5].encode()
    assert [r["language"] for r in runs] == ["aa", "cc", "bb"]
    assert [data[r["begin"] : r["end"]].decode() for r in runs] == mixed


def test_held_out_texts_and_missing_labels(spark, docs, monkeypatch):
    field = languages.language_field(docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang"))), "doc_id", "text", "lang", F.col("doc_id") < 200)
    held = docs.where("doc_id >= 200")
    found = {r["doc_id"]: r for r in languages.text_languages(held, "doc_id", "text", field).collect()}
    assert all(found[r["doc_id"]]["language"] == r["lang"] for r in held.collect()) and len(found) == 100
    text = pa.array([r["text"] for r in held.orderBy("doc_id").collect()])
    whole = np.concatenate([p for _, p in field.word_probabilities(text)])
    monkeypatch.setattr(words, "SLICE_BYTES", 300)
    monkeypatch.setattr(languages, "BLOCK", 1)
    assert np.allclose(np.concatenate([p for _, p in field.word_probabilities(text)]), whole, atol=1e-5)
    unknown = languages.language_field(docs, "doc_id", "text", "lang", F.lit(False))
    assert {r["language"] for r in languages.text_languages(docs, "doc_id", "text", unknown).collect()} == {"und"}
    assert languages.text_languages(docs.limit(0), "doc_id", "text", field).count() == 0


def test_documents_of_the_held_out_fold(spark):
    tables = data_dir("sf0.01")
    truth = {r["doc_id"]: (r["lang"], r["text"]) for r in queries.table(spark, tables, "documents").collect()}
    found = queries.document_languages(spark, tables).collect()
    assert len(found) == len(truth) and all(0 <= r["score"] <= 1 for r in found)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in found)
    held = [r["lang_pred"] == truth[r["doc_id"]][0] for r in found if r["held_out"]]
    assert sum(held) >= 0.97 * len(held)
