"""Fill-in-the-middle examples against a version that works on characters. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickhaven.llm import infill, queries, words
from tests.helpers import data_dir

ODD_TEXTS = [None, "", " \t\n", "a", "é", "été \U0001f600x\U0001f600", "Straße,  two words", "has <S> inside", "ends in <", "<P", "abc" * 3000]


def plain_example(id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("slice_bytes", [words.SLICE_BYTES, 50])
def test_examples_equal_the_plain_version_and_come_back(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(words, "SLICE_BYTES", slice_bytes)
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("abC \n.1é中\U0001f600<") for _ in range(rng.randrange(80))) for _ in range(200)]
    rows = [(k, t, "x", "y") for k, t in enumerate(texts)] + [(None, "no id", "x", "y"), (3, "a", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, example string")
    made = infill.infill_examples(docs, "doc_id", "text").withColumn("back", infill.restored(F.col("example"), F.col("form"))).collect()
    got = sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["example"]) for r in made), key=repr)
    want = sorted(((k is None, k or 0, *plain_example(k, t)) for k, t, _, _ in rows), key=repr)
    assert got == want
    assert sorted(r["back"] for r in made) == sorted(t or "" for _, t, _, _ in rows)
    assert infill.infill_examples(docs.limit(0), "doc_id", "text").count() == 0


def test_characters_and_bytes_convert_both_ways():
    text = "aéb中\U0001f600cdß"
    wide = infill.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    byte = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert wide.characters(byte).tolist() == list(range(len(text) + 1))
    assert wide.bytes(np.arange(len(text) + 1)).tolist() == byte.tolist()
    assert len(wide.at) == 4


def test_digests_of_whole_documents(spark):
    tables = data_dir("odd")
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    docs = {r["doc_id"]: r["text"] for r in queries.table(spark, tables, "documents").collect()}
    found = queries.infill_digests(spark, tables).collect()
    assert len(found) == len(docs)
    for r in found:
        *want, example = plain_example(r["doc_id"], docs[r["doc_id"]])
        assert [r["n"], r["form"], r["prefix_chars"], r["middle_chars"]] == want
        assert (r["output_sha256"], r["restored_sha256"]) == (sha(example), sha(docs[r["doc_id"]]))
