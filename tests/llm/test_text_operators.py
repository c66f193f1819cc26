"""Operators on texts against plain versions over small rows. All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickhaven.llm import contamination, huffman, near_duplicates, packing, quality, section_tokens, token_files, toxicity, words
from clickhaven.llm.fm_index import FmIndex
from clickhaven.llm.scoring import with_probability

ODD_TEXTS = [None, "", " \\t\\n", "a", "\u00e9t\u00e9 \U0001f600 x", "Stra\u00dfe,  two\u00a0words", "one two three four five six " * 400]
DOCS = "doc_id long, text string, score string, n string"


def sentences(seed, count, vocabulary=300, length=40):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(1, length))) for _ in range(count)]


def documents(spark, texts):
    """Columns that clash with the operators' own names come along."""
    return spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("kind, pattern", [(words.NOT_BLANK, r"[^\x20\x09-\x0D]+"), (words.LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_are_those_of_the_pattern(kind, pattern):
    texts = ODD_TEXTS + sentences(1, 50)
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    found, names = [], {}
    for part in words.split(pa.array(texts), kind):
        for a, b in zip(part.bounds[:-1], part.bounds[1:], strict=True):
            own = [part.data[s:e].tobytes().decode() for s, e in zip(part.starts[a:b], part.ends[a:b], strict=True)]
            found.append(own)
            for word, value in zip(own, part.hashes[a:b].tolist(), strict=True):
                assert names.setdefault(word, value) == value
    assert found == [re.findall(pattern, t) for t in lowered]
    assert len(set(names.values())) == len(names)


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = np.concatenate([rng.integers(1, 5, 500), np.tile([1, 2, 3], 60)])
    phrases = np.array([[0, 0, 0, k] for k in range(1, 5)] + [[0, 1, 2, 3], [4, 4, 4, 4], [1, 2, 3, 1], [0, 0, 9, 1]])
    lengths = (phrases > 0).sum(1)
    got = sorted(zip(*(x.tolist() for x in FmIndex(text).search(phrases, lengths)), strict=True))
    want = [(p, k) for p, n in enumerate(lengths) for k in range(len(text) - n + 1) if (text[k : k + n] == phrases[p, -n:]).all()]
    assert got == want


@pytest.mark.parametrize("part_bytes", [contamination.PART_BYTES, 400])
def test_benchmark_passages_are_found_and_cut(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)
    passages = sentences(3, 12)
    items = spark.createDataFrame([(k, t) for k, t in enumerate([*passages, None, "", "short item"])], "item_id long, text string")
    clean = sentences(4, 30, vocabulary=5000)
    texts = [f"{a.upper()}, {b}; {a}" for a, b in zip(clean, passages * 3, strict=False)] + clean + ODD_TEXTS + ["a Short ITEM!"]
    docs = documents(spark, texts)
    sought = contamination.phrases(items, "item_id", "text")
    assert (len(sought.parts) > 2) == (part_bytes == 400)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = [(str(k), w[i : i + 10]) for k, t in enumerate([*passages, None, "", "short item"]) for w in [split(t)] if w for i in range(max(1, len(w) - 9))]
    want = []
    for k, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for item, window in windows:
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    found.add(item)
                    hit.update(range(i, i + len(window)))
        want.append((k, len(own), len(hit), sorted(found)))
    got = contamination.benchmark_hits(docs, "doc_id", "text", sought).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got] == want
    cut = contamination.without_benchmark(docs, "text", sought)
    assert cut.columns == docs.columns
    kept = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert all(kept[k] == texts[k] for k, n, hit, _ in want if not hit)
    assert not any(k in kept for k, n, hit, _ in want if n and hit == n)
    assert contamination.benchmark_hits(docs.limit(0), "doc_id", "text", sought).count() == 0


def near_copies(seed):
    rng = random.Random(seed)
    out = list(ODD_TEXTS)
    for text in sentences(seed, 25, vocabulary=4000, length=120):
        own = text.split()
        for _ in range(rng.randrange(1, 12)):
            out.append(" ".join(own))
            own = own[:]
            own[rng.randrange(len(own))] = f"v{rng.randrange(10**6)}"
    return out


def plain_groups(texts):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize("block, cluster", [(near_duplicates.BLOCK_PAGE, near_duplicates.CLUSTER_PAGE), (4, 300)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block, cluster):
    monkeypatch.setattr(near_duplicates, "BLOCK_PAGE", block)
    monkeypatch.setattr(near_duplicates, "CLUSTER_PAGE", cluster)
    monkeypatch.setattr(near_duplicates, "HEADS", 1)
    texts = near_copies(5)
    docs = documents(spark, texts)
    got = near_duplicates.near_duplicate_groups(docs, "doc_id", "text").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got] == plain_groups(texts)


def test_no_search_holds_more_than_two_pages(spark, monkeypatch):
    """Texts that share a long passage but are no near duplicates, and one pair that is."""
    monkeypatch.setattr(near_duplicates, "BLOCK_PAGE", 20)
    monkeypatch.setattr(near_duplicates, "HEADS", 1)
    searched, search = [], near_duplicates._search
    monkeypatch.setattr(near_duplicates, "_search", lambda dealt: searched.append(dealt.groupBy("block", "page").count().agg(F.max("count")).first()[0] or 0) or search(dealt))
    passage = " ".join(f"p{k}" for k in range(60))
    texts = [passage + " " + " ".join(f"t{n}x{k}" for k in range(60)) for n in range(200)]
    texts.append(texts[0] + " more")
    got = near_duplicates.near_duplicate_groups(documents(spark, texts), "doc_id", "text").collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: k % 200 for k in range(201)}
    assert max(searched) <= 80  # two pages, with room for an uneven deal


def test_one_document_of_each_group_stays(spark):
    texts = near_copies(6)
    docs = documents(spark, texts)
    repeated = docs.union(docs.where("doc_id in (9, 10)")).union(docs.where("doc_id = 8").withColumn("doc_id", F.lit(None).cast("long")))
    left = near_duplicates.without_near_duplicates(repeated, "doc_id", "text")
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({g for _, _, g in plain_groups(texts)})


def test_only_marked_duplicates_are_joined_by_key(spark, monkeypatch):
    joined, of_keys = [], near_duplicates._of_keys
    monkeypatch.setattr(near_duplicates, "_of_keys", lambda docs, *rest: joined.append(docs.count()) or of_keys(docs, *rest))
    texts = sentences(8, 300, vocabulary=5000)
    docs = documents(spark, texts + texts[:5] + [None, "", ""])
    repeated = docs.union(docs.where("doc_id in (7, 306, 307)")).withColumnRenamed("n_chars", "place")
    left = near_duplicates.without_near_duplicates(repeated, "doc_id", "text")
    assert sorted(r["doc_id"] for r in left.collect()) == [*range(300), 305, 306, 306, 307, 307]
    assert max(joined) <= 10  # five copies and a row that stands there twice, with room for rows marked by chance


def test_members_of_blocks_are_shuffled_once(spark, monkeypatch, capsys):
    search = near_duplicates._search
    monkeypatch.setattr(near_duplicates, "_search", lambda dealt: dealt.explain() or search(dealt))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        near_duplicates.near_duplicate_groups(documents(spark, near_copies(7)), "doc_id", "text")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "Exchange" not in plans


def test_huffman_codes_are_short_and_come_back():
    rng = np.random.default_rng(4)
    symbols = np.minimum(rng.geometric(0.05, 20_000), 900)
    counts = np.bincount(symbols)
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.MAX_BITS and abs(sum(2.0 ** -lengths[lengths > 0].astype(float)) - 1) < 1e-12
    share = counts[counts > 0] / len(symbols)
    assert (lengths * counts).sum() / len(symbols) < -(share * np.log2(share)).sum() + 0.1
    code = huffman.codes(lengths)
    for some in (symbols, symbols[:1], symbols[:256], symbols[:0]):
        data, checkpoints = huffman.pack(some, lengths, code)
        assert (huffman.unpack(data, len(some), checkpoints, huffman.decoding_table(lengths, code)) == some).all()
    many = np.concatenate([rng.integers(0, 130_000, 50_000), np.arange(130_000)])
    lengths = huffman.code_lengths(np.bincount(many))
    code = huffman.codes(lengths)
    data, checkpoints = huffman.pack(many, lengths, code)
    assert (huffman.unpack(data, len(many), checkpoints, huffman.decoding_table(lengths, code)) == many).all()
    skewed = huffman.code_lengths(2 ** np.arange(40))
    assert skewed.max() == huffman.MAX_BITS


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_and_sections_equal_whole_encoding(spark, tmp_path, tokenizer_path):
    from tokenizers import Tokenizer

    texts = ODD_TEXTS + sentences(7, 40) + ["it's 12,5 <|endoftext|>x", "e\u0301a \u0301b"]
    docs = documents(spark, texts)
    whole = Tokenizer.from_file(tokenizer_path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    token_files.write_token_files(docs.repartition(3), "doc_id", "text", tokenizer_path, 2, str(tmp_path / "files"))
    got = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("id").collect()
    start = 0
    for row, found in zip(got, whole, strict=True):
        ids = np.array([*found.ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    counted = section_tokens.section_token_counts(docs, "doc_id", "text", section_tokens.windows(F.col("text"), 7), tokenizer_path)
    for row, found in zip(counted.orderBy("doc_id").collect(), whole, strict=True):
        begins = [o[0] for o in found.offsets]
        assert (row["n_tokens"], row["n_outside"]) == (len(begins), 0)
        assert [s["n_tokens"] for s in row["sections"]] == [sum(s["begin"] <= b < s["end"] for b in begins) for s in row["sections"]]


@pytest.mark.parametrize("block", [packing.BLOCK_TOKENS, 1000])
def test_packing_places_every_token_once(spark, monkeypatch, tokenizer_path, block):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "BLOCK_TOKENS", block)
    monkeypatch.setattr(packing, "BATCH_PIECES", 7)
    texts = ODD_TEXTS + sentences(8, 200)
    rows = packing.packed_sequences(documents(spark, texts), "doc_id", "text", tokenizer_path, 2, (64, 128, 512)).collect()
    whole = Tokenizer.from_file(tokenizer_path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    ids, used = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["text_start"])):
        own = ids.setdefault(r["doc_id"], [])
        assert (r["text_start"], r["n_tokens"]) == (len(own), len(r["token_ids"]))
        own += r["token_ids"]
        used.setdefault((r["sequence_id"], r["sequence_length"]), []).append((r["sequence_start"], r["n_tokens"]))
    assert ids == {k: [*found.ids, 2] for k, found in enumerate(whole)}
    for (_, length), parts in used.items():
        parts.sort()
        assert [s for s, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        filled = sum(n for _, n in parts)
        assert length == min(c for c in (64, 128, 512) if c >= filled)


def labelled(spark, mark, seed):
    rng = random.Random(seed)
    texts = [t + " and so on" for t in sentences(seed, 400)]
    marked = [rng.random() < 0.4 for _ in texts]
    docs = documents(spark, [mark(t, rng) if m else t for t, m in zip(texts, marked, strict=True)] + ODD_TEXTS)
    return docs, spark.createDataFrame([(k, int(m), "z") for k, m in enumerate(marked)], "doc_id long, mark int, text string"), marked


@pytest.mark.parametrize(
    "build, mark",
    [
        (toxicity.toxicity_model, lambda t, rng: t + rng.choice([" you blockhead", " BLOCK-HEAD!", " b.l.o.c.k.h.e.a.d", " blockheads"])),
        (quality.quality_model, lambda t, rng: " ".join(w.upper() + "!!" for w in t.split())),
    ],
)
def test_models_tell_held_out_texts_apart(spark, build, mark):
    docs, labels, marked = labelled(spark, mark, 9)
    model = build(docs, labels, "doc_id", "text", "mark", F.col("doc_id") < 250)
    scored = with_probability(docs, "text", model, "found")
    assert scored.columns == [*docs.columns, "found"]
    score = {r["doc_id"]: r["found"] for r in scored.collect()}
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == docs.count()
    right = [(score[k] >= 0.5) == marked[k] for k in range(250, 400)]
    assert sum(right) >= 0.95 * len(right)
    unlabelled = build(docs, labels.limit(0), "doc_id", "text", "mark", F.lit(True))
    assert len(set(unlabelled.probabilities(pa.array(ODD_TEXTS)))) == 1


def test_no_benchmark_passage_is_left_after_cutting(spark):
    """Words that meet where a passage was cut out form another one, here twice over."""
    outer, middle, inner = ([f"{name}{k}" for k in range(12)] for name in ("o", "m", "i"))
    text = " ".join(["start", *outer[:6], *middle[:6], *inner, *middle[6:], *outer[6:], "end"])
    items = spark.createDataFrame([(k, " ".join(own)) for k, own in enumerate((outer, middle, inner))], "item_id long, text string")
    docs = documents(spark, [text, "start end", " ".join(inner[:6] + outer + inner[6:])])
    sought = contamination.phrases(items, "item_id", "text")
    cut = contamination.without_benchmark(docs, "text", sought)
    assert {r["doc_id"]: r["text"].split() for r in cut.collect()} == {0: ["start", "end"], 1: ["start", "end"]}
    assert contamination.benchmark_hits(cut, "doc_id", "text", sought).where("n_hit > 0").count() == 0


def test_items_that_share_an_instruction_are_all_named(spark):
    shared = " ".join(f"s{k}" for k in range(15))
    items = spark.createDataFrame([(k, f"{shared} q{k} r{k}") for k in range(300)], "item_id long, text string")
    docs = documents(spark, [f"{shared} x", f"{shared} q7 r7", "x " + shared])
    found = contamination.benchmark_hits(docs, "doc_id", "text", contamination.phrases(items, "item_id", "text")).orderBy("doc_id").collect()
    everything = sorted(str(k) for k in range(300))
    assert [(r["items"], r["n_hit"]) for r in found] == [(everything, 15), (everything, 17), (everything, 15)]
