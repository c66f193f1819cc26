"""Benchmark passages in training texts, found by searching an index of the texts.

Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.
A benchmark item is searched by all its windows of ten words; one with fewer words is
a window of its own. Texts are indexed shard by shard: each task builds an FM-index
over as many documents as fit its memory, searches all windows backwards through it,
and merges the places it finds into spans to remove.

Only words that the benchmark uses have symbols of their own. All others are
boundaries no passage can cross, and stretches between boundaries that are too short
for any window stay out of the index, which loses no occurrence.

A large benchmark is dealt to parts, and the texts are searched for one part after
another. Only one part's windows are in memory at a time, and what earlier parts found
travels with each text, so the result is that of one search for all.

Where a passage is cut out, the words around it meet and may form another one. Texts
that were cut are therefore searched again until nothing is found in them.

Null and empty texts have no words and no hits. Items without words are never found.
Items without an id mark words but are not named; of repeated ids one is named.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven import storage
from clickhaven.llm import words
from clickhaven.llm.fm_index import FmIndex
from clickhaven.llm.memory import released
from clickhaven.llm.stored import stored

WINDOW = 10
SHARD_SYMBOLS = 1 << 20
SHARD_BYTES = 32 << 20
#: Text in a part of the benchmark, on average. All of a part's windows go to every task.
PART_BYTES = 16 << 20
_BOUNDARY = 1
#: What earlier parts found in a text: ids of items, and four numbers for each run of words hit (first word, word after the last, first byte, byte after the last).
_EARLIER = {"__items": "array<string>", "__runs": "array<long>"}
_CUT = "__cut"


@dataclass
class Phrases:
    """Distinct windows as rows of symbols, and the items that hold each.

    group: a number that windows share if the same items hold them, such as those of an
    instruction that many items repeat. owners: for each group, numbers of its items.
    """

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    group: np.ndarray
    owners: list[np.ndarray]
    items: list[str | None]


@dataclass
class Benchmark:
    """Items in parts of bounded size; the windows of each are made when its turn comes."""

    parts: list[DataFrame]
    window: int

    def __iter__(self) -> Iterator[Phrases]:
        return (_phrases(part.toArrow(), self.window) for part in self.parts)


def phrases(items: DataFrame, id: str, text: str, window: int = WINDOW) -> Benchmark:
    rows = items.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text"))
    n = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    if n <= 1:
        return Benchmark([rows], window)
    dealt = stored(rows.distinct().withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(n))).repartition("part"), "benchmark-parts")
    return Benchmark([dealt.where(F.col("part") == k).select("id", "text") for k in range(n)], window)


def _phrases(table: pa.Table, window: int) -> Phrases:
    parts = list(words.split(table["text"], words.LETTERS_AND_DIGITS))
    vocabulary = np.unique(np.concatenate([p.hashes for p in parts])) if parts else np.zeros(0, np.uint64)
    rows, owner = [np.zeros((0, window), np.int32)], [np.zeros(0, np.int64)]
    for part in parts:
        symbols = (np.searchsorted(vocabulary, part.hashes) + _BOUNDARY + 1).astype(np.int32)
        for k, (begin, end) in enumerate(zip(part.bounds[:-1], part.bounds[1:], strict=True)):
            if end - begin >= window:
                found = np.lib.stride_tricks.sliding_window_view(symbols[begin:end], window)
            elif end > begin:
                found = np.concatenate([np.zeros(window - (end - begin), np.int32), symbols[begin:end]])[None]
            else:
                continue
            rows.append(found)
            owner.append(np.full(len(found), part.first_row + k))
    windows, back = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([back.ravel(), np.concatenate(owner)]), axis=1)
    bounds = np.searchsorted(pairs[0], np.arange(len(windows) + 1))
    numbers: dict[bytes, int] = {}
    held = [pairs[1, a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    group = np.array([numbers.setdefault(h, len(numbers)) for h in held], np.int64)
    return Phrases(vocabulary, windows, (windows > 0).sum(1), group, [np.frombuffer(h, np.int32) for h in numbers], table["id"].to_pylist())


class Shard:
    """Documents under search: batch after batch is added, then ``hits`` searches them all."""

    def __init__(self, sought: Phrases) -> None:
        self.sought = sought
        self.shortest = int(sought.lengths.min()) if len(sought.lengths) else 0
        self.batches: list[pa.RecordBatch] = []
        self.counts: list[np.ndarray] = []
        self.kept: list[tuple[np.ndarray, ...]] = []
        self.rows = self.bytes = self.symbols = 0

    def add(self, batch: pa.RecordBatch, text: int) -> None:
        for part in words.split(batch.column(text), words.LETTERS_AND_DIGITS):
            self.counts.append(np.diff(part.bounds))
            if len(part.hashes) and self.shortest:
                self._keep(part)
        self.batches.append(batch)
        self.rows += batch.num_rows
        self.bytes += batch.nbytes

    def _keep(self, part: words.Words) -> None:
        vocabulary = self.sought.vocabulary
        at = np.minimum(np.searchsorted(vocabulary, part.hashes), len(vocabulary) - 1)
        known = vocabulary[at] == part.hashes
        row = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
        breaks = np.ones(len(known), bool)
        breaks[1:] = ~known[1:] | ~known[:-1] | (row[1:] != row[:-1])
        stretch = np.cumsum(breaks) - 1
        kept = np.flatnonzero(known & (np.bincount(stretch)[stretch] >= self.shortest))
        if not len(kept):
            return
        opens = np.flatnonzero(np.diff(stretch[kept], prepend=-1))
        begins = part.starts - part.offsets[row]
        ends = part.ends - part.offsets[row]
        word = np.arange(len(row)) - part.bounds[row]
        columns = [at[kept] + _BOUNDARY + 1, row[kept] + part.first_row + self.rows, word[kept], begins[kept], ends[kept]]
        self.kept.append(tuple(np.insert(c, opens, _BOUNDARY if k == 0 else c[opens]) for k, c in enumerate(columns)))
        self.symbols += len(kept)

    def hits(self) -> tuple[np.ndarray, np.ndarray, dict[int, list[str]], dict[int, list[tuple[int, ...]]]]:
        """Of each row: words, words hit, ids of items found, and runs of words hit, all with what earlier parts found."""
        n_words = np.concatenate(self.counts) if self.counts else np.zeros(0, np.int64)
        named, runs = self._search() if self.kept else ({}, {})
        first = 0
        for batch in self.batches:
            items, earlier = batch.columns[-2:]
            for k in np.flatnonzero(earlier.is_valid().to_numpy(zero_copy_only=False)).tolist():
                flat = earlier[k].as_py()
                runs.setdefault(first + k, []).extend(zip(*(flat[c::4] for c in range(4)), strict=True))
                named[first + k] = [*named.get(first + k, []), *items[k].as_py()]
            first += batch.num_rows
        runs = {r: _united(own) for r, own in runs.items()}
        n_hit = np.zeros(self.rows, np.int64)
        for r, own in runs.items():
            n_hit[r] = sum(run[1] - run[0] for run in own)
        ordered = {id(i): i for i in named.values()}
        ordered = {k: sorted(set(i)) for k, i in ordered.items()}
        return n_words, n_hit, {r: ordered[id(i)] for r, i in named.items()}, runs

    def _search(self) -> tuple[dict[int, list[str]], dict[int, list[tuple[int, ...]]]]:
        runs = {}
        symbols, row, word, begin, end = (np.concatenate(c) for c in zip(*self.kept, strict=True))
        phrase, at = FmIndex(symbols).search(self.sought.windows, self.sought.lengths)
        if not len(phrase):
            return {}, runs
        depth = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(depth, at, 1)
        np.subtract.at(depth, at + self.sought.lengths[phrase], 1)
        inside = np.cumsum(depth[:-1]) > 0
        edge = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
        opens, closes = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0) - 1
        for r, *run in zip(*(c.tolist() for c in (row[opens], word[opens], word[closes] + 1, begin[opens], end[closes])), strict=True):
            runs.setdefault(r, []).append(tuple(run))
        groups: dict[int, list[int]] = {}
        for r, g in np.unique(np.stack([row[at], self.sought.group[phrase]]), axis=1).T.tolist():
            groups.setdefault(r, []).append(g)
        # Texts that quote the same passages share one list of names.
        names = {own: self._names(own) for own in set(map(tuple, groups.values()))}
        return {r: names[tuple(own)] for r, own in groups.items()}, runs

    def _names(self, groups: tuple[int, ...]) -> list[str]:
        owners = np.unique(np.concatenate([self.sought.owners[g] for g in groups]))
        return [self.sought.items[o] for o in owners.tolist() if self.sought.items[o] is not None]


def _united(runs: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Runs in order, those that overlap or touch made one."""
    out: list[tuple[int, ...]] = []
    for run in sorted(runs):
        if out and run[0] <= out[-1][1]:
            last = out.pop()
            run = (last[0], max(last[1], run[1]), last[2], max(last[3], run[3]))
        out.append(run)
    return out


def _shards(batches: Iterator[pa.RecordBatch], sought: Phrases, text: int) -> Iterator[Shard]:
    shard = Shard(sought)
    for batch in batches:
        shard.add(batch, text)
        if shard.symbols >= SHARD_SYMBOLS or shard.bytes >= SHARD_BYTES:
            yield shard
            shard = Shard(sought)
    if shard.batches:
        yield shard


def _noted(shared: Broadcast, text: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with what this part and earlier ones found."""
    for shard in _shards(batches, shared.value, text):
        _, _, named, runs = shard.hits()
        row = 0
        for batch in shard.batches:
            rows = range(row, row + batch.num_rows)
            items = pa.array([named.get(r, []) if r in runs else None for r in rows], pa.list_(pa.string()))
            flat = pa.array([[x for run in runs[r] for x in run] if r in runs else None for r in rows], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], items, flat], batch.schema.names)
            row = rows.stop


def _searched_but_for_last(docs: DataFrame, text: str, sought: Benchmark) -> tuple[DataFrame, Broadcast]:
    """``docs`` with the columns of _EARLIER after a search for all parts but the last, and that part, sent to every task."""
    spark = docs.sparkSession
    found = docs.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in _EARLIER.items()))
    schema, place, before = found.schema, docs.columns.index(text), None
    for k, part in enumerate(sought, 1):
        shared = spark.sparkContext.broadcast(part)
        if k == len(sought.parts):
            return found, shared
        path = f"{storage.new_run_dir(spark, 'benchmark-search')}/texts"
        found.mapInArrow(released(partial(_noted, shared, place)), schema).write.parquet(path)
        shared.destroy()
        if before:
            storage.remove_own(spark, before)
        found, before = spark.read.schema(schema).parquet(path), path
    raise ValueError("a benchmark has at least one part")


def benchmark_hits(docs: DataFrame, id: str, text: str, sought: Benchmark) -> DataFrame:
    """``id``, n_words, n_hit (words inside any occurrence), items (ids found, sorted as strings) and spans (first byte, byte after the last) of every row."""
    rows, shared = _searched_but_for_last(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", sought)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shared.value, 1):
            n_words, n_hit, named, runs = shard.hits()
            row = 0
            for batch in shard.batches:
                rows = range(row, row + batch.num_rows)
                items = pa.array([named.get(r, []) for r in rows], pa.list_(pa.string()))
                cut = pa.array([[x for run in runs.get(r, []) for x in run[2:]] for r in rows], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n_words[rows.start : rows.stop]), pa.array(n_hit[rows.start : rows.stop]), items, cut],
                    ["id", "n_words", "n_hit", "items", "edges"],
                )
                row = rows.stop

    found = rows.mapInArrow(
        released(searched), f"id {docs.schema[id].dataType.simpleString()}, n_words long, n_hit long, items array<string>, edges array<long>"
    )
    starts = F.filter("edges", lambda _, k: k % 2 == 0)
    spans = F.zip_with(starts, F.filter("edges", lambda _, k: k % 2 == 1), lambda b, e: F.struct(b.alias("begin"), e.alias("end")))
    return found.select(F.col("id").alias(id), "n_words", "n_hit", "items", spans.alias("spans"))


def without_benchmark(docs: DataFrame, text: str, sought: Benchmark) -> DataFrame:
    """The rows of ``docs`` with every occurrence cut out of ``text``, until none is left. Rows of which no word is left go; others stay, whether hit or not."""
    clean, open_ = None, docs
    while True:
        searched = stored(_cut(open_, text, sought), "cut-texts")
        settled = searched.where(~F.col(_CUT)).select(*docs.columns)
        clean = settled if clean is None else clean.unionByName(settled)
        open_ = searched.where(F.col(_CUT)).select(*docs.columns)
        if open_.isEmpty():
            return clean


def _cut(docs: DataFrame, text: str, sought: Benchmark) -> DataFrame:
    """``docs`` after one search, and whether it cut anything out of a row."""
    rows, shared = _searched_but_for_last(docs, text, sought)
    place = docs.columns.index(text)

    def without(data: bytes, runs: list[tuple[int, ...]]) -> str:
        kept, at = [], 0
        for _, _, begin, end in runs:
            kept.append(data[at:begin])
            at = end
        return b"".join([*kept, data[at:]]).decode()

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shared.value, place):
            n_words, n_hit, _, runs = shard.hits()
            left = (n_hit == 0) | (n_hit < n_words)
            row = 0
            for batch in shard.batches:
                batch = batch.select(range(len(batch.columns) - len(_EARLIER)))
                own = {r - row: s for r, s in runs.items() if row <= r < row + batch.num_rows}
                if own:
                    texts = batch.column(place).to_pylist()
                    for r, s in own.items():
                        texts[r] = without(texts[r].encode(), s)
                    batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
                rows = slice(row, row + batch.num_rows)
                batch = pa.RecordBatch.from_arrays([*batch.columns, pa.array(n_hit[rows] > 0)], [*batch.schema.names, _CUT])
                yield batch.filter(pa.array(left[rows]))
                row = rows.stop

    return rows.mapInArrow(released(cleaned), docs.select("*", F.lit(False).alias(_CUT)).schema)
