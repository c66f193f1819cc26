"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Closeness is the inner product of the vectors' components, each scaled by 256 and
rounded down, so scores are whole numbers. An anchor's positives are its closest rows
of the same label; its negatives for one of them are the closest of other labels whose
score lies between two shares of the positive's.

Both searches prune. A task puts its rows into buckets of like length, longest first,
and keeps a sorted list of values for each coordinate. Once an anchor has found enough
rows, another one must exceed the least of their scores. Given the longest length in a
bucket, that bounds the angle to the anchor, and with it the values that a row may have
in each coordinate. Rows within the feasible ranges of the anchor's largest coordinates
are verified exactly. Nothing else can be a result, so none is lost.

Anchors are searched in blocks of bounded size, each against all rows. Every task keeps
only the best rows of each anchor, and these are merged.

Rows take no part if their id, label or vector is null, if a component is null or not
finite, or if the vector is shorter or longer than most. Of rows with one id, the one
with the smallest label, then vector, counts. Ties go to the smaller id. Scaled
components beyond 2 ** 22 in size are taken as 2 ** 22.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven import storage
from clickhaven.llm.memory import released
from clickhaven.llm.stored import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
ANCHOR_BLOCK = 4_096
#: Rows searched together, and rows in a bucket.
CHUNK, BUCKET = 1 << 16, 1 << 12
#: Coordinates whose ranges are intersected.
FOCUS = 3
_LARGEST = 1 << 22
_NOTHING = -(1 << 62)


class LengthBucket:
    """Rows of like length, and for each coordinate their order by its value in the unit vector."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        unit = (vectors / np.maximum(lengths, 1)[:, None]).T
        self.order = np.argsort(unit, axis=1).astype(np.int32)
        self.values = np.take_along_axis(unit, self.order, 1)
        self.unit = unit

    def may_reach(self, anchor: np.ndarray, length: float, score: float) -> np.ndarray:
        """Rows whose inner product with the anchor may be ``score`` or more."""
        if score <= 0 or not length or not self.longest:
            return np.arange(len(self.ids)) if score <= 0 else np.zeros(0, np.int64)
        cosine = score / (length * self.longest) - 1e-9
        if cosine > 1:
            return np.zeros(0, np.int64)
        focus = np.argpartition(-np.abs(anchor), min(FOCUS, len(anchor)) - 1)[:FOCUS]
        own, reach = np.arccos(np.clip(anchor[focus] / length, -1, 1)), np.arccos(cosine)
        low, high = np.cos(np.minimum(own + reach, np.pi)) - 1e-9, np.cos(np.maximum(own - reach, 0)) + 1e-9
        ranges = [(np.searchsorted(self.values[f], a), np.searchsorted(self.values[f], b, "right"), f, a, b) for f, a, b in zip(focus, low, high, strict=True)]
        ranges.sort(key=lambda r: r[1] - r[0])
        begin, end, f, _, _ = ranges[0]
        found = self.order[f, begin:end]
        for begin, end, f, a, b in ranges[1:]:
            if end - begin < len(self.ids):
                value = self.unit[f, found]
                found = found[(value >= a) & (value <= b)]
        return found


def length_buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[LengthBucket]:
    lengths = np.sqrt((vectors * vectors).sum(1))
    order = np.argsort(-lengths, kind="stable")
    for first in range(0, len(order), BUCKET):
        own = order[first : first + BUCKET]
        yield LengthBucket(ids[own], labels[own], vectors[own], lengths[own])


@dataclass
class Anchors:
    """vectors: a row for each anchor. least, most: a row of scores for each anchor, between which it looks for rows; several searches share one pass."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    wanted: int

    def search(self, chunks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best rows of each search of each anchor, best first; unused places have the score _NOTHING."""
        shape = (*self.least.shape, self.wanted)
        ids, scores = np.zeros(shape, np.int64), np.full(shape, _NOTHING)
        lengths = np.sqrt((self.vectors * self.vectors).sum(1))
        for chunk in chunks:
            for bucket in length_buckets(*chunk):
                for k in range(len(self.ids)):
                    # Until a search has enough rows its own limit counts, then its worst row.
                    needed = np.maximum(self.least[k], scores[k, :, -1])
                    open_ = np.flatnonzero(needed <= self.most[k])
                    if not len(open_):
                        continue
                    found = bucket.may_reach(self.vectors[k], lengths[k], needed[open_].min())
                    fits = (bucket.labels[found] == self.labels[k]) == self.same_label
                    found = found[fits & (bucket.ids[found] != self.ids[k])]
                    if not len(found):
                        continue
                    exact = (bucket.vectors[found] @ self.vectors[k]).astype(np.int64)
                    for s in open_.tolist():
                        some = np.flatnonzero((exact >= needed[s]) & (exact <= self.most[k, s]))
                        if len(some) > 4 * self.wanted:
                            worst = np.partition(exact[some], len(some) - self.wanted)[len(some) - self.wanted]
                            some = some[exact[some] >= worst]
                        if len(some):
                            names, values = np.append(ids[k, s], bucket.ids[found[some]]), np.append(scores[k, s], exact[some])
                            best = np.lexsort((names, -values))[: self.wanted]
                            ids[k, s], scores[k, s] = names[best], values[best]
        return ids, scores


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= CHUNK:
            yield _joined(held)
            held = []
    if sum(b.num_rows for b in held):
        yield _joined(held)


def _joined(held: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(np.concatenate(c) for c in zip(*((b.column(0).to_numpy(), b.column(1).to_numpy(), _matrix(b.column(2), b.num_rows)) for b in held if b.num_rows), strict=True))


def _searched(rows: DataFrame, anchors: DataFrame, n: int, wanted: int, path: str) -> DataFrame:
    """Of each anchor and search: ``found``, its best rows as an array of (score, other), best first.

    anchors: id, label, v and, for negatives, positives as an array of (score, other).
    """
    spark, same_label = rows.sparkSession, "positives" not in anchors.columns
    blocks = -(-n // ANCHOR_BLOCK)
    tasks = spark.sparkContext.defaultParallelism
    for number in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not some.num_rows:
            continue
        if same_label:
            least, most = np.full((some.num_rows, 1), _NOTHING + 1), np.full((some.num_rows, 1), 1 << 62)
        else:
            scores = [[p["score"] for p in own] for own in some["positives"].to_pylist()]
            each = np.array([own + [-1] * (POSITIVES - len(own)) for own in scores], np.int64).reshape(some.num_rows, -1)
            # A score below zero leaves no room between its shares.
            least, most = np.where(each < 0, 0, -(-each * LEAST_PERCENT // 100)), np.where(each < 0, -1, each * MOST_PERCENT // 100)
        block = Anchors(some["id"].to_numpy(), some["label"].to_numpy(), _matrix(some["v"].chunk(0), some.num_rows), least, most, same_label, wanted)
        shared = spark.sparkContext.broadcast(block)

        def best(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, scores = shared.value.search(_chunks(batches))
            anchor, search, place = np.nonzero(scores > _NOTHING)
            pair, first = np.unique(anchor * scores.shape[1] + search, return_index=True)
            found = pa.StructArray.from_arrays([pa.array(scores[anchor, search, place]), pa.array(ids[anchor, search, place])], ["score", "other"])
            bounds = pa.array(np.append(first, len(anchor)).astype(np.int32))
            columns = [pa.array(shared.value.ids[pair // scores.shape[1]]), pa.array(pair % scores.shape[1]), pa.ListArray.from_arrays(bounds, found)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "search", "found"])

        near = rows.select("id", "label", "v").coalesce(tasks).mapInArrow(released(best), _FOUND)
        near.write.mode("append").parquet(path)
        shared.destroy()
    # Best first: the higher score, then the smaller id.
    ahead = lambda a, b: F.when(a["score"] != b["score"], F.when(a["score"] > b["score"], -1).otherwise(1)).when(a["other"] < b["other"], -1).when(a["other"] > b["other"], 1).otherwise(0)
    merged = F.slice(F.array_sort(F.flatten(F.collect_list("found")), ahead), 1, wanted)
    return spark.read.schema(_FOUND).parquet(path).groupBy("id", "search").agg(merged.alias("found"))


_FOUND = "id long, search long, found array<struct<score: long, other: long>>"


def hard_negatives(table: DataFrame, id: str, vector: str, label: Column, is_anchor: Column) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    label: a whole number. is_anchor: condition on ``id`` that picks the anchors.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id).cast("long").alias("id"), label.cast("long").alias("label"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    common = rows.groupBy(F.size("v").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if common is None:
        return empty
    scaled = F.transform("v", lambda x: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.floor(x * SCALE))).cast("int"))
    rows = rows.where(F.size("v") == common["n"]).select("id", "asks", F.struct("label", scaled.alias("v")).alias("row"))
    rows = stored(rows.groupBy("id").agg(F.max("asks").alias("asks"), F.min("row").alias("row")).select("id", "asks", "row.*"), "scaled-vectors")
    anchors = rows.where("asks").select("id", "label", "v")
    n = anchors.count()
    if not n:
        return empty
    path = storage.new_run_dir(spark, "negatives")
    positives = _searched(rows, anchors, n, POSITIVES, f"{path}/positives").select("id", F.col("found").alias("positives"))
    with_positives = stored(anchors.join(positives, "id"), "positives")
    if with_positives.isEmpty():
        return empty
    found = _searched(rows, with_positives, n, NEGATIVES, f"{path}/negatives")
    pairs = found.join(with_positives.select("id", "positives"), "id").withColumn("positive", F.get("positives", F.col("search").cast("int")))
    ranked = pairs.select("id", "positive", F.posexplode("found").alias("place", "negative"))
    return ranked.select(
        F.col("id").alias("anchor_id"), F.col("positive.other").alias("positive_id"), (F.col("place") + 1).alias("rank"),
        F.col("negative.other").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"),
    )
