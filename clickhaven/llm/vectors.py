"""Nearest vectors through an inverted multi-index.

Each vector is cut into two halves, and each half is quantised by its own k-means
centroids, so two hundred centroids make ten thousand cells. A query walks the cells
in order of summed distance with a heap until it has met a given share of all entries;
those are ranked by their exact distance. Centroids are trained on a bounded sample;
every vector is indexed. The share is what recall costs: vectors without any clusters
need half of the entries for nineteen neighbours in twenty, clustered ones far less.

Entries are stored by the cell of their first half, and tasks keep them as one list for
each cell, so a query only meets the lists within its reach. Queries are searched in
blocks of those whose first halves are alike; a block reads only the cells that one of
them reaches. Blocks follow each other, so the driver never holds more than one.

Copies of one vector can only add as many neighbours as are asked for, so of each
distinct vector no more ids than that (and one) enter the index, and equal queries
are searched once.

Vectors take no part if they are null, all zero, hold null or non-finite components,
or differ in length from most. Rows with the query's own id are not its neighbours.
Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickhaven import storage
from clickhaven.llm.memory import released
from clickhaven.llm.stored import stored

TRAINING_VECTORS = 20_000
#: A query walks on until its cells hold this share of the entries.
SHARE = 0.5
MAX_CENTROIDS = 128
QUERY_BLOCK = 4_096
#: Entries that a task searches together.
CHUNK = 1 << 16


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means from distinct random points; a centroid that loses all its points stays where it is."""
    rng = np.random.default_rng(7)
    points = np.unique(points, axis=0)
    found = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _squared(points, found).argmin(1)
        count = np.bincount(nearest, minlength=len(found))
        order = np.argsort(nearest, kind="stable")
        full = np.flatnonzero(count)
        found[full] = np.add.reduceat(points[order], (np.cumsum(count) - count)[full], axis=0) / count[full, None]
    return found


def reach(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, entries: float) -> float:
    """How far a query must go: cells are met in ascending order of first[i] + second[j] until they hold ``entries``.

    sizes: entries of each cell, a row for each i.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    x, y, sizes = first[a].tolist(), second[b].tolist(), sizes[np.ix_(a, b)].tolist()
    heap, met, sum_ = [(x[0] + y[0], 0, 0)], 0, 0.0
    while heap and met < entries:
        sum_, i, j = heapq.heappop(heap)
        met += sizes[i][j]
        if j + 1 < len(y):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
    return sum_


class _Lists:
    """Some entries as inverted lists, one for each cell that has any."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
        order = np.lexsort((j, i))
        self.ids, self.vectors = ids[order], vectors[order]
        opens = np.flatnonzero((np.diff(i[order], prepend=-1) != 0) | (np.diff(j[order], prepend=-1) != 0))
        self.i, self.j = i[order][opens], j[order][opens]
        self.first, self.count = opens, np.diff(np.append(opens, len(order)))

    def within(self, first: np.ndarray, second: np.ndarray, reach: float) -> np.ndarray:
        """Entries of the cells no farther than ``reach``."""
        near = np.flatnonzero(first[self.i] + second[self.j] <= reach)
        count = self.count[near]
        ends = np.cumsum(count)
        return np.repeat(self.first[near] - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)


class _Block:
    """Some queries, how far each must go, and its distances to all centroids."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, reach: np.ndarray, halves: tuple) -> None:
        half = halves[0].shape[1]
        self.queries, self.vectors, self.reach = queries, vectors, reach
        self.first, self.second = _squared(vectors[:, :half], halves[0]), _squared(vectors[:, half:], halves[1])

    def cells(self) -> list[int]:
        """First halves' centroids that any of the queries reaches."""
        return np.flatnonzero((self.first + self.second.min(1)[:, None] <= self.reach[:, None]).any(0)).tolist()

    def nearest(self, lists: _Lists, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact distances of each query's k nearest among the entries within its reach; -1 where there are fewer."""
        found, score = np.full((len(self.queries), k), -1), np.full((len(self.queries), k), np.inf)
        for row in range(len(self.queries)):
            met = lists.within(self.first[row], self.second[row], self.reach[row])
            exact = np.sqrt(((lists.vectors[met] - self.vectors[row]) ** 2).sum(1))
            if len(met) > k:
                near = np.flatnonzero(exact <= np.partition(exact, k - 1)[k - 1])
                met, exact = met[near], exact[near]
            best = np.lexsort((lists.ids[met], exact))[:k]
            found[row, : len(best)], score[row, : len(best)] = lists.ids[met[best]], exact[best]
        return found, score


def nearest_vectors(table: DataFrame, id: str, vector: str, is_query: Column, k: int = 10, share: float = SHARE) -> DataFrame:
    """query_id, rank (from 1), the neighbour's ``id`` and score, its Euclidean distance in double precision.

    is_query: condition on ``id`` that picks the queries; all rows are candidates.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sound = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & sound)
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{id}` long, score double")
    rows = rows.where(F.size("v") == common["n"])
    copies = rows.groupBy("id", "v").agg(F.max("asks").alias("asks")).withColumn("copy", F.row_number().over(Window.partitionBy("v").orderBy("id")))
    kept = stored(copies.where(F.col("copy") <= k + 1).select("id", "v", "copy"), "vectors")

    half = max(1, common["n"] // 2)
    distinct = kept.where("copy = 1")
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).select("v").toArrow()
    sample = _matrix(sample["v"].combine_chunks(), sample.num_rows)
    many = int(np.clip(distinct.count() // 4, 2, MAX_CENTROIDS))
    halves = centroids(sample[:, :half], many), centroids(sample[:, half:], many)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1), batch.num_rows)
            cells = (pa.array(_squared(x, c).argmin(1), pa.int32()) for x, c in zip((v[:, :half], v[:, half:]), halves, strict=True))
            yield pa.RecordBatch.from_arrays([*batch.columns, *cells], ["id", "v", "i", "j"])

    path = storage.new_run_dir(spark, "vector-cells")
    cells = kept.select("id", "v").mapInArrow(released(placed), _CELLS)
    cells.repartitionByRange("i", "j", "id").write.partitionBy("i").parquet(f"{path}/index")
    index = spark.read.schema(_CELLS).parquet(f"{path}/index").select("id", "v", "i", "j")
    sizes = np.zeros((len(halves[0]), len(halves[1])), np.int64)
    for row in index.groupBy("i", "j").count().collect():  # at most MAX_CENTROIDS squared
        sizes[row["i"], row["j"]] = row["count"]

    # Equal queries are known by their smallest id and searched once.
    asking = rows.where("asks").groupBy("v").agg(F.min("id").alias("query"))

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(0), batch.num_rows)
            first, second = _squared(v[:, :half], halves[0]), _squared(v[:, half:], halves[1])
            far = [reach(a, b, sizes, share * sizes.sum()) for a, b in zip(first, second, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far, pa.float64()), pa.array(first.argmin(1), pa.int32())], ["v", "query", "reach", "cell"])

    asking = stored(asking.mapInArrow(released(reached), "v array<double>, query long, reach double, cell int"), "queries")
    if asking.isEmpty():
        return spark.createDataFrame([], f"query_id long, rank int, `{id}` long, score double")
    for some in _blocks(asking):
        block = _Block(some["query"].to_numpy(), _matrix(some["v"].combine_chunks(), some.num_rows), some["reach"].to_numpy(), halves)
        shared = spark.sparkContext.broadcast(block)
        found = index.where(F.col("i").isin(block.cells())).coalesce(spark.sparkContext.defaultParallelism).mapInArrow(released(_search(shared, k + 1)), _FOUND)
        found.write.mode("append").parquet(f"{path}/found")
        shared.destroy()
    near = spark.read.schema(_FOUND).parquet(f"{path}/found")
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))).where(F.col("place") <= k + 1)
    # Back to every query: each drops itself from the common list.
    asks = rows.where("asks").select("id", "v").distinct().join(asking, "v").select(F.col("id").alias("query_id"), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    found = asks.join(near, "query").where("id != query_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id), "score")


_CELLS = "id long, v array<double>, i int, j int"
_FOUND = "query long, id long, score double"


def _blocks(asking: DataFrame) -> Iterator[pa.Table]:
    """The queries in blocks of about QUERY_BLOCK, those of like cells together. A cell with more is dealt to several."""
    sizes = sorted((r["cell"], r["count"]) for r in asking.groupBy("cell").count().collect())  # at most MAX_CENTROIDS
    cells, held = [], 0
    for cell, count in [*sizes, (None, QUERY_BLOCK + 1)]:
        if cells and held + count > QUERY_BLOCK:
            parts = -(-held // QUERY_BLOCK)
            for part in range(parts):
                some = asking.where(F.col("cell").isin(cells) & (F.pmod(F.xxhash64("query"), F.lit(parts)) == part)).toArrow()
                if some.num_rows:
                    yield some
            cells, held = [], 0
        cells.append(cell)
        held += count


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[_Lists]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= CHUNK:
            yield _joined(held)
            held = []
    if sum(b.num_rows for b in held):
        yield _joined(held)


def _joined(held: list[pa.RecordBatch]) -> _Lists:
    full = [b for b in held if b.num_rows]
    columns = ([b.column(k).to_numpy() if k != 1 else _matrix(b.column(k), b.num_rows) for b in full] for k in range(4))
    return _Lists(*map(np.concatenate, columns))


def _search(block, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = block.value
        best = np.full((len(asked.queries), 0), -1), np.full((len(asked.queries), 0), np.inf)
        for lists in _lists(batches):
            found = asked.nearest(lists, k)
            ids, scores = (np.hstack(pair) for pair in zip(best, found, strict=True))
            order = np.lexsort((ids, scores), axis=1)[:, :k]
            best = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        met = best[1] < np.inf
        query = np.repeat(asked.queries, met.sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[0][met]), pa.array(best[1][met])], ["query", "id", "score"])

    return search
