"""Token ids of a corpus as Huffman-coded files, in order of the documents.

Documents are dealt to ranges of their id and encoded once. The counts of all ids
give one canonical code for the whole corpus. Files are Parquet tables of blocks;
each block can be decoded alone, and bit positions at regular steps let its
stretches be decoded side by side. A block holds whole documents.

Null texts count as empty. Each document ends in an end id, so none is without
ids. Documents without an id come first; rows that share one lie next to each
other, in order of their texts' hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven import storage
from clickhaven.llm import huffman, tokens
from clickhaven.llm.memory import released

BLOCK_IDS = 1 << 18
#: Pieces of text that a worker remembers with their ids.
REMEMBERED = 1 << 21
#: Ids are 32-bit in the intermediate table; its compression takes the empty halves out.
_BLOCKS = "part int, before long, doc_ids array<long>, lengths array<int>, {payload}"


def _blocks(docs: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = tokens.encoder(definition, remembered=REMEMBERED)
    part, before, counts = TaskContext.get().partitionId(), 0, np.zeros(0, np.int64)
    held: list[tuple[list, np.ndarray, np.ndarray]] = []

    def block(counted: np.ndarray) -> pa.RecordBatch:
        lengths = np.concatenate([h[1] for h in held]) if held else np.zeros(0, np.int64)
        ids = np.concatenate([h[2] for h in held]) if held else np.zeros(0, np.int32)
        used = np.flatnonzero(counted)
        row = [part, before, [i for h in held for i in h[0]], lengths, ids.astype("<u4").tobytes(), used, counted[used]]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        names = ["part", "before", "doc_ids", "lengths", "ids", "used", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

    for batch in docs:
        for found in encoder.encode(batch.column(1)):
            lengths = np.diff(found.bounds) + 1
            ids = np.insert(found.ids, found.bounds[1:], end_id)
            top = np.bincount(ids, minlength=len(counts))
            top[: len(counts)] += counts
            counts = top
            held.append((batch.column(0).slice(found.first_row, len(lengths)).to_pylist(), lengths, ids))
            if sum(len(h[2]) for h in held) >= BLOCK_IDS:
                yield block(np.zeros(0, np.int64))
                before += sum(len(h[2]) for h in held)
                held = []
    yield block(counts)


def write_token_files(docs: DataFrame, id: str, text: str, tokenizer: str, end_id: int, path: str) -> None:
    """Encode ``text`` of every row in ascending order of ``id`` and write ``blocks`` and ``codes`` under ``path``, a new folder.

    tokenizer: path of a tokenizers file whose tokens never reach across a blank.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    ordered = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    schema = _BLOCKS.format(payload="ids binary, used array<int>, counts array<long>")
    plain = f"{storage.new_run_dir(spark, 'token-ids')}/plain"
    ordered.mapInArrow(released(lambda docs: _blocks(docs, definition.value, end_id)), schema).write.option("compression", "zstd").parquet(plain)
    blocks = spark.read.schema(schema).parquet(plain)

    total = blocks.select(F.explode(F.arrays_zip("used", "counts")).alias("c")).groupBy("c.used").agg(F.sum("c.counts").alias("n")).toPandas()
    counts = np.zeros(int(total["used"].max()) + 1 if len(total) else 1, np.int64)
    counts[total["used"].to_numpy(int)] = total["n"].to_numpy()
    lengths = huffman.code_lengths(counts)
    code = huffman.codes(lengths)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                bits, checkpoints = huffman.pack(np.frombuffer(batch.column(4)[k].as_buffer(), "<u4"), lengths, code)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(k, 1) for c in range(4)), pa.array([bits], pa.binary()), pa.array([checkpoints], pa.list_(pa.int64()))],
                    ["part", "before", "doc_ids", "lengths", "bits", "checkpoints"],
                )

    coded_schema = _BLOCKS.format(payload="bits binary, checkpoints array<long>")
    blocks.drop("used", "counts").mapInArrow(coded, coded_schema).write.parquet(f"{path}/blocks")
    storage.remove_own(spark, plain)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files under ``path``: id, start (ids of all documents before it), n_tokens and ids_crc32, one row per document."""
    schema = _BLOCKS.format(payload="bits binary, checkpoints array<long>")
    blocks = spark.read.schema(schema).parquet(f"{path}/blocks")
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").first()["lengths"], np.uint8)
    sizes = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    starts, at = {}, 0
    for row in sorted(sizes.collect()):  # one row for each range of ids
        starts[row["part"]] = at
        at += row["n"] or 0
    table = huffman.decoding_table(lengths, huffman.codes(lengths))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, before = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                sizes = batch.column(3)[k].values.to_numpy(zero_copy_only=False).astype(np.int64)
                ends = np.cumsum(sizes)
                checkpoints = batch.column(5)[k].values.to_numpy(zero_copy_only=False)
                ids = huffman.unpack(batch.column(4)[k].as_py(), int(ends[-1]) if len(ends) else 0, checkpoints, table).astype("<u4")
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2)[k].values, pa.array(starts[part] + before + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.mapInArrow(decoded, "id long, start long, n_tokens long, ids_crc32 long")
