"""Packing token sequences of several permitted lengths by best fit.

Texts are packed from the longest to the shortest. Each goes to the open sequence
that it fills best. If it fits none, a new one opens, of the permitted length that
costs least for what it can hold: the text itself and the shorter ones still to come.
In the end each sequence shrinks to the shortest permitted length that holds its
contents. A text longer than the longest sequence is cut into full sequences and a
rest, so no token is lost.

Every task encodes and packs the texts of its own partition in blocks, so nothing is
shuffled and memory is bounded; only a block's last few sequences can be less than full.

Null and empty texts count as their end id alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.llm import tokens
from clickhaven.llm.memory import released

#: Permitted lengths, and what a sequence costs beyond its length.
CAPACITIES = (2_048, 4_096, 8_192, 16_384)
OVERHEAD = 64
#: A block ends at either number. Its rows leave in batches of so many pieces.
BLOCK_PIECES, BLOCK_TOKENS = 100_000, 1 << 21
BATCH_PIECES = 512


def pack(lengths: np.ndarray, capacities: Sequence[int], overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each length, none above the largest capacity: number of its sequence and place in it; and each sequence's capacity."""
    capacities = np.sort(np.asarray(capacities))
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    after = np.concatenate([np.cumsum(falling[::-1])[::-1], [0]])
    # For each text and capacity: the shorter texts to come that could still fill the sequence.
    room = capacities[None, :] - falling[:, None]
    first = np.maximum(np.searchsorted(-falling, -room.ravel(), "left").reshape(room.shape), np.arange(1, len(falling) + 1)[:, None])
    content = falling[:, None] + np.minimum(room, after[first])
    cost = np.where(room >= 0, (overhead + capacities) / np.maximum(content, 1), np.inf)
    opened = capacities[cost.argmin(1)].tolist() if len(falling) else []
    number, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[tuple[int, int]] = []
    used: list[int] = []
    for k, (text, length) in enumerate(zip(order.tolist(), falling.tolist(), strict=True)):
        at = bisect_left(free, (length, -1))
        if at < len(free):
            left, sequence = free.pop(at)
        else:
            left, sequence = opened[k], len(used)
            used.append(0)
        number[text], place[text] = sequence, used[sequence]
        used[sequence] += length
        if left > length:
            insort(free, (left - length, sequence))
    return number, place, capacities[np.searchsorted(capacities, np.array(used, np.int64))]


def packed_sequences(docs: DataFrame, id: str, text: str, tokenizer: str, end_id: int, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Each text's token ids and where they go: ``id``, text_start (tokens of the text before), n_tokens, sequence_id, sequence_start, sequence_length and token_ids, one row per piece.

    tokenizer: path of a tokenizers file whose tokens never reach across a blank.
    end_id: follows the last token of each text.
    """
    longest = max(capacities)
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(definition.value)
        done = TaskContext.get().partitionId() << 40
        held: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]] = []

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal done
            names = pa.concat_arrays([h[0] for h in held])
            start, size, ids = (np.concatenate([h[k] for h in held]) for k in (1, 2, 3))
            number, place, capacity = pack(size, capacities)
            done += len(capacity)
            columns = [names, *map(pa.array, (start, size, done - len(capacity) + number, place, capacity[number]))]
            # Pieces are in order of their texts, so the ids lie one piece after the other.
            bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)))
            rows = pa.RecordBatch.from_arrays(columns, ["id", "text_start", "n_tokens", "sequence_id", "sequence_start", "sequence_length", "token_ids"])
            for k in range(0, rows.num_rows, BATCH_PIECES):
                yield rows.slice(k, BATCH_PIECES)

        for batch in batches:
            for found in encoder.encode(batch.column(1)):
                n = np.diff(found.bounds) + 1
                pieces = -(-n // longest)
                row = np.repeat(np.arange(len(n)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
                names = batch.column(0).take(pa.array(found.first_row + row))
                held.append((names, start, np.minimum(n[row] - start, longest), np.insert(found.ids, found.bounds[1:], end_id)))
                if sum(len(h[1]) for h in held) >= BLOCK_PIECES or sum(len(h[3]) for h in held) >= BLOCK_TOKENS:
                    yield from block()
                    held = []
        if held:
            yield from block()

    kind = docs.schema[id].dataType.simpleString()
    schema = f"id {kind}, text_start long, n_tokens long, sequence_id long, sequence_start long, sequence_length long, token_ids array<int>"
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(released(packed), schema).withColumnRenamed("id", id)
