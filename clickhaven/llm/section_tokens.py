"""Token counts of a text's sections from one encoding of the whole text.

Every text is encoded once. Each token has a span of characters, and sections are
spans too, so counting is an interval join within the row. A token that crosses a
boundary belongs to the section that holds its first character, and to that one
only; sections that overlap each count it. Tokens that begin in no section are
counted apart, so sections that cover a text once add up to its total.

Null and empty texts have no tokens; null sections count as none, and a section
beyond the text holds 0 tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven.llm import tokens
from clickhaven.llm.memory import released


def windows(text: Column, characters: int) -> Column:
    """Sections of so many characters each, the last one shorter: an array of (begin, end)."""
    n = F.length(text)
    begins = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(characters))
    return F.when(n > 0, F.transform(begins, lambda b: F.struct(b.alias("begin"), F.least(b + characters, n).alias("end"))))


def section_token_counts(docs: DataFrame, id: str, text: str, sections: Column, tokenizer: str) -> DataFrame:
    """``id``, n_tokens of the whole text, n_outside, and ``sections`` as an array of (begin, end, n_tokens), one row per row of docs.

    sections: array of structs of two integers, the first character and the one
    after the last. tokenizer: path of a tokenizers file whose tokens never reach
    across a blank.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    parts = F.coalesce(sections, F.array())
    rows = docs.select(
        F.col(id).alias("id"),
        F.col(text).alias("text"),
        F.transform(parts, lambda s: s["begin"].cast("long")).alias("begins"),
        F.transform(parts, lambda s: s["end"].cast("long")).alias("ends"),
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(definition.value, with_starts=True)
        for batch in batches:
            begins, ends = (batch.column(k).to_pylist() for k in (2, 3))
            total, outside, held = [], [], []
            for found in encoder.encode(batch.column(1)):
                for k in range(len(found.bounds) - 1):
                    at = found.starts[found.bounds[k] : found.bounds[k + 1]]
                    b, e = np.array(begins[found.first_row + k], np.int64), np.array(ends[found.first_row + k], np.int64)
                    low, high = np.searchsorted(at, b), np.searchsorted(at, e)
                    depth = np.zeros(len(at) + 1, np.int64)
                    np.add.at(depth, low, 1)
                    np.subtract.at(depth, np.maximum(high, low), 1)
                    total.append(len(at))
                    outside.append(int((np.cumsum(depth[:-1]) == 0).sum()))
                    held.append(np.maximum(high - low, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(outside, pa.int64()), batch.column(2), batch.column(3), pa.array(held, pa.list_(pa.int64()))],
                ["id", "n_tokens", "n_outside", "begins", "ends", "counts"],
            )

    kind = docs.schema[id].dataType.simpleString()
    found = rows.mapInArrow(released(counted), f"id {kind}, n_tokens long, n_outside long, begins array<long>, ends array<long>, counts array<long>")
    joined = F.transform(F.arrays_zip("begins", "ends", "counts"), lambda s: F.struct(s["begins"].alias("begin"), s["ends"].alias("end"), s["counts"].alias("n_tokens")))
    return found.select(F.col("id").alias(id), "n_tokens", "n_outside", joined.alias("sections"))
