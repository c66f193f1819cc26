"""Applying a trained text model to a whole table."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

from clickhaven.llm.memory import released


class TextModel(Protocol):
    def probabilities(self, texts: pa.Array) -> object:
        """A number from 0 to 1 for each text; null counts as empty."""


def with_probability(docs: DataFrame, text: str, model: TextModel, name: str, keep_text: bool = True) -> DataFrame:
    """``docs`` with the model's probability for ``text`` in the new column ``name``, and without ``text`` unless it is kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if keep_text or c != text]
    rows = docs.select(*kept, text) if not keep_text else docs
    at = rows.columns.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(shared.value.probabilities(batch.column(at)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], found], [*kept, name])

    return rows.mapInArrow(released(scored), docs.select(*kept).schema.add(name, "double"))
