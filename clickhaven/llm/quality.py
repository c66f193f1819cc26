"""Text quality from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector drawn from its hash. A word's
context vector is the sum of the index vectors of its neighbours and of its own
shape (capitals, digits, symbols, or a repeat of the word before) over the whole
corpus; a document's vector is the mean over its words. A network of two layers,
trained on a bounded sample of labelled documents, turns that into a probability,
whose temperature is set on labelled documents that training did not see.

Words share a fixed number of hash buckets, so the table of context vectors has
the same size (2 MB) for any corpus: each task sums its own share, and one
shuffle adds the shares up.

Null and empty texts get the probability of a document without words. Documents
are never dropped, and repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven.llm import words
from clickhaven.llm.memory import released

DIMENSIONS = 32
WORD_BUCKETS = 1 << 14
SHAPE_BUCKETS = 1 << 10
HIDDEN = 24
#: At most so many labelled texts train the network, none longer than MAX_TRAINING_BYTES.
TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 50_000

#: Bytes by kind: capitals, other letters, digits; symbols stand for themselves.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[0x41:0x5B] = 1
_KIND[0x61:0x7B] = _KIND[0x80:] = 2
_KIND[0x30:0x3A] = 3
_REPEATED = 0


def _index_vectors(buckets: int, seed: int) -> np.ndarray:
    """Four entries of +1 or -1 in each row, all else zero."""
    rng = np.random.default_rng(seed)
    out = np.zeros((buckets, DIMENSIONS), np.float32)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (buckets, 1)), axis=1)[:, :4]
    np.put_along_axis(out, places, rng.choice(np.array([-1, 1], np.float32), (buckets, 4)), axis=1)
    return out


_WORD_INDEX = _index_vectors(WORD_BUCKETS, 1)
_SHAPE_INDEX = _index_vectors(SHAPE_BUCKETS, 2)


def _buckets(part: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Word bucket and shape bucket of every word. A shape is the word's sequence of byte kinds, runs counted once."""
    kinds = _KIND[part.data]
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[part.starts] = True
    rank = np.cumsum(new)
    value = np.where(new, kinds.astype(np.int64) * 2 + 1, 0)
    sums = np.concatenate([[0], np.cumsum(value * rank)])
    plain = np.concatenate([[0], np.cumsum(value)])
    first = rank[part.starts] - 1 if len(part.starts) else np.zeros(0, np.int64)
    total = plain[part.ends] - plain[part.starts]
    ordered = sums[part.ends] - sums[part.starts] - first * total
    shape = (words.mix((total * 1_000_003 + ordered).astype(np.uint64)) % np.uint64(SHAPE_BUCKETS - 1)).astype(np.int64) + 1
    again = np.zeros(len(shape), bool)
    again[1:] = part.hashes[1:] == part.hashes[:-1]
    shape[again] = _REPEATED
    return (part.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), shape


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((WORD_BUCKETS, DIMENSIONS))
    seen = np.zeros(WORD_BUCKETS)
    for batch in batches:
        for part in words.split(batch.column(0), words.NOT_BLANK, lower=False):
            word, shape = _buckets(part)
            if not len(word):
                continue
            text = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
            context = _SHAPE_INDEX[shape]
            same = (text[1:] == text[:-1])[:, None]
            context[1:] += _WORD_INDEX[word[:-1]] * same
            context[:-1] += _WORD_INDEX[word[1:]] * same
            order = np.argsort(word, kind="stable")
            at = np.flatnonzero(np.diff(word[order], prepend=-1))
            total[word[order[at]]] += np.add.reduceat(context[order], at, axis=0)
            seen += np.bincount(word, minlength=WORD_BUCKETS)
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(seen[used]), *(pa.array(total[used, k]) for k in range(DIMENSIONS))],
        ["bucket", "seen", *(f"v{k}" for k in range(DIMENSIONS))],
    )


def context_vectors(texts: DataFrame) -> np.ndarray:
    """Context vector of each word bucket, of length one, over all rows of the one text column."""
    columns = ["seen", *(f"v{k}" for k in range(DIMENSIONS))]
    shares = texts.mapInArrow(released(_neighbour_sums), "bucket long, " + ", ".join(f"{c} double" for c in columns))
    rows = shares.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    out = np.zeros((WORD_BUCKETS, DIMENSIONS), np.float32)
    if rows.num_rows:
        mean = np.stack([rows[c].to_numpy() for c in columns[1:]], 1) / rows["seen"].to_numpy()[:, None]
        out[rows["bucket"].to_numpy()] = mean / np.maximum(np.linalg.norm(mean, axis=1, keepdims=True), 1e-9)
    return out


def document_vectors(texts: pa.Array, context: np.ndarray) -> np.ndarray:
    """Of each text: its words' mean context and shape vectors, and the logarithm of their number."""
    out = np.zeros((len(texts), 2 * DIMENSIONS + 1), np.float32)
    for part in words.split(texts, words.NOT_BLANK, lower=False):
        word, shape = _buckets(part)
        count = np.diff(part.bounds)
        full = np.flatnonzero(count)
        if not len(full):
            continue
        at = part.bounds[:-1][full]
        rows = out[part.first_row : part.first_row + len(count)]
        rows[full, :DIMENSIONS] = np.add.reduceat(context[word], at, axis=0) / count[full, None]
        rows[full, DIMENSIONS:-1] = np.add.reduceat(_SHAPE_INDEX[shape], at, axis=0) / count[full, None]
        rows[:, -1] = np.log1p(count) / 10
    return out


class Network:
    """Two layers: tanh units, then one logistic output divided by a temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, epochs: int = 60, rate: float = 0.01) -> None:
        rng = np.random.default_rng(3)
        self.mean, self.scale = inputs.mean(0), inputs.std(0) + 1e-3
        self.temperature = 1.0
        kept = rng.random(len(labels)) < 0.85
        if kept.all() or not kept.any():
            kept[:] = True
        width = inputs.shape[1]
        self.weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        x, y = (inputs[kept] - self.mean) / self.scale, labels[kept]
        balance = np.where(y > 0, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3))
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 256)):
                hidden = np.tanh(x[rows] @ self.weights[0] + self.weights[1])
                error = (_logistic(hidden @ self.weights[2] + self.weights[3]) - y[rows]) * balance[rows] / len(rows)
                back = np.outer(error, self.weights[2]) * (1 - hidden**2)
                slopes = [x[rows].T @ back + 1e-4 * self.weights[0], back.sum(0), hidden.T @ error + 1e-4 * self.weights[2], error.sum(keepdims=True)]
                step += 1
                for w, g, a, b in zip(self.weights, slopes, first, second, strict=True):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
        held = ~kept if not kept.all() else kept
        raw, truth = self.logits(inputs[held]), labels[held]
        choices = np.geomspace(1, 16, 41)
        losses = [np.mean(np.logaddexp(0, np.where(truth > 0, -raw, raw) / t)) for t in choices]
        self.temperature = float(choices[int(np.argmin(losses))])

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        hidden = np.tanh((inputs - self.mean) / self.scale @ self.weights[0] + self.weights[1])
        return hidden @ self.weights[2] + self.weights[3]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _logistic(self.logits(inputs) / self.temperature)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class QualityModel:
    """context: vectors of all word buckets. Without training texts every probability is 0.5."""

    def __init__(self, context: np.ndarray, texts: pa.Array, labels: np.ndarray) -> None:
        self.context = context
        self.network = Network(document_vectors(texts, context).astype(float), labels.astype(float)) if len(labels) else None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if self.network is None or not len(texts):
            return np.full(len(texts), 0.5)
        return self.network.probabilities(document_vectors(texts, self.context))


def quality_model(docs: DataFrame, labels: DataFrame, id: str, text: str, label: str, may_learn: Column, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """A model of the probability that ``label`` is 1. Context vectors come from every row of ``docs``.

    docs needs the columns id and text, labels id and label (0, 1 or null; of
    repeated ids the larger label counts). Labels are learned from at most
    ``training_rows`` rows where ``may_learn``, a condition on id, holds: those
    with the smallest hash of the id.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    context = context_vectors(rows.select("text"))
    known = labels.where(may_learn).groupBy(F.col(id).alias("id")).agg(F.max(label).alias("label")).where("id is not null and label is not null")
    known = known.orderBy(F.xxhash64("id"), "id").limit(training_rows)
    sample = rows.where(F.octet_length("text") <= MAX_TRAINING_BYTES).join(F.broadcast(known), "id")
    taught = sample.groupBy("id").agg(F.min("text").alias("text"), F.first("label").alias("label")).orderBy("id").toArrow()
    return QualityModel(context, taught["text"], taught["label"].to_numpy())
