"""Languages of texts that may switch between several, by a linear-chain conditional random field.

Every word gets a probability for each language, from what it looks like and from the
words around it: its groups of three letters, its first and last four letters and, if
it is common, the word itself speak for languages, and learned transitions say how
readily one follows the other. Forward-backward passes over chains of words join the
two. A text's language is the one that most of its words are expected to be in.

Training takes a bounded sample of texts of known language. Each holds mostly one, so
stretches of different texts are put in a row, where the field meets switches, too.

A text without any letter, and null, has no language. Repeated rows get equal results,
and no row is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickhaven.llm import words
from clickhaven.llm.memory import released

UNDETERMINED = "und"
#: At most so many texts train the field, in equal parts for each language, none with more bytes than LONGEST_TAUGHT.
TRAINING_TEXTS = 4_000
LONGEST_TAUGHT = 20_000
#: Texts that must hold a word before it counts as one of its own.
COMMON = 3
#: Words in a chain, and in a stretch of one language in training, on average.
CHAIN, STRETCH = 64, 20
#: Values held at once for words and languages.
BLOCK = 1 << 18

_LETTERS = words.LETTERS_AND_DIGITS & ~((np.arange(256) >= 0x30) & (np.arange(256) <= 0x39))
_GROUP = 1 << 16
_CODES = np.random.default_rng(12).integers(0, _GROUP, (11, 256), dtype=np.int32)
_BLANK = 0x20
_AFFIX = 4


def _ranges(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begins[0], begins[0] + 1, ... so many numbers from each beginning."""
    ends = np.cumsum(counts)
    return np.repeat(begins - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def _features(part: words.Words, lexicon: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of the words first .. last - 1, and where each word's begin: one for each letter, then its affixes and its entry in the lexicon."""
    starts, ends, data = part.starts[first:last], part.ends[first:last], part.data
    lengths = ends - starts
    at = _ranges(starts, lengths)
    before, after = data[np.maximum(at - 1, 0)], data[np.minimum(at + 1, len(data) - 1)]
    own = np.cumsum(lengths)
    before[own - lengths] = after[own - 1] = _BLANK
    grams = _CODES[0][before] ^ _CODES[1][data[at]] ^ _CODES[2][after]
    head, tail = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
    for k in range(_AFFIX):
        within = k < lengths
        head ^= _CODES[3 + k][np.where(within, data[np.minimum(starts + k, ends - 1)], _BLANK)]
        tail ^= _CODES[7 + k][np.where(within, data[np.maximum(ends - 1 - k, starts)], _BLANK)]
    entry = np.searchsorted(lexicon, part.hashes[first:last])
    known = lexicon[np.minimum(entry, len(lexicon) - 1)] == part.hashes[first:last] if len(lexicon) else np.zeros(len(starts), bool)
    entry = 3 * _GROUP + np.where(known, entry, len(lexicon))
    begins = own - lengths + 3 * np.arange(len(starts))
    out = np.zeros(len(at) + 3 * len(starts), np.int32)
    out[_ranges(begins, lengths)] = grams
    for k, feature in enumerate((head + _GROUP, tail + 2 * _GROUP, entry)):
        out[begins + lengths + k] = feature
    return out, begins


def forward_backward(scores: np.ndarray, valid: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place of each chain, and the expected number of each transition.

    scores: chains x places x labels. valid: whether a chain has the place; those it has come first.
    """
    e = np.exp(scores - scores.max(2, keepdims=True))
    follow = np.exp(transitions)
    forward, back = np.empty_like(e), np.ones_like(e)
    forward[:, 0] = e[:, 0] / e[:, 0].sum(1, keepdims=True)
    for t in range(1, e.shape[1]):
        forward[:, t] = forward[:, t - 1] @ follow * e[:, t]
        forward[:, t] /= forward[:, t].sum(1, keepdims=True)
    moves = np.zeros_like(follow)
    for t in range(e.shape[1] - 1, 0, -1):
        ahead = e[:, t] * back[:, t]
        step = ahead @ follow.T
        total = (forward[:, t - 1] * step).sum(1)
        moves += (forward[:, t - 1] * (valid[:, t] / total)[:, None]).T @ ahead * follow
        back[:, t - 1] = np.where(valid[:, t, None], step / step.sum(1, keepdims=True), 1)
    both = forward * back
    return both / both.sum(2, keepdims=True), moves


class LanguageField:
    """languages: in ascending order. weights: of each feature for each language. transitions: from one language (row) to the next."""

    def __init__(self, texts: pa.Array, spoken: list[str], rounds: int = 4, rate: float = 0.2) -> None:
        self.languages = sorted(set(spoken))
        parts = list(words.split(texts, _LETTERS))
        own = [np.unique(p.hashes[a:b]) for p in parts for a, b in zip(p.bounds[:-1], p.bounds[1:], strict=True)]
        entries, count = np.unique(np.concatenate(own), return_counts=True) if own else (np.zeros(0, np.uint64), np.zeros(0, int))
        self.lexicon = entries[count >= COMMON]
        self.weights = np.zeros((3 * _GROUP + len(self.lexicon) + 1, len(self.languages)), np.float32)
        self.transitions = np.zeros((len(self.languages),) * 2)
        if len(self.languages) > 1 and parts:
            self._learn(parts, np.searchsorted(self.languages, spoken), rounds, rate)

    def _learn(self, parts: list[words.Words], label: np.ndarray, rounds: int, rate: float) -> None:
        """Steps up the likelihood of chains that join stretches of the texts in random order; rare features take longer steps."""
        found = [_features(p, self.lexicon, 0, len(p.hashes)) for p in parts]
        sizes = np.concatenate([np.diff(np.append(b, len(f))) for f, b in found])
        features = np.concatenate([f for f, _ in found])
        begins = np.cumsum(sizes) - sizes
        text = np.concatenate([p.first_row + np.repeat(np.arange(len(p.bounds) - 1), np.diff(p.bounds)) for p in parts])
        rng = np.random.default_rng(8)
        squares, moved = np.full(self.weights.shape, 1e-2, np.float32), np.full(self.transitions.shape, 1e-2)
        for _ in range(rounds):
            opens = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (rng.random(len(text)) < 1 / STRETCH))
            lengths = np.diff(np.append(opens, len(text)))
            mixed = rng.permutation(len(opens))
            order = _ranges(opens[mixed], lengths[mixed])
            for first in range(0, len(order), CHAIN * CHAIN):
                own = order[first : first + CHAIN * CHAIN]
                chain, place = np.arange(len(own)) // CHAIN, np.arange(len(own)) % CHAIN
                used = features[_ranges(begins[own], sizes[own])]
                scores, valid = np.zeros((chain[-1] + 1, CHAIN, len(self.languages))), np.zeros((chain[-1] + 1, CHAIN), bool)
                scores[chain, place] = np.add.reduceat(self.weights[used], np.cumsum(sizes[own]) - sizes[own], axis=0)
                valid[chain, place] = True
                likely, moves = forward_backward(scores, valid, self.transitions)
                slope = -likely[chain, place]
                truth = label[text[own]]
                slope[np.arange(len(own)), truth] += 1
                by = np.argsort(used, kind="stable")
                at = np.flatnonzero(np.diff(used[by], prepend=-1))
                slope = np.add.reduceat(np.repeat(slope, sizes[own], axis=0)[by], at, axis=0)
                rows = used[by[at]]
                squares[rows] += slope**2
                self.weights[rows] += rate * slope / np.sqrt(squares[rows])
                next_ = np.flatnonzero(place[1:] > 0)
                np.add.at(moves, (truth[next_], truth[next_ + 1]), -1)
                moved += moves**2
                self.transitions -= rate * moves / np.sqrt(moved)

    def word_probabilities(self, texts: pa.Array) -> Iterator[tuple[words.Words, np.ndarray]]:
        """The words of slice after slice of the texts, and each word's probability for each language."""
        for part in words.split(texts, _LETTERS):
            counts = np.diff(part.bounds)
            chains = -(-counts // CHAIN)
            place = np.arange(len(part.hashes)) - np.repeat(part.bounds[:-1], counts)
            chain = np.repeat(np.cumsum(chains) - chains, counts) + place // CHAIN
            place %= CHAIN
            opens = np.append(np.flatnonzero(place == 0), len(place))
            out = np.zeros((len(place), len(self.languages)), np.float32)
            step = max(1, BLOCK // (CHAIN * len(self.languages)))
            for k in range(0, len(opens) - 1, step):
                first, last = opens[k], opens[min(k + step, len(opens) - 1)]
                used, begins = _features(part, self.lexicon, first, last)
                at = chain[first:last] - chain[first], place[first:last]
                scores, valid = np.zeros((at[0][-1] + 1, CHAIN, len(self.languages)), np.float32), np.zeros((at[0][-1] + 1, CHAIN), bool)
                scores[at] = np.add.reduceat(self.weights[used], begins, axis=0)
                valid[at] = True
                out[first:last] = forward_backward(scores, valid, self.transitions)[0][at]
            yield part, out


def language_field(docs: DataFrame, id: str, text: str, language: str, may_learn: Column, training_texts: int = TRAINING_TEXTS, longest: int = LONGEST_TAUGHT) -> LanguageField:
    """A field trained on rows of ``docs`` whose language isn't null and for which ``may_learn`` holds.

    Of each language these are the texts with the smallest hash of the id, none with
    more than ``longest`` bytes and together at most ``training_texts``, or one for each
    language if there are more. Texts of any length can be labelled.
    """
    rows = docs.where(may_learn & F.col(language).isNotNull()).select(F.xxhash64(id, text).alias("rank"), F.col(text).alias("text"), F.col(language).alias("language"))
    rows = rows.where(F.octet_length("text") <= longest)
    each = max(1, training_texts // max(1, rows.agg(F.count_distinct("language")).first()[0]))
    order = F.row_number().over(Window.partitionBy("language").orderBy("rank"))
    some = rows.select("rank", "language").distinct().withColumn("k", order).where(F.col("k") <= each).drop("k")
    taught = rows.join(F.broadcast(some), ["rank", "language"]).distinct().orderBy("language", "rank").toArrow()
    return LanguageField(taught["text"].combine_chunks(), taught["language"].to_pylist())


def text_languages(docs: DataFrame, id: str, text: str, field: LanguageField) -> DataFrame:
    """``id``, language, score and runs of every row of ``docs``.

    score: the share of the text's words expected to be in that language. runs: where
    words of one language follow each other (begin, end in bytes, language).
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("written"))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shared.value.languages, UNDETERMINED], pa.string())
        none = len(names) - 1
        for batch in batches:
            written = batch.column(2).to_numpy(zero_copy_only=False)
            best, score = np.full(batch.num_rows, none), np.zeros(batch.num_rows)
            begins, ends, spoken, sizes = [], [], [], []
            for part, likely in shared.value.word_probabilities(batch.column(1)) if none else ():
                counts = np.diff(part.bounds)
                full = np.flatnonzero((counts > 0) & written[part.first_row : part.first_row + len(counts)])
                row = np.repeat(np.arange(len(counts)), counts)
                if len(full):
                    total = np.concatenate([np.zeros((1, none)), np.cumsum(likely, axis=0, dtype=float)])
                    share = (total[part.bounds[1:][full]] - total[part.bounds[:-1][full]]) / counts[full, None]
                    best[part.first_row + full] = share.argmax(1)
                    score[part.first_row + full] = np.clip(share.max(1), 0, 1)
                label = likely.argmax(1)
                opens = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
                opens = opens[np.isin(row[opens], full)]
                last = np.append(opens[1:], len(row))[: len(opens)] - 1
                last = np.minimum(last, part.bounds[1:][row[opens]] - 1)
                begins.append(part.starts[opens] - part.offsets[row[opens]])
                ends.append(part.ends[last] - part.offsets[row[opens]])
                spoken.append(label[opens])
                sizes.append(np.bincount(row[opens], minlength=len(counts)))
            flat = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (begins, ends, spoken)]
            runs = pa.StructArray.from_arrays([pa.array(flat[0]), pa.array(flat[1]), names.take(pa.array(flat[2]))], ["begin", "end", "language"])
            bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(batch.num_rows + 1)
            columns = [batch.column(0), names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "language", "score", "runs"])

    schema = f"id {docs.schema[id].dataType.simpleString()}, language string, score double, runs array<struct<begin: long, end: long, language: string>>"
    return rows.mapInArrow(released(labelled), schema).withColumnRenamed("id", id)
