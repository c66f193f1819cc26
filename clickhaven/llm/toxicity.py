"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel compares stretches of a sentence by the four-letter subsequences they share.
Subsequences skip what is no letter or digit, blanks included, and up to three letters,
each at a cost. So "stu-pid", "s t u p i d", "s--t--u--p--i--d", "stxupid" and unseen
endings of a known insult all stay close to it, and an insult of several harmless words
is known by the subsequences that run from one to the next. A stretch is a word, or the
words that follow each other within some number of letters. A text is as toxic as its
most telling stretch, so a single insult counts the same in a short and in a very long
text.

Training takes a bounded sample of labelled texts. Labels belong to texts, not to
stretches, so the machine alternates: pick each toxic text's most telling stretch under
the present weights, then learn to tell those from stretches of clean texts. The
Nystroem method keeps the kernel small: stretches are described by their similarity to
a few landmarks. Since the kernel is a sum over subsequences, the trained machine folds
into one weight per hashed subsequence, and running sums of those score all stretches
of a text at once.

Null and empty texts score like a text without any telling stretch. No row is dropped;
repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven.llm import words

#: Places of a subsequence's second to fourth letter after its first, and its weight.
PATTERNS = (((1, 2, 3), 1.0), ((1, 2, 4), 0.9), ((1, 3, 4), 0.9), ((2, 3, 4), 0.9), ((2, 4, 6), 0.5))
#: Weight of three letters at the beginning or end of a word of three or more.
EDGE = 1.0
#: What each skipped character that is no letter leaves of a subsequence's weight. None is left beyond MAX_SKIPPED, or across the end of a sentence.
DECAY, MAX_SKIPPED = 0.95, 16
#: Letters that words have together in a stretch of several.
STRETCHES = (10, 16)
HASH_BITS = 18
LANDMARKS = 128
#: At most so many labelled texts of each kind train the machine, none with more bytes than LONGEST_TAUGHT.
TRAINING_TEXTS = 3_000
LONGEST_TAUGHT = 20_000
#: Standard errors within which more toxic than clean texts may hold a subsequence by chance.
NOISE = 4.0

_CODES = np.random.default_rng(11).integers(0, 1 << HASH_BITS, (4, 257), dtype=np.int32)
_NO_LETTER = 256
_REACH = 6
_LEFT = np.append(DECAY ** np.arange(MAX_SKIPPED + 1), 0).astype(np.float32)
_STOPS = np.isin(np.arange(256), list(b".!?"))


class _Text:
    """The letters of some texts, and their stretches.

    letters: bytes. starts, ends: first letter of each stretch and the letter after its
    last. bounds: where each text's stretches begin, and the end.
    """

    def __init__(self, part: words.Words) -> None:
        data = part.data
        at = np.flatnonzero(words.LETTERS_AND_DIGITS[data])
        self.data, self.at, self.first_row = data, at, part.first_row
        n = len(at)
        self.letters = np.concatenate([data[at], np.zeros(_REACH, np.uint8)]).astype(np.int16)
        self.letters[n:] = _NO_LETTER
        opens, closes = np.ones(n, bool), np.ones(n, bool)
        opens[1:] = at[1:] > at[:-1] + 1
        edges = np.searchsorted(at, part.offsets)
        opens[edges[:-1][edges[:-1] < n]] = True
        closes[:-1] = opens[1:]
        first = np.flatnonzero(opens)
        after = np.append(first[1:], n)[: len(first)]
        # A sentence ends at a stop with a blank behind it, at a line's end and at a text's end.
        stops = np.flatnonzero(_STOPS[data[:-1]] & ~words.NOT_BLANK[data[1:]]) if len(data) else np.zeros(0, np.int64)
        stops = np.unique(np.concatenate([np.searchsorted(at, stops), np.searchsorted(at, np.flatnonzero(data == 0x0A)), edges]))
        sentence = np.zeros(n + 1, np.int64)
        sentence[stops] = 1
        sentence = np.cumsum(sentence)
        # Places of letters, with a gap too wide for any subsequence between sentences.
        place = np.concatenate([at + sentence[:n] * (MAX_SKIPPED + 1), np.full(_REACH, len(data) + (n + 2) * (MAX_SKIPPED + 1))])
        self.left = {r: _LEFT[np.minimum(place[r : r + n] - place[:n] - r, MAX_SKIPPED + 1)] for r in {p[-1] for p, _ in PATTERNS}}
        long = after - first >= 3
        self.heads = np.zeros(n, bool)
        self.heads[first[long]] = True
        # The end of a word counts from the letter before its last three, or its first if there is none.
        self.tails = np.maximum(after[long] - 4, first[long])
        self.tail_letters = after[long] - 3
        starts, ends = [first], [after]
        last = stops[np.minimum(np.searchsorted(stops, first, "right"), len(stops) - 1)] if len(first) else first
        for letters in STRETCHES:
            reach = np.searchsorted(after, np.minimum(first + letters, last), "right") - 1
            wider = np.flatnonzero(reach > np.arange(len(first)))
            starts.append(first[wider])
            ends.append(after[reach[wider]])
        self.starts, self.ends = np.concatenate(starts), np.concatenate(ends)
        order = np.argsort(self.starts, kind="stable")
        self.starts, self.ends = self.starts[order], self.ends[order]
        self.bounds = np.searchsorted(self.starts, edges)

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Letters where subsequences start, their hashes and weights."""
        n = len(self.at)
        every = np.arange(n)
        codes = [c[self.letters] for c in _CODES]
        for (a, b, c), weight in PATTERNS:
            yield every, codes[0][:n] ^ codes[1][a : a + n] ^ codes[2][b : b + n] ^ codes[3][c : c + n], self.left[c] * np.float32(weight)
        heads = np.flatnonzero(self.heads)
        yield heads, _CODES[0][_NO_LETTER] ^ codes[1][heads] ^ codes[2][heads + 1] ^ codes[3][heads + 2], np.full(len(heads), EDGE, np.float32)
        t = self.tail_letters
        yield self.tails, codes[0][t] ^ codes[1][t + 1] ^ codes[2][t + 2] ^ _CODES[3][_NO_LETTER], np.full(len(t), EDGE, np.float32)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        """Of each stretch: the sum over the letters at which its subsequences start."""
        total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return total[np.maximum(self.ends - 3, self.starts + 1)] - total[self.starts]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Of each stretch: its weighted subsequences, divided by its own length in the kernel's space."""
        value, square = np.zeros(len(self.at), np.float32), np.zeros(len(self.at), np.float32)
        for start, code, weight in self.subsequences():
            if len(start) == len(value):
                value += weights[code] * weight
                square += weight * weight
            else:
                np.add.at(value, start, weights[code] * weight)
                np.add.at(square, start, weight * weight)
        return self._sums(value) / np.sqrt(np.maximum(self._sums(square), 1))

    def stretch(self, k: int) -> bytes:
        """The k-th stretch as it is written."""
        return self.data[self.at[self.starts[k]] : self.at[self.ends[k] - 1] + 1].tobytes()


def _highest(values: np.ndarray, bounds: np.ndarray, empty: float) -> np.ndarray:
    out = np.full(len(bounds) - 1, float(empty))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.maximum.reduceat(values, bounds[:-1][full])
    return out


class StringKernelMachine:
    """Trained on texts and their labels; ``weights`` scores subsequences, ``scale`` turns scores into probabilities."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, rounds: int = 6) -> None:
        self.weights = np.zeros(1 << HASH_BITS, np.float32)
        self.scale = (1.0, -4.0)
        if not labels.any() or labels.all():
            return
        self.weights = self._first_weights(texts, labels)
        for _ in range(rounds):
            self._learn(texts, labels)
        self._calibrate(self._text_scores(texts), labels)

    @staticmethod
    def _first_weights(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """How much more toxic texts than clean ones hold a subsequence; 0 where chance may explain it."""
        held = np.zeros((2, 1 << HASH_BITS))
        for text in _texts(texts):
            edges = np.append(text.starts, len(text.at))[text.bounds]
            owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            for start, code, weight in text.subsequences():
                fits = weight > 0
                once = np.unique(owner[start[fits]] << HASH_BITS | code[fits])
                kind = labels[text.first_row + (once >> HASH_BITS)]
                for k in (0, 1):
                    held[k] += np.bincount(once[kind == k] & ((1 << HASH_BITS) - 1), minlength=1 << HASH_BITS)
        number = np.bincount(labels, minlength=2)
        common = (held.sum(0) + 1) / (number.sum() + 2)
        error = np.sqrt(common * (1 - np.minimum(common, 0.999)) * (1 / number).sum())
        gain = np.log((held[1] + 1) / number[1]) - np.log((held[0] + 1) / number[0])
        return np.where((held[1] / number[1] - held[0] / number[0]) > NOISE * error, gain, np.minimum(gain, 0)).astype(np.float32)

    def _learn(self, texts: pa.Array, labels: np.ndarray) -> None:
        """One round: the most telling stretch of each text, landmarks among them, and a new machine."""
        chosen, kinds = [], []
        rng = np.random.default_rng(5)
        for text in _texts(texts):
            score = text.scores(self.weights)
            for k in np.flatnonzero(np.diff(text.bounds)):
                begin, end = text.bounds[k], text.bounds[k + 1]
                toxic = labels[text.first_row + k]
                best = [begin + int(np.argmax(score[begin:end]))]
                if not toxic:
                    best += list(rng.integers(begin, end, 4))
                chosen += [text.stretch(w) for w in best]
                kinds += [toxic] * len(best)
        kinds = np.array(kinds)
        landmarks = self._landmarks(chosen, kinds)
        # Rows only for subsequences that landmarks hold; the first row stands for all others.
        owner, code, weight = _written(landmarks)
        used = np.unique(code)
        row = np.zeros(1 << HASH_BITS, np.int32)
        row[used] = np.arange(1, len(used) + 1)
        table = np.zeros((len(used) + 1, len(landmarks)), np.float32)
        np.add.at(table, (row[code], owner), weight)
        between = self._similar(landmarks, table, row)
        values, vectors = np.linalg.eigh((between + between.T) / 2)
        root = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
        direction = root @ _squared_hinge(self._similar(chosen, table, row) @ root, np.where(kinds > 0, 1.0, -1.0))
        self.weights = (table @ direction).astype(np.float32)[row]

    @staticmethod
    def _landmarks(chosen: list[bytes], kinds: np.ndarray) -> list[bytes]:
        """The commonest telling words, and clean words spread evenly over all."""
        toxic, counts = np.unique(np.array([c for c, k in zip(chosen, kinds, strict=True) if k], object), return_counts=True)
        clean = np.unique(np.array([c for c, k in zip(chosen, kinds, strict=True) if not k], object))
        common = toxic[np.argsort(-counts, kind="stable")[: LANDMARKS * 3 // 4]]
        spread = clean[np.unique(np.linspace(0, len(clean) - 1, LANDMARKS - len(common)).astype(int))] if len(clean) else clean
        return [*common, *spread]

    @staticmethod
    def _similar(stretches: list[bytes], table: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Kernel values of each stretch with each landmark. row: a subsequence's row in the table."""
        out = np.zeros((len(stretches), table.shape[1]), np.float32)
        for first in range(0, len(stretches), 1_000):
            owner, code, weight = _written(stretches[first : first + 1_000])
            at = np.flatnonzero(np.diff(owner, prepend=-1))
            if len(at):
                out[first + owner[at]] = np.add.reduceat(table[row[code]] * weight[:, None], at, axis=0)
        return out

    def _calibrate(self, scores: np.ndarray, labels: np.ndarray) -> None:
        """A logistic curve through the texts' scores, each kind weighing half."""
        share = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
        x = np.stack([scores, np.ones(len(scores))], 1)
        target = np.where(labels > 0, 0.99, 0.01)
        w = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (share * (p - target)) + 1e-6 * w
            w -= np.linalg.solve((x * (share * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + 1e-6 * np.eye(2), slope)
        self.scale = (float(w[0]), float(w[1]))

    def _text_scores(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for text in _texts(texts):
            out[text.first_row : text.first_row + len(text.bounds) - 1] = _highest(text.scores(self.weights), text.bounds, 0)
        return out

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self._text_scores(texts) + self.scale[1], -30, 30)))


def _texts(texts: pa.Array) -> Iterator[_Text]:
    return map(_Text, words.split(texts, words.NOT_BLANK))


def _written(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequences of stretches, each as long as it is: number of the stretch, in order; hash; and weight, in the kernel's normed space."""
    lines = pa.array(stretches, pa.binary()).cast(pa.string(), safe=False)
    owners, codes, weights = [], [], []
    for text in _texts(lines):
        edges = np.append(text.starts, len(text.at))[text.bounds]
        owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        # As in scoring, subsequences start up to the fourth letter from the end.
        within = np.arange(len(text.at)) < np.maximum(edges[1:] - 3, edges[:-1] + 1)[owner]
        for start, code, weight in text.subsequences():
            fits = within[start] & (weight > 0)
            owners.append(text.first_row + owner[start[fits]])
            codes.append(code[fits])
            weights.append(weight[fits])
    owner, code, weight = map(np.concatenate, (owners, codes, weights))
    norm = np.sqrt(np.maximum(np.bincount(owner, weight.astype(float) ** 2, len(stretches)), 1))
    order = np.argsort(owner, kind="stable")
    return owner[order], code[order], (weight / norm[owner])[order].astype(np.float32)


def _squared_hinge(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps. The bias is not penalised and left out of the result."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active]
        new = np.linalg.solve(a.T @ a + ridge, a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1]


def toxicity_model(
    docs: DataFrame, labels: DataFrame, id: str, text: str, label: str, may_learn: Column, training_texts: int = TRAINING_TEXTS, longest: int = LONGEST_TAUGHT
) -> StringKernelMachine:
    """A model of the probability that ``label`` is 1.

    docs needs the columns id and text, labels id and label (0, 1 or null; of
    repeated ids the larger label counts). Labels are learned only from rows where
    ``may_learn``, a condition on id, holds: of each kind at most ``training_texts``,
    those with the smallest hash of the id, and of these none with more than ``longest``
    bytes. All texts are scored, however long. Without labels of both kinds every text
    gets the same low probability.
    """
    known = labels.where(may_learn).groupBy(F.col(id).alias("id")).agg(F.max(label).alias("label")).where("id is not null")
    some = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(training_texts) for k in (0, 1)]
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    taught = rows.where(F.octet_length("text") <= longest).join(F.broadcast(some[0].unionByName(some[1])), "id")
    taught = taught.groupBy(F.xxhash64("text").alias("same")).agg(F.max("label").alias("label"), F.min("text").alias("text")).orderBy("same").toArrow()
    return StringKernelMachine(taught["text"], taught["label"].to_numpy().astype(np.int64))
