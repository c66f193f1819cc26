"""Encoding whole texts with a tokenizer that never joins characters across blanks.

Such a tokenizer gives each blank-separated piece of text the same ids wherever it
stands, so a piece is encoded once per worker and looked up from then on. The ids are
exactly those of encoding the whole text at once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickhaven.llm import words
from clickhaven.llm.memory import kept_for_stage

#: Beyond this number of pieces an encoder forgets those that it met only once; they are encoded again if need be.
REMEMBERED = 1 << 20
#: Pieces encoded at once.
_AT_ONCE = 1 << 13
#: Stands between pieces that are encoded as one text. It must be a token of its own.
_MARK = "~"


@dataclass
class Encoded:
    """Ids of some texts. bounds: where each text's ids begin, and the end. starts: first character of each token within its text, if asked for."""

    first_row: int
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None


def encoder(definition: str, with_starts: bool = False, remembered: int = REMEMBERED) -> PieceEncoder:
    """The worker's encoder for a tokenizer file's content, kept until it runs another stage. Parameters as for ``PieceEncoder``."""
    return kept_for_stage((definition, with_starts), lambda: PieceEncoder(definition, with_starts, remembered))


class PieceEncoder:
    """Encodes texts and remembers their pieces.

    definition: content of a tokenizer file. with_starts: whether to tell where tokens
    start. remembered: pieces beyond which some are forgotten.
    """

    def __init__(self, definition: str, with_starts: bool = False, remembered: int = REMEMBERED) -> None:
        # Spark runs a task on each core already; more threads would only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.with_starts, self.remembered = Tokenizer.from_str(definition), with_starts, remembered
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.hashes, self.again = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.at = self.count = np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.offsets = np.zeros(1 << 16 if self.with_starts else 0, np.int32)

    def _forget(self) -> None:
        """Keep the pieces met again since they were learned, or since the last time, if they are less than half."""
        kept = np.flatnonzero(self.again if self.again.sum() < self.remembered // 2 else np.zeros(len(self.again), bool))
        count = self.count[kept]
        ends = np.cumsum(count, dtype=np.int64)
        self.used = int(ends[-1]) if len(ends) else 0
        source = np.repeat(self.at[kept] - (ends - count), count) + np.arange(self.used)
        self.ids[: self.used] = self.ids[source]
        if self.with_starts:
            self.offsets[: self.used] = self.offsets[source]
        self.at, self.count, self.hashes, self.again = (ends - count).astype(np.int32), count, self.hashes[kept], np.zeros(len(kept), bool)

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Ids of the pieces one after the other, how many each has, and where tokens start, if asked for."""
        if not self.with_starts and len(self.mark) == 1 and not any(_MARK in p for p in pieces):
            # One text with a mark between the pieces takes half the time of a text for each.
            ids = np.array(self.tokenizer.encode_batch_fast([f" {_MARK} ".join(pieces)], add_special_tokens=False)[0].ids, np.int32)
            marks = np.flatnonzero(ids == self.mark[0])
            if len(marks) == len(pieces) - 1:
                own = np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
                return np.delete(ids, marks), own.astype(np.int32), []
        encode = self.tokenizer.encode_batch if self.with_starts else self.tokenizer.encode_batch_fast
        found = encode(pieces, add_special_tokens=False)
        own = np.fromiter(map(len, found), np.int32, len(found))
        return np.array([i for f in found for i in f.ids], np.int32), own, [o[0] for f in found for o in f.offsets] if self.with_starts else []

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        at, count = np.zeros(len(pieces), np.int32), np.zeros(len(pieces), np.int32)
        for first in range(0, len(pieces), _AT_ONCE):
            ids, own, offsets = self._encoded(pieces[first : first + _AT_ONCE])
            total = len(ids)
            while self.used + total > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
                self.offsets = np.concatenate([self.offsets, np.zeros_like(self.offsets)])
            self.ids[self.used : self.used + total] = ids
            if self.with_starts:
                self.offsets[self.used : self.used + total] = offsets
            at[first : first + len(own)], count[first : first + len(own)] = self.used + np.cumsum(own) - own, own
            self.used += total
        place = np.searchsorted(self.hashes, hashes)
        self.at, self.count = np.insert(self.at, place, at), np.insert(self.count, place, count)
        self.hashes, self.again = np.insert(self.hashes, place, hashes), np.insert(self.again, place, False)

    def encode(self, texts: pa.Array):
        """``Encoded`` for slice after slice of the texts. Null counts as empty."""
        for part in words.split(texts, words.NOT_BLANK, lower=False):
            distinct, first, back = np.unique(part.hashes, return_index=True, return_inverse=True)
            if len(self.hashes) > self.remembered:
                self._forget()
            known = np.zeros(len(distinct), bool)
            if len(self.hashes):
                place = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
                known = self.hashes[place] == distinct
                self.again[place[known]] = True
            if not known.all():
                data = part.data.tobytes()
                spans = zip(part.starts[first[~known]].tolist(), part.ends[first[~known]].tolist(), strict=True)
                self._learn(distinct[~known], [data[a:b].decode("utf-8", "replace") for a, b in spans])
            where = np.searchsorted(self.hashes, distinct)[back]
            count = self.count[where]
            ends = np.cumsum(count, dtype=np.int32)
            total = int(ends[-1]) if len(ends) else 0
            source = np.repeat(self.at[where] - (ends - count), count) + np.arange(total, dtype=np.int32)
            bounds = np.concatenate([[0], ends])[part.bounds]
            starts = None
            if self.with_starts:
                characters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
                texts_at = np.repeat(characters[part.offsets[:-1]], np.diff(part.bounds))
                starts = np.repeat(characters[part.starts] - texts_at, count) + self.offsets[source]
            yield Encoded(part.first_row, self.ids[source], bounds, starts)
