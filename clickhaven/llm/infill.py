"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is cut between units, which are runs of ASCII letters and single other
characters. Where the two cuts fall, and in which order the parts stand, follows from a
hash of the text's id, so every run makes the same examples.

Cuts count characters, but parts are taken from UTF-8 bytes. A sparse index holds only
the characters of several bytes: where they stand and how many bytes they have beyond
the first. A binary search in it turns characters into bytes and back, and where all is
ASCII the two are the same number. Memory follows the exceptions, not the text.

Null counts as an empty text. Empty texts, texts that hold a marker and a share of all
others stay plain. No row is dropped; repeated rows get equal results, and rows without
an id are treated as if their id were an empty string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven.llm import words
from clickhaven.llm.memory import released

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that stay plain, and percent of the others whose suffix comes first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20


class WideCharacters:
    """Characters of several bytes in some UTF-8 bytes: ``at`` has the place of each one's first byte, ``excess`` the bytes beyond the first of it and all before."""

    def __init__(self, data: np.ndarray) -> None:
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))]).astype(np.int64)
        self.characters_at = self.at - self.excess[:-1]

    def characters(self, byte: np.ndarray) -> np.ndarray:
        """Characters before a byte that begins one, or the end."""
        return byte - self.excess[np.searchsorted(self.at, byte)]

    def bytes(self, character: np.ndarray) -> np.ndarray:
        """The byte at which the character of that number begins."""
        return character + self.excess[np.searchsorted(self.characters_at, character)]


def _units(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of all units. offsets: where each text begins, and the end."""
    small = data | 0x20
    letter = (small >= 0x61) & (small <= 0x7A)
    opens = (data & 0xC0) != 0x80
    opens[1:] &= ~(letter[1:] & letter[:-1])
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(opens)


def _hashes(id: Column, seed: int) -> Column:
    """Four numbers below 2 ** 32 from the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))


def infill_examples(
    docs: DataFrame, id: str, text: str, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """``id``, n (units of the text), form, prefix_chars, middle_chars and example, for every row of ``docs``.

    form: ``plain``, the text as it is, ``psm`` (prefix, suffix, middle) or ``spm``
    (suffix first). The two lengths count characters and are null for plain texts.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), _hashes(F.col(id), seed).alias("h"))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rendered(data: bytes, a: int, b: int, suffix_first: bool) -> bytes:
        parts = [marks[0], data[:a]], [marks[1], data[b:]]
        return b"".join([*(parts[1] + parts[0] if suffix_first else parts[0] + parts[1]), marks[2], data[a:b]])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
            for first, data, offsets in words.slices(batch.column(1)):
                at, wide = _units(data, offsets), WideCharacters(data)
                begin = np.searchsorted(at, offsets)
                n = np.diff(begin)
                own = h[first : first + len(n)]
                cut = np.sort(own[:, :2] % (n + 1)[:, None], axis=1)
                # Cuts as characters of their own text; the end of a text is where the next begins.
                ends = np.append(at, len(data))
                start = wide.characters(offsets[:-1])
                cut = wide.characters(ends[begin[:-1, None] + cut]) - start[:, None]
                place = wide.bytes(start[:, None] + cut) - offsets[:-1, None]
                everything, form, out = data.tobytes(), [], []
                for k, (a, b) in enumerate(place.tolist()):
                    whole = everything[offsets[k] : offsets[k + 1]]
                    if not whole or own[k, 2] % 100 >= 100 - plain_percent or any(m in whole for m in marks):
                        form.append("plain")
                        out.append(whole)
                    else:
                        form.append("spm" if own[k, 3] % 100 < suffix_first_percent else "psm")
                        out.append(rendered(whole, a, b, form[-1] == "spm"))
                plain = np.array([f == "plain" for f in form])
                columns = [pa.array(n), pa.array(form, pa.string()), pa.array(cut[:, 0], mask=plain), pa.array(cut[:, 1] - cut[:, 0], mask=plain), pa.array(out, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(n)), *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "example"])

    schema = f"id {docs.schema[id].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, example string"
    return rows.mapInArrow(released(examples), schema).withColumnRenamed("id", id)


def restored(example: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", example).otherwise(order)
