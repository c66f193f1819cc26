"""Canonical Huffman codes of limited length, with packing and unpacking of many symbols at once."""

from __future__ import annotations

import numpy as np

#: Longest code, but for vocabularies that need more.
MAX_BITS = 16
#: Symbols between two checkpoints of the bit position.
STEP = 256


def code_lengths(counts: np.ndarray, max_bits: int | None = None) -> np.ndarray:
    """Bits of each symbol's code, 0 for symbols that never occur: the shortest total under the limit, by package-merge."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if max_bits is None:
        max_bits = MAX_BITS if len(used) <= 1 << MAX_BITS else len(used).bit_length() + 2
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols don't fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        merged = merged[rank][: len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    needed = 2 * len(order) - 2
    for leaf in reversed(levels):
        single = int(leaf[:needed].sum())
        lengths[order[:single]] += 1
        needed = 2 * (needed - single)
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: by length, then by symbol, each one more than the last."""
    out = np.zeros(len(lengths), np.uint64)
    code = last = 0
    for symbol in np.lexsort((np.arange(len(lengths)), lengths)).tolist():
        if bits := int(lengths[symbol]):
            code <<= bits - last
            out[symbol], last = code, bits
            code += 1
    return out


def pack(symbols: np.ndarray, lengths: np.ndarray, code: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The symbols' codes as one string of bits, most significant first, and the bit position of every STEP-th symbol."""
    bits = lengths[symbols].astype(np.int64)
    ends = np.cumsum(bits)
    begins = ends - bits
    total = int(ends[-1]) if len(ends) else 0
    out = np.zeros(total // 32 + 3, np.uint64)
    if len(symbols):
        word = begins >> 5
        value = code[symbols] << (64 - (begins & 31) - bits).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        for shift, half in ((0, value >> np.uint64(32)), (1, value & np.uint64(0xFFFFFFFF))):
            out[word[first] + shift] += np.add.reduceat(half, first)
    return out.astype(">u4").tobytes(), begins[::STEP]


def decoding_table(lengths: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for all possible next bits, as many as the longest code has."""
    max_bits = max(1, int(lengths.max(initial=0)))
    symbols, bits = np.zeros(1 << max_bits, np.int32), np.ones(1 << max_bits, np.int64)
    used = np.flatnonzero(lengths)
    used = used[np.argsort(code[used] << (max_bits - lengths[used]).astype(np.uint64), kind="stable")]
    span = 1 << (max_bits - lengths[used].astype(np.int64))
    symbols[: span.sum()], bits[: span.sum()] = np.repeat(used, span), np.repeat(lengths[used], span)
    return symbols, bits


def unpack(data: bytes, count: int, checkpoints: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The symbols again: stretches between checkpoints are decoded side by side, one symbol of each at a time."""
    symbols, bits = table
    max_bits = len(symbols).bit_length() - 1
    stream = np.frombuffer(data, ">u4").astype(np.uint64)
    window = stream[:-1] << np.uint64(32) | stream[1:]
    out = np.zeros((STEP, len(checkpoints)), np.int32)
    at, mask = checkpoints.astype(np.int64), np.uint64((1 << max_bits) - 1)
    last = len(window) - 1
    for k in range(STEP):
        ahead = window[np.minimum(at >> 5, last)] >> (64 - max_bits - (at & 31)).astype(np.uint64) & mask
        out[k] = symbols[ahead]
        at = at + bits[ahead]
    return out.T.ravel()[:count]
