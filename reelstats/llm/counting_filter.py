"""Counting quotient filters: exact counters of word sequences in little space.

A sequence of ``k`` words is ``k`` 64-bit word codes. Mixing the later codes
into the first is a permutation (the same mixing undoes it), which spreads
the first code evenly. Sorted by it, its leading bits (the quotient) are stored
only as the number of entries that share them. The remainder is stored in full,
so different sequences never share a counter, unlike in hashed sketches. Two
filters merge by adding up their sorted entries.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from reelstats.llm.words import WORD_CODES, mix

FILTER_ENTRIES = 1 << 20  # a filter in the making is passed on from this size on


def permuted(codes: list[np.ndarray]) -> np.ndarray:
    """The first code of each sequence after mixing the others into it; ``codes[i]`` holds all i-th words."""
    if len(codes) == 1:
        return codes[0]
    later = np.zeros(len(codes[0]), np.uint64)
    for code, weight in zip(codes[1:], WORD_CODES, strict=False):
        later += code * weight
    return codes[0] ^ mix(later)


def restored(keys: np.ndarray) -> np.ndarray:
    """The word codes of permuted sequences (one per row)."""
    columns = list(keys.T)
    return np.column_stack([permuted(columns), *columns[1:]])


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key once, in ascending order of its first code, with the sum of its counts."""
    if len(keys) == 0:
        return keys, counts
    order = np.argsort(keys[:, 0], kind="stable")
    keys, counts = keys[order], counts[order]
    same_start = keys[1:, 0] == keys[:-1, 0]
    differs = (keys[1:] != keys[:-1]).any(axis=1)
    if (same_start & differs).any():
        order = np.lexsort(keys.T[::-1])
        keys, counts = keys[order], counts[order]
        differs = (keys[1:] != keys[:-1]).any(axis=1)
    first = np.flatnonzero(np.concatenate(([True], differs)))
    return keys[first], np.add.reduceat(counts, first)


def _small_numbers(values: np.ndarray) -> list[np.ndarray]:
    """One byte per number; those from 255 on follow in full."""
    large = values >= 255
    return [np.where(large, 255, values).astype(np.uint8), values[large].astype(np.int64)]


def pack(keys: np.ndarray, counts: np.ndarray, part_bits: int) -> bytes:
    """A filter of sorted keys that share the first ``part_bits`` bits, which are left out."""
    first = keys[:, 0] << np.uint64(part_bits)
    quotient_bytes = max(0, (len(keys).bit_length() - 1) // 8)
    quotients = np.zeros(0, np.int64)
    if quotient_bytes:
        quotients = np.bincount((first >> np.uint64(64 - 8 * quotient_bytes)).astype(np.int64), minlength=1 << 8 * quotient_bytes)
    shares, large_shares = _small_numbers(quotients)
    numbers, large_numbers = _small_numbers(counts)
    head = np.array([len(keys), keys.shape[1], quotient_bytes, len(large_shares), len(large_numbers)], np.int64)
    remainder = np.ascontiguousarray(first.astype(">u8").view(np.uint8).reshape(-1, 8)[:, quotient_bytes:])
    later = np.ascontiguousarray(keys[:, 1:])
    return b"".join(x.tobytes() for x in (head, large_shares, large_numbers, later, shares, numbers, remainder))


def unpack(blob: bytes, part: int, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of a packed filter."""
    size, words, quotient_bytes, large_shares, large_numbers = np.frombuffer(blob, np.int64, 5).tolist()
    at = 40

    def take(kind: type, count: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(blob, kind, count, at)
        at += values.nbytes
        return values

    more_shares, more_numbers = take(np.int64, large_shares), take(np.int64, large_numbers)
    later = take(np.uint64, size * (words - 1)).reshape(size, words - 1)
    shares = take(np.uint8, 1 << 8 * quotient_bytes if quotient_bytes else 0).astype(np.int64)
    shares[shares == 255] = more_shares
    counts = take(np.uint8, size).astype(np.int64)
    counts[counts == 255] = more_numbers
    first = np.zeros((size, 8), np.uint8)
    first[:, quotient_bytes:] = take(np.uint8, size * (8 - quotient_bytes)).reshape(size, -1)
    first = first.view(">u8")[:, 0].astype(np.uint64)
    if quotient_bytes:
        quotients = np.repeat(np.arange(len(shares), dtype=np.uint64), shares)
        first |= quotients << np.uint64(64 - 8 * quotient_bytes)
    first >>= np.uint64(part_bits)
    if part_bits:
        first |= np.uint64(part) << np.uint64(64 - part_bits)
    return np.column_stack([first, later]), counts


def merge(filters: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted filter from several."""
    keys, counts = zip(*filters, strict=True)
    return add_up(np.concatenate(keys), np.concatenate(counts))


class FilterBuilder:
    """Counts sequences as they come and hands out filters of bounded size, cut into parts by their first bits."""

    def __init__(self, part_bits: int):
        self.part_bits = part_bits
        self.counted: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, keys: np.ndarray) -> list[tuple[int, bytes]]:
        self.counted.append(add_up(keys, np.ones(len(keys), np.int64)))
        self.waiting += len(self.counted[-1][0])
        if self.waiting < 2 * FILTER_ENTRIES:
            return []
        self.counted = [merge(self.counted)]
        self.waiting = len(self.counted[0][0])
        return self.finish() if self.waiting >= FILTER_ENTRIES else []

    def finish(self) -> list[tuple[int, bytes]]:
        """The packed parts of everything not handed out yet."""
        if not self.waiting:
            return []
        keys, counts = merge(self.counted)
        self.counted, self.waiting = [], 0
        borders = np.arange(1, 1 << self.part_bits, dtype=np.uint64) << np.uint64(64 - self.part_bits) if self.part_bits else []
        cuts = [0, *np.searchsorted(keys[:, 0], borders).tolist(), len(keys)] if self.part_bits else [0, len(keys)]
        return [
            (part, pack(keys[low:high], counts[low:high], self.part_bits))
            for part, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if high > low
        ]
