"""Words and word shingles of a text column as 64-bit hashes, vectorised in numpy.

A word is a longest run of bytes other than the ASCII white space characters
(space, tab to carriage return). ``A-Z`` count as ``a-z`` where asked.
Two different words share a hash with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text handled at once; one longer text is handled alone

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[65:91] += 32

_RANDOM = np.random.default_rng(20240601)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_CODES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts; row ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # all UTF-8 bytes
    text_first: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    lengths: np.ndarray  # bytes of each word
    hashes: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts (null: empty)."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    first = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[first[0] : first[-1]], first - first[0]


def slice_bounds(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes: first row and length."""
    _, first = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(first, first[low] + limit, side="right")) - 1)
        yield low, high - low
        low = high


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows, by the size of a string or binary column."""
    return (batch.slice(*bounds) for bounds in slice_bounds(batch.column(column)))


def read_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """Find and hash the words of a string column."""
    data, text_first = text_bytes(texts)
    inside = ~IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = text_first[:-1][text_first[:-1] < len(data)]
    opens[borders] = inside[borders]
    starts = np.flatnonzero(opens)
    if len(starts) == 0:
        none = np.zeros(0, np.int64)
        return Words(data, text_first, none, none, np.zeros(0, np.uint64), np.zeros(len(text_first), np.int64))
    letters = data[inside]
    packed = np.cumsum(inside)[starts] - 1
    lengths = np.diff(packed, append=len(letters))
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    place = np.arange(len(letters)) - np.repeat(packed, lengths)
    codes = _BYTE_CODES[FOLD_CASE] if fold_case else _BYTE_CODES
    hashes = np.add.reduceat(codes[letters] * powers[place], packed)
    return Words(data, text_first, starts, lengths, mix(hashes), np.searchsorted(starts, text_first))


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """Per text, the hashes of its runs of ``size`` words; a shorter text is one run."""
    hashes, first = words.hashes, words.first
    runs = max(0, len(hashes) - size + 1)
    rolled = np.zeros(runs, np.uint64)
    for k in range(size):
        rolled += hashes[k : k + runs] * WORD_CODES[k]
    rolled = mix(rolled)
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if high - low >= size:
            out.append(rolled[low : high - size + 1])
        elif high > low:
            short = (hashes[low:high] * WORD_CODES[: high - low]).sum(dtype=np.uint64)
            out.append(mix(np.array([short + np.uint64(high - low)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]
