"""Subword ids of whole text columns, encoding each different word once.

The tokenizer must drop white space and never join text across it, and must
ignore the case of A-Z. Then a text's ids are those of its words in a row.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelstats.llm.words import Words, read_words

REMEMBERED = 500_000  # words that a Python worker keeps (some 20 MB)

# An ASCII letter and what follows up to the next ASCII character that is none.
_OPENING = re.compile(r"[A-Za-z][A-Za-z\x80-\U0010ffff]*")

_workers: dict[tuple[str, type], SubwordEncoder] = {}  # by tokenizer file: stays in a Python worker from task to task


def shared_encoder(path: str, kind: type[SubwordEncoder] | None = None) -> SubwordEncoder:
    """This Python process's encoder for a tokenizer file."""
    kind = kind or SubwordEncoder
    name = os.path.basename(path), kind
    if name not in _workers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _workers[name] = kind(path)
    return _workers[name]


class SubwordEncoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # word hashes in ascending order
        self.begin = np.zeros(0, np.int64)  # where each word's ids begin in flat
        self.count = np.zeros(0, np.int64)
        self.flat = np.zeros(0, self.kind)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and where each text's ids start (null: none)."""
        words = read_words(texts)
        ids, first = self.encode_words(words)
        return ids, first[words.first]

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids, word after word, and where each word's ids start."""
        different, where, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.known, different)
        fresh = np.append(self.known, np.uint64(0))[place] != different
        fresh |= place == len(self.known)
        if fresh.any():
            self._learn(different[fresh], place[fresh], words, where[fresh])
            place = np.searchsorted(self.known, different)
        row = place[inverse]
        counts = self.count[row]
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = self.flat[np.repeat(self.begin[row] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends

    def _learn(self, hashes: np.ndarray, place: np.ndarray, words: Words, where: np.ndarray) -> None:
        data = words.data.tobytes()
        starts, ends = words.starts[where], words.starts[where] + words.lengths[where]
        fresh = [data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        found = self._encode(fresh)
        count = np.array([len(x) for x in found], np.int64)
        self.begin = np.insert(self.begin, place, len(self.flat) + np.cumsum(count) - count)
        self.count = np.insert(self.count, place, count)
        self.known = np.insert(self.known, place, hashes)
        self.flat = np.concatenate((self.flat, np.array([i for x in found for i in x], self.kind)))

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class LeadingIdEncoder(SubwordEncoder):
    """Gives the first id of each word only, from the word's first piece.

    The tokenizer must not join letters with other ASCII characters, and must split
    small ASCII letters by its model alone. Then words that differ only after
    their first letters, as by a comma, are encoded once.
    """

    def _forget(self) -> None:
        super()._forget()
        self.openings: dict[str, list[int]] = {}

    def _encode(self, words: list[str]) -> list[list[int]]:
        openings = [found[0].lower() if (found := _OPENING.match(word)) else word for word in words]
        model, normal, split = self.tokenizer.model, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        for opening in openings:
            if opening in self.openings:
                continue
            plain = opening.isascii() and opening.isalpha()
            pieces = [opening] if plain else [x for x, _ in split.pre_tokenize_str(normal.normalize_str(opening))]
            self.openings[opening] = next(([ids[0].id] for piece in pieces if (ids := model.tokenize(piece))), [])
        return [self.openings[x] for x in openings]
