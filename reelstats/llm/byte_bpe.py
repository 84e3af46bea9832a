"""Byte-level BPE by prefix dynamic programming.

The BPE encoding of every prefix of a byte string ends in exactly one token.
That token is the one suffix of the prefix that is in the vocabulary and stays
apart from the last token of what lies before it. So one pass stores a last
token per byte, and the encoding is read backwards from the end. An append
continues the pass. An edit restarts it at the changed byte and stops as soon
as enough last tokens agree with the stored ones.

Two neighbouring tokens stay apart if no merge crosses their border. Undoing
their merges, latest first, shows the pairs that met at the border and how
long each pair lasted.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from reelstats.llm.words import slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How this family of tokenizers cuts a text before encoding the parts on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000  # entries of each memory of a Python worker (some 80 MB, up to twice as many entries for a time)
LONG = 64  # characters; runs and parts of this length or more are encoded each time

# A space after anything but white space always starts a new part.
_SAFE_CUT = re.compile(r"(?<=\S) ")
_LOOSE_SPACE = re.compile(r"\s ")
_START = -1  # stands before the first token
_PAIR = 1 << 32  # (left, right) is kept as left * _PAIR + right


class Memory(dict):
    """Results of a function; when full, only those used since the last time it was full stay."""

    def __init__(self, function: Callable, size: int = REMEMBERED):
        super().__init__()
        self.function, self.size, self.older = function, size, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.function(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class Vocabulary:
    """Tokens with their ranks; every single byte is a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        #: Finds the tokens that end at each byte, longest first; it reads bytes as characters 0 to 255.
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self._halves: dict[int, tuple[int, int] | None] = {}
        #: By pair, whether the right token can follow the left one in an encoding.
        self.apart = Memory(lambda pair: self.stay_apart(*divmod(pair, _PAIR)))

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a byte or a token that no merge makes."""
        if token not in self._halves:
            parts = [self.ranks[bytes([x])] for x in self.tokens[token]]
            while len(parts) > 2:
                merges = [
                    (self.ranks.get(self.tokens[a] + self.tokens[b], math.inf), i)
                    for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                ]
                rank, i = min(merges)
                if rank >= token:
                    break
                parts[i : i + 2] = [rank]
            self._halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self._halves[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' bytes is these two tokens."""
        if len(self.tokens[right]) > 1 and self.halves(right) is None:
            return False  # no merge makes this token
        if left == _START:
            return True
        left_until = right_until = math.inf  # the merges that end the present pair
        while True:
            crossing = self.ranks.get(self.tokens[left] + self.tokens[right], math.inf)
            # Of two equal merges, the one further left comes first.
            if crossing < left_until and crossing <= right_until and crossing < math.inf:
                return False
            before_left, before_right = self.halves(left), self.halves(right)
            if before_left and (not before_right or left > right):
                left_until, left = left, before_left[1]
            elif before_right:
                right_until, right = right, before_right[0]
            else:
                return True


class PrefixEncoding:
    """The encoding of a byte string that can grow and change."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [_START]  # the last token of the prefix of each length
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end."""
        self.data += more
        self._extend(len(self.data))

    def _extend(self, stop: int) -> None:
        """Find the last tokens of the prefixes up to a length of ``stop``."""
        last, apart, known = self.last, self.vocabulary.apart, len(self.last)
        start = max(0, known - self.vocabulary.longest)
        for end, (token, size) in self.vocabulary.endings.iter(self.data[start:stop].decode("latin-1")):
            end += start + 1
            if end == known and apart[last[end - size] * _PAIR + token]:
                last.append(token)
                known += 1

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``stop``; returns how many bytes were encoded again."""
        old, shift, longest = self.last, len(new) - (stop - start), self.vocabulary.longest
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[: start + 1]
        at = start + len(new)
        self._extend(at)
        while at < len(self.data):
            before, at = at, min(at + longest, len(self.data))
            self._extend(at)
            if at - before == longest and self.last[before + 1 :] == old[before + 1 - shift : at + 1 - shift]:
                self.last += old[at + 1 - shift :]
                break
        return at - start

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class TextEncoder:
    """Encodes texts part by part and remembers what it met; ids are decimal and joined by commas."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.parts = regex.compile(SPLIT)
        self.tokens = {str(rank): token for rank, token in vocabulary.tokens.items()}
        self.known_parts = Memory(self._part)
        #: Runs of text from one safe cut to the next, without the space that begins them.
        self.known_runs = Memory(lambda run: self._run(" " + run))

    def _part(self, part: str) -> str:
        data = part.encode()
        whole = self.vocabulary.ranks.get(data)
        return ",".join(map(str, PrefixEncoding(self.vocabulary, data).tokens() if whole is None else [whole]))

    def _run(self, run: str) -> str:
        known, new = self.known_parts.__getitem__, self._part
        return ",".join([known(part) if len(part) < LONG else new(part) for part in self.parts.findall(run)])

    def encode(self, text: str) -> str:
        first, *later = _SAFE_CUT.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        known = self.known_runs.__getitem__
        if len(text) >= LONG and max(map(len, later), default=0) >= LONG:
            ids = [known(run) if len(run) < LONG else self._run(" " + run) for run in later]
        else:
            ids = list(map(known, later))
        return ",".join([self._run(first), *ids] if first else ids)

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.split(","))) if ids else b""

    def digests(self, text: str | None) -> tuple[int, str, str]:
        """The number of tokens, and the digests of the ids and of the decoded bytes."""
        ids = self.encode(text or "")
        count = ids.count(",") + 1 if ids else 0
        return count, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(self.decode(ids)).hexdigest()


_workers: dict[str, TextEncoder] = {}  # by vocabulary file: stays in a Python worker from task to task


def byte_bpe_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text, decode it again, and return digests of both.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``rank_file`` is a tiktoken rank file that the driver can read; Spark hands
    it to the executors. Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes). A null text counts as empty.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _workers:
            _workers[name] = TextEncoder(Vocabulary.from_file(SparkFiles.get(name)))
        for batch in (part for whole in batches for part in slices(whole)):
            rows = map(_workers[name].digests, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
