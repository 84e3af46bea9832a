"""Hierarchical packing of tokenized documents into training windows.

Documents are cut into whole windows of the longest size first. What is left
goes to the smallest window size (tier) that holds it. Each tier is packed from
its longest pieces down; the gap at the end of a window is filled with pieces
of shorter tiers, and in the end with a part of one, so every window is full.
The last few tokens of a task fill windows of half the size again and again.
All windows have a power of two as length, and none is padded.

Windows of one size are put into steps of equal token counts, so all training
steps cost the same.

A task packs the documents that it reads and keeps about a megabyte of ids, so
no tokens are shuffled.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame

from reelstats.llm.subwords import shared_encoder
from reelstats.llm.words import slices

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 4096
TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 65_536
END_ID = 2
POOLED_TOKENS = 64 * WINDOW

_PIECE = (
    "doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_length long, step_id long"
)


class _Piece:
    __slots__ = ("doc", "start", "ids", "total")

    def __init__(self, doc, start: int, ids: np.ndarray, total: int):
        self.doc, self.start, self.ids, self.total = doc, start, ids, total

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        rest = _Piece(self.doc, self.start + length, self.ids[length:], self.total)
        return _Piece(self.doc, self.start, self.ids[:length], self.total), rest


class Packer:
    """Packs documents into full windows; ``first_id`` is the first window's number."""

    def __init__(self, first_id: int = 0):
        self.next_id = self.first_id = first_id
        self.tiers: dict[int, list[_Piece]] = {size: [] for size in TIERS}  # each from short to long
        self.pooled = 0
        self.windows: Counter = Counter()
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        piece = _Piece(doc, 0, ids, len(ids))
        while len(piece.ids) >= WINDOW:
            whole, piece = piece.cut(WINDOW)
            self._emit([whole])
        self._route(piece)

    def _route(self, piece: _Piece) -> None:
        if len(piece.ids):
            tier = next(size for size in TIERS if len(piece.ids) <= size)
            bisect.insort(self.tiers[tier], piece, key=lambda x: len(x.ids))
            self.pooled += len(piece.ids)

    def _take(self, room: int) -> _Piece | None:
        """The longest pooled piece that fits, or else a part of the shortest piece."""
        for size in reversed(TIERS):
            at = bisect.bisect_right(self.tiers[size], room, key=lambda x: len(x.ids))
            if at:
                piece = self.tiers[size].pop(at - 1)
                self.pooled -= len(piece.ids)
                return piece
        for size in TIERS:
            if self.tiers[size]:
                piece = self.tiers[size].pop(0)
                self.pooled -= len(piece.ids)
                part, rest = piece.cut(room)
                self._route(rest)
                return part
        return None

    def _fill(self, size: int) -> None:
        window, room = [], size
        while room:
            window.append(self._take(room))
            room -= len(window[-1].ids)
        self._emit(window)

    def pack(self, least: int = 0) -> None:
        """Fill windows, longest tier first, until at most ``least`` tokens or less than a window are pooled."""
        for size in reversed(TIERS):
            while self.tiers[size] and self.pooled >= max(size, least):
                self._fill(size)

    def finish(self) -> None:
        self.pack()
        size = WINDOW
        while self.pooled:
            while self.pooled < size:
                size //= 2
            self._fill(size)

    def _emit(self, window: list[_Piece]) -> None:
        size, offset = sum(len(piece.ids) for piece in window), 0
        step = self.windows[size] // max(1, STEP_TOKENS // size)
        self.windows[size] += 1
        # Steps of different sizes and tasks have different numbers.
        step_id = self.first_id + (step << 4) + size.bit_length()
        for piece in window:
            crc = zlib.crc32(piece.ids.astype("<u4").tobytes())
            self.rows.append((piece.doc, piece.start, len(piece.ids), crc, piece.total, self.next_id, offset, size, step_id))
            offset += len(piece.ids)
        self.next_id += 1


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize every document, end it with id 2, and pack all ids into full windows.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_file`` is read by the driver; Spark hands it to the executors.
    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    window), ``sequence_length`` and ``step_id``. A null text counts as empty and
    has its end id alone. An empty table gives an empty result.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = _PIECE.format(kind=kind)
    columns = [part.split()[0] for part in schema.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(SparkFiles.get(name)), Packer(TaskContext.get().partitionId() << 36)
        end = np.array([END_ID], encoder.kind)

        def packed() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            arrays = [pa.array(x, pa.int64()) for x in list(zip(*rows, strict=True))[1:]]
            return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], doc_type), *arrays], columns)

        doc_type = None
        for batch in (part for whole in batches for part in slices(whole)):
            doc_type = batch.column("doc_id").type
            ids, first = encoder.encode(batch.column("text"))
            for doc, low, high in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True):
                packer.add(doc, np.concatenate((ids[low:high], end)))
            packer.pack(POOLED_TOKENS)
            if packer.rows:
                yield packed()
        packer.finish()
        if packer.rows:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
