"""Phrases whose words occur together more often than by chance, per language.

Words get 64-bit codes that are checked to be unique in the corpus. Sequences
of two to five words are counted length by length in counting quotient filters:
each task fills its own, Spark brings together the parts that cover the same
range, and their merged counters are exact. A sequence is only counted if its
first and last words but one were frequent in the length before; a Bloom filter
of bounded size tells tasks which were.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.bloom import build_filters, contains, filter_bits
from reelstats.llm.counting_filter import FilterBuilder, merge, permuted, restored, unpack
from reelstats.llm.staging import staged
from reelstats.llm.words import FOLD_CASE, mix, text_bytes

WINDOW_BYTES = 1 << 20  # text read at once, from any number of documents or within one
PART_ENTRIES = 1 << 21  # about the most counters that one task merges
NO_LANGUAGE = "und"

_SPACE, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[[0x09, 0x20]] = True
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


@dataclass
class _Run:
    """Consecutive words: where they are, their codes and the pieces that they lie in."""

    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    pieces: np.ndarray  # never falls; words of one piece may form a phrase


@lru_cache(maxsize=4096)
def _language_code(lang: str, seed: int) -> int:
    return int.from_bytes(hashlib.blake2b(f"{seed}:{lang}".encode(), digest_size=8).digest(), "little")


def _folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, first = text_bytes(texts)
    return FOLD_CASE[data], first


def read_runs(data: np.ndarray, first: np.ndarray, langs: list[str], seed: int) -> Iterator[_Run]:
    """The words of all texts, in order, about ``WINDOW_BYTES`` at a time.

    ``data`` holds the texts' bytes, ``first`` where each starts (and the end).
    """
    tags = np.array([_language_code(lang, seed) for lang in langs], np.uint64)
    random = np.random.default_rng(seed)
    letters = random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    base = random.integers(0, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    gaps = _SPACE[data] | _BREAK[data]
    low = breaks = 0
    while low < len(data):
        high = min(low + WINDOW_BYTES, len(data))
        while high < len(data):  # end at a gap, so that no word is cut
            cut = np.flatnonzero(gaps[max(low, high - WINDOW_BYTES) : high])
            if len(cut):
                high = max(low, high - WINDOW_BYTES) + int(cut[-1]) + 1
                break
            high = min(high + WINDOW_BYTES, len(data))
        window, inside = data[low:high], ~gaps[low:high]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        borders = first[np.searchsorted(first, low) : np.searchsorted(first, high)] - low
        opens[borders] = inside[borders]
        starts = np.flatnonzero(opens)
        broken = np.cumsum(_BREAK[window])
        if len(starts):
            packed = np.cumsum(inside)[starts] - 1
            bytes_in = window[inside]
            lengths = np.diff(packed, append=len(bytes_in))
            powers = np.cumprod(np.full(int(lengths.max()), base))
            hashes = np.add.reduceat(letters[bytes_in] * powers[np.arange(len(bytes_in)) - np.repeat(packed, lengths)], packed)
            rows = np.searchsorted(first, starts + low, side="right") - 1
            yield _Run(starts + low, lengths, rows, mix(hashes + tags[rows]), breaks + broken[starts] + rows)
        breaks += int(broken[-1])
        low = high


def _documents(documents: DataFrame) -> DataFrame:
    return documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))


def count_words(documents: DataFrame, seed: int) -> DataFrame:
    """``lang``, ``word``, ``code`` and how often the word occurs, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, first = _folded(batch.column("text"))
            langs = batch.column("lang").to_pylist()
            for words in read_runs(data, first, langs, seed):
                codes, at, n = np.unique(words.codes, return_index=True, return_counts=True)
                spelled = [data[a : a + b].tobytes() for a, b in zip(words.starts[at].tolist(), words.lengths[at].tolist(), strict=True)]
                columns = [pa.array([langs[row] for row in words.rows[at].tolist()], pa.string()),
                           pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(codes.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "code", "n"])

    counted = _documents(documents).mapInArrow(run, "lang string, word string, code long, n long")
    return counted.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def _coded_words(documents: DataFrame) -> tuple[DataFrame, int]:
    """The counted words under codes that no two words share, and the seed of those codes."""
    seed = 0
    while True:
        words = staged(count_words(documents, seed), "collocation-words")
        if words.groupBy("code").agg(F.count(F.lit(1)).alias("words")).where("words > 1").isEmpty():
            return words, seed
        seed += 1


def _sequences(runs: Iterator[_Run], size: int, shorter: np.ndarray) -> Iterator[np.ndarray]:
    """Permuted codes of all phrases of ``size`` words whose two shorter ones the filter holds."""
    codes, pieces = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for words in runs:
        codes, pieces = np.concatenate((codes, words.codes)), np.concatenate((pieces, words.pieces))
        count = len(codes) - size + 1
        if count > 0:
            parts = permuted([codes[i : i + count + 1] for i in range(size - 1)])
            frequent = contains(shorter, parts)
            at = np.flatnonzero(frequent[:-1] & frequent[1:] & (pieces[:count] == pieces[size - 1 :]))
            columns = [codes[at + i] for i in range(size)]
            yield np.column_stack([permuted(columns), *columns[1:]])
            codes, pieces = codes[count:], pieces[count:]


def count_phrases(documents: DataFrame, size: int, shorter: DataFrame, min_count: int, seed: int) -> DataFrame:
    """Phrases of ``size`` words that occur ``min_count`` times: word codes ``codes``, ``a`` and ``hash``.

    ``shorter`` holds the frequent phrases of one word less, with columns ``hash`` and ``a``.
    """
    known = shorter.agg(F.count(F.lit(1)).alias("phrases"), F.coalesce(F.sum("a"), F.lit(0)).alias("uses")).first()
    bits = {0: filter_bits(known.phrases)}
    shared = documents.sparkSession.sparkContext.broadcast(build_filters(shorter, F.lit(0), F.col("hash"), bits)[0])
    part_bits = (known.uses // PART_ENTRIES).bit_length()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = FilterBuilder(part_bits)

        def rows(parts: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
            for part, packed in parts:
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([packed], pa.binary())], names=["part", "filter"])

        for batch in batches:
            runs = read_runs(*_folded(batch.column("text")), batch.column("lang").to_pylist(), seed)
            for keys in _sequences(runs, size, shared.value):
                yield from rows(builder.add(keys))
        yield from rows(builder.finish())

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        keys, counts = merge(unpack(packed.as_py(), part, part_bits) for packed in table.column("filter"))
        frequent = counts >= min_count
        keys, counts = keys[frequent], counts[frequent]
        codes = pa.array(restored(keys).view(np.int64).ravel())
        lists = pa.ListArray.from_arrays(np.arange(0, len(codes) + 1, size, dtype=np.int32), codes)
        hashes = np.ascontiguousarray(keys[:, 0]).view(np.int64)
        return pa.table({"codes": lists, "a": counts, "hash": hashes})

    filters = _documents(documents).mapInArrow(fill, "part long, filter binary")
    return filters.groupBy("part").applyInArrow(merged, "codes array<long>, a long, hash long")


def _scored(phrases: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """Add each phrase's language and its lowest-scoring cut: ``l``, ``r``, ``n`` and ``score``."""
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= min_count)
    counts = frequent.select(F.array("code").alias("codes"), F.col("n").alias("uses")).union(phrases.select("codes", "a"))
    langs = frequent.select(F.col("code").alias("start"), "lang")
    cuts = phrases.withColumn("start", F.get("codes", F.lit(0))).join(langs, "start").join(totals, "lang")
    cuts = cuts.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("codes") - 1)))
    cuts = cuts.withColumns({"left": F.slice("codes", 1, F.col("cut")), "right": F.slice("codes", F.col("cut") + 1, F.size("codes"))})
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    # 38 digits hold 1000 * a * n for corpora of up to 10**17 words.
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "total", "l", "r")}
    cuts = cuts.withColumns({"over": exact["a"] * exact["total"], "under": exact["l"] * exact["r"]})
    score = F.expr("(over * 1000BD) div under")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")
    return cuts.groupBy("lang", "codes", "a", F.col("total").alias("n")).agg(lowest).select(
        "lang", "codes", "a", "low.l", "low.r", "n", "low.score"
    )


def _without_parts(phrases: DataFrame) -> DataFrame:
    """Drop phrases that occur within a longer one as often as at all.

    If a much longer phrase has the same count, so has one with one more word.
    """
    longer = phrases.where(F.size("codes") > 2)
    inner = F.explode(F.array(F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, F.size("codes") - 1)))
    inside = longer.select(inner.alias("codes"), "a").distinct()
    return phrases.join(inside, ["codes", "a"], "left_anti")


def mine_collocations(documents: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``A-Z`` are lower-cased; phrases do not cross ``.,;:!?`` or line ends. ``a``
    is the phrase's count, ``l`` and ``r`` those of its two parts at the cut
    with the lowest ``score = floor(1000 * a * n / (l * r))``, ``n`` all words of
    the language. Order: score, then ``a``, then phrase.

    Reads ``text`` and ``lang``; other columns are ignored. Null and empty
    texts have no words, a null language counts as ``und``, repeated rows count
    again, texts of any length are read whole, and an empty table gives an empty one.
    """
    words, seed = _coded_words(documents)
    shorter = words.where(F.col("n") >= min_count).select(F.col("code").alias("hash"), F.col("n").alias("a"))
    found = []
    for size in range(2, longest + 1):
        shorter = staged(count_phrases(documents, size, shorter, min_count, seed), f"phrases-{size}")
        found.append(shorter.select("codes", "a"))
    phrases = reduce(DataFrame.union, found)
    scored = _scored(phrases, words, min_count).join(_without_parts(phrases), ["codes", "a"], "left_semi")
    order = [F.desc("score"), F.desc("a")]
    # Ties at the limit stay until the phrases are spelled out.
    best = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    letters = best.select("*", F.posexplode("codes").alias("at", "code")).join(words.select("code", "word"), "code")
    spelled = letters.groupBy("lang", "codes", "a", "l", "r", "n", "score").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return spelled.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
