"""Groups spelling variants: rare words one letter away from a much more frequent one.

Every single-letter deletion and replacement of a word is tested against Bloom
filters of the vocabulary, one filter per word length, which all tasks hold.
(An insertion is the other word's deletion.) Only edits that a filter lets
through are shuffled, to a join with the vocabulary that removes false hits.
Hashes of edits follow from the word's own by arithmetic, so no edited word is
ever spelled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.bloom import MAX_BITS, build_filters, contains, filter_bits
from reelstats.llm.staging import staged
from reelstats.llm.words import mix

RUN = "[A-Za-z\\u00C0-\\u00FF]"
ALPHABET = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint64)
PIECE_CHARS = 100_000  # a long text is cut into pieces of about this length, between words
LAST_SHARD = 40  # words of this length and longer share a filter
RARER = 5  # a word's form is at least so many times as frequent
_EDITED_CHARS = 16_384  # letters whose edits are tested at once
_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(documents: DataFrame, typo_every: int = 199) -> DataFrame:
    """How often each run of letters occurs: ``word`` and ``n``.

    ``A-Z`` are lower-cased. Where the CRC-32 ``h`` of ``<doc_id>:<run>`` is a
    multiple of ``typo_every``, the run loses its code point ``h % length``:
    typing errors in known places, by which the grouping can be judged.
    """
    pieces = F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE_CHARS}}}+{RUN}*+"), F.lit(0)))
    runs = documents.select("doc_id", pieces.alias("piece")).select(
        "doc_id", F.explode(F.regexp_extract_all("piece", F.lit(f"{RUN}+"), F.lit(0))).alias("run")
    )
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # On ASCII text, the much faster lower() does the same as translate().
    ascii_only = F.octet_length("run") == F.length("run")
    runs = runs.select("doc_id", F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", upper, lower)).alias("run"))
    code = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    at = (code % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(code % typo_every == 0, shorter).otherwise(F.col("run"))
    return runs.select(word.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, and where each word starts (and the end)."""
    texts = words.to_pylist()
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return points, np.cumsum([0, *map(len, texts)])


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, _BASE, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _sums(points: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per letter, its power and the hash of the letters before it; per word, its whole hash."""
    lengths = np.diff(first)
    powers = _powers(int(lengths.max(initial=0)))[np.arange(len(points)) - np.repeat(first[:-1], lengths)]
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(points * powers, dtype=np.uint64)))
    before = running[:-1] - np.repeat(running[first[:-1]], lengths)
    return powers, before, running[first[1:]] - running[first[:-1]]


def _with_codes(vocabulary: DataFrame) -> DataFrame:
    """Add ``code``, a 64-bit hash of the word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = mix(_sums(*_code_points(batch.column("word")))[2])
            yield batch.append_column("code", pa.array(codes.view(np.int64)))

    return vocabulary.select("word", "n").mapInArrow(run, "word string, n long, code long")


def _shard(length: np.ndarray) -> np.ndarray:
    return np.minimum(length, LAST_SHARD)


def _hits(words: pa.Array, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits that a filter lets through, as pairs of word code and edit code."""
    points, first = _code_points(words)
    powers, before, whole = _sums(points, first)
    lengths = np.diff(first)
    owner = np.repeat(np.arange(len(words)), lengths)
    codes = mix(whole)

    def tested(edits: np.ndarray, owners: np.ndarray, shards: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        edits = mix(edits)
        for shard in np.unique(shards):
            if shard in filters:
                here = np.flatnonzero(shards == shard)
                here = here[contains(filters[shard], edits[here])]
                yield codes[owners[here]], edits[here]

    for low in range(0, len(points), _EDITED_CHARS):
        part = slice(low, low + _EDITED_CHARS)
        mine, letter = owner[part], points[part]
        after = whole[mine] - before[part] - letter * powers[part]
        yield from tested(before[part] + after * _UNBASE, mine, _shard(lengths[mine] - 1))
        # Of two words that differ in one letter, the one with the smaller letter finds the other.
        at, new = np.nonzero(letter[:, None] < ALPHABET[None, :])
        edits = whole[mine[at]] + (ALPHABET[new] - letter[at]) * powers[part][at]
        yield from tested(edits, mine[at], _shard(lengths[mine[at]]))


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words that one inserted, deleted or replaced letter apart: ``a, a_n, b, b_n``, each pair once.

    ``vocabulary`` holds distinct words of the alphabet (``word``, ``n``, ``code``) and is read three times.
    """
    shard = F.least(F.length("word"), F.lit(LAST_SHARD))
    sizes = {row.shard: row.words for row in vocabulary.groupBy(shard.alias("shard")).agg(F.count(F.lit(1)).alias("words")).collect()}
    total = max(1, sum(sizes.values()))
    bits = {length: filter_bits(words, 1 << max(15, (MAX_BITS * words // total).bit_length() - 1)) for length, words in sizes.items()}
    filters = build_filters(vocabulary, shard, F.col("code"), bits)
    shared = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, edit in _hits(batch.column("word"), shared.value):
                columns = [pa.array(source.view(np.int64)), pa.array(edit.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["source", "edit"])

    # A word with two equal letters in a row has equal edits.
    hits = vocabulary.select("word").repartition("word").mapInArrow(run, "source long, edit long").distinct()
    target = vocabulary.select(F.col("code").alias("edit"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    source = vocabulary.select(F.col("code").alias("source"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    pairs = hits.join(target, "edit").join(source, "source")
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a word without a form: ``word`` and ``root``.

    A form is several times as frequent as its word, so chains are short and
    have no loops. Each round doubles the steps taken.
    """
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        links = staged(links, "spelling-roots")
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            return links
        links = links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))


def group_spelling_variants(documents: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """One row per word of at least ``min_letters`` letters that occurs ``min_count`` times.

    ``form`` is the most frequent word one letter away (of equally frequent
    ones the smallest) if it is at least five times as frequent, ``root`` the
    last word that forms lead to. ``n``, ``n_near`` and ``form_n`` count the
    word's occurrences, the words one letter away and the form's occurrences.

    Reads ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts have no words, repeated rows count again, texts of any length are
    read whole, and an empty table gives an empty one.
    """
    counts = word_counts(documents).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    vocabulary = staged(_with_codes(counts), "spelling-vocabulary")
    pairs = near_pairs(vocabulary)
    both = pairs.select("a", "b", "b_n").union(pairs.select("b", "a", "a_n")).toDF("word", "near", "near_n")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    linked = vocabulary.select("word", "n").join(near, "word", "left")
    frequent = -F.col("best.rank") >= RARER * F.col("n")
    words = staged(
        linked.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _last_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
