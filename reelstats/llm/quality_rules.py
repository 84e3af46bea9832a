"""Quality rules whose thresholds follow the data of each language and source.

Text measures are taken from every whole text. For each language and source,
mergeable quantile sketches of three ratios give an upper fence: the upper
quartile plus a multiple of its distance from the median. Documents outside a
fence are rejected, so a source where every text carries some markup is
measured by its own habits. A smallest spread keeps groups of nearly equal
documents from rejecting ordinary ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.arrow import by_slices
from reelstats.llm.staging import staged
from reelstats.llm.words import IS_SPACE, WORD_CODES, mix, read_words

SYMBOLS = "#*$%&|<>"
RUN = 5  # words of a window that may repeat
#: Each ratio with the smallest spread between its median and its fence.
RATIOS = {"symbol_ratio": 0.2, "duplicate_line_ratio": 0.3, "word_length": 6.0}
FENCE = 4.0
SKETCH_ACCURACY = 1000

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long, n_repeat_words long"


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words inside ``RUN``-word windows that occur in it more than once."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = max(0, len(hashes) - RUN + 1)
    rolled = mix(rows[:runs].astype(np.uint64) + np.uint64(1))
    for k in range(RUN):
        rolled = rolled + hashes[k : k + runs] * WORD_CODES[k]
    whole = np.flatnonzero(rows[:runs] == rows[len(rows) - runs :])
    order = whole[np.argsort(rolled[whole])]
    same = rolled[order][1:] == rolled[order][:-1]
    repeated = np.union1d(order[1:][same], order[:-1][same])
    change = np.zeros(len(hashes) + RUN + 1, np.int64)
    change[repeated] += 1
    change[repeated + RUN] -= 1
    covered = np.concatenate(([0], np.cumsum(np.cumsum(change)[: len(hashes)] > 0)))
    return covered[first[1:]] - covered[first[:-1]]


def _duplicate_lines(text: str | None) -> tuple[int, int]:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines)), len(lines)


def _sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[first[1:]] - total[first[:-1]]


def _measure_slice(texts: pa.Array) -> pa.Array:
    words = read_words(texts, fold_case=False)
    starts_char = ((words.data & 0xC0) != 0x80) & ~IS_SPACE[words.data]
    lines = np.array([_duplicate_lines(x) for x in texts.to_pylist()], np.int64).reshape(-1, 2)
    columns = {
        "n_words": np.diff(words.first),
        "word_chars": _sums(starts_char, words.text_first),
        "n_symbols": _sums(_IS_SYMBOL[words.data], words.text_first),
        "n_dup_lines": lines[:, 0],
        "n_lines": lines[:, 1],
        "n_repeat_words": repeated_words(words.hashes, words.first),
    }
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns.values()], [*columns])


def text_measures(text: Column) -> Column:
    """Word, symbol, line and repetition counts of a whole text (null: all 0)."""
    return by_slices(_measure_slice, _MEASURES)(text)


def _with_measures(docs: DataFrame) -> DataFrame:
    """Add the struct ``_m`` with measures and ratios; other columns stay as they are."""
    measured = docs.withColumn("_m", text_measures(F.col("text")))
    words, lines = F.greatest("_m.n_words", F.lit(1)), F.greatest("_m.n_lines", F.lit(1))
    ratios = {
        "symbol_ratio": F.col("_m.n_symbols") / words,
        "duplicate_line_ratio": F.col("_m.n_dup_lines") / lines,
        "word_length": F.col("_m.word_chars") / words,
    }
    failed = (F.col("_m.n_words") < 10) | (100 * F.col("_m.n_repeat_words") > 20 * F.col("_m.n_words"))
    return measured.withColumn("_m", F.struct("_m.*", *(v.alias(k) for k, v in ratios.items()), failed.alias("base_failed")))


def fences(measured: DataFrame) -> DataFrame:
    """The upper fence of each ratio per language and source, from documents that pass the base rules."""
    sketches = [
        F.percentile_approx(f"_m.{name}", [0.5, 0.75], SKETCH_ACCURACY).alias(name) for name in RATIOS
    ]
    grouped = measured.where("not _m.base_failed").groupBy(
        F.col("lang").alias("_lang"), F.col("source").alias("_source")
    )
    limits = [
        (F.col(name)[1] + F.greatest(FENCE * (F.col(name)[1] - F.col(name)[0]), F.lit(spread))).alias(name)
        for name, spread in RATIOS.items()
    ]
    return grouped.agg(*sketches).select("_lang", "_source", F.struct(*limits).alias("_fence"))


def _judged(measured: DataFrame, limits: DataFrame) -> DataFrame:
    same_group = measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"])
    inside = F.lit(True)
    for name in RATIOS:
        inside &= F.coalesce(F.col(f"_m.{name}") <= F.col(f"_fence.{name}"), F.lit(True))
    return measured.join(limits, same_group, "left").withColumn("_kept", ~F.col("_m.base_failed") & inside)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measure and judge every document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. Returns one row per input row: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 10 words, or over a fifth of them in repeated
    windows) and ``kept``. A null language or source is a group of its own. A
    null or empty text has no words, so it fails.
    """
    measured = staged(_with_measures(docs.select("doc_id", "text", "lang", "source")).drop("text"), "text-measures")
    return _judged(measured, staged(fences(measured), "quality-fences")).select(
        "doc_id", "_m.n_words", "_m.word_chars", "_m.n_symbols", "_m.n_dup_lines", "_m.n_repeat_words",
        "_m.base_failed", F.col("_kept").alias("kept"),
    )


def keep_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps, with their columns unchanged."""
    # Within a struct, no column can clash with those added here.
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row"), "text", "lang", "source")
    measured = staged(_with_measures(rows).drop("text"), "measured-documents")
    return _judged(measured, staged(fences(measured), "quality-fences")).where("_kept").select("_row.*")
