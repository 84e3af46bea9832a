"""Text quality by compression: which examples does a text resemble?

Two zstandard dictionaries are built from a bounded sample of labelled texts,
one of good and one of bad quality. A text compresses better with the
dictionary of the kind it resembles, so the difference of the compressed
sizes, divided by their sum, tells the kinds apart. How that difference reads
depends on how far the text compresses at all: endless repetition fits both
dictionaries. So a logistic model also takes how far a text's compression lies
below or above that of most good texts. It is fitted on labelled texts that are
in neither dictionary, and turns the sizes into a probability.

A dictionary takes pieces from all over each of its texts. The fit measures
whole texts where they are, so only their sizes come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.arrow import by_slices
from reelstats.llm.words import text_bytes

SAMPLE = 1000  # about so many labelled texts of each kind, half of them for the dictionaries
PIECES = 4  # evenly spread over a text that is too long for a dictionary
PIECE_CHARS = 200
LEVEL = 3
LEAST_SCORE = 0.3  # from here on a text counts as good


def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in dictionaries:
        shared = zstandard.ZstdCompressionDict(content) if content else None
        if shared is not None:
            shared.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False))
    return made


def compressed_sizes(texts: pa.Array, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Per text: the normalised size difference, and the logarithm of what the good dictionary leaves of it.

    The difference is the compressed size with the bad dictionary minus that
    with the good one, over their sum.
    """
    data, first = text_bytes(texts)
    view = memoryview(np.ascontiguousarray(data))
    bounds = list(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
    sizes = np.array([[len(c.compress(view[a:b])) for c in compressors] for a, b in bounds], float).reshape(-1, 2)
    good, bad = sizes.T
    return np.stack(((bad - good) / (bad + good), np.log((good + 16) / (np.diff(first) + 16))), axis=1)


def _excerpt(text: Column) -> Column:
    """A whole short text; of a longer one, pieces from its beginning to its end."""
    text = F.coalesce(text, F.lit(""))
    room = F.length(text) - PIECE_CHARS
    pieces = [F.substring(text, (room * i / (PIECES - 1)).cast("int") + 1, F.lit(PIECE_CHARS)) for i in range(PIECES)]
    return F.when(room <= PIECE_CHARS * (PIECES - 1), text).otherwise(F.concat_ws("\n", *pieces))


class QualityModel:
    """Dictionaries of good and bad text, and the logistic model over their compressed sizes."""

    def __init__(self, good: list[str], bad: list[str], share_good: float = 0.5):
        self.dictionaries = tuple("".join(texts).encode() for texts in (good, bad))
        self.share_good = float(np.clip(share_good, 1e-3, 1 - 1e-3))
        self.usual = np.zeros((2, 2))
        self.weights = np.array([0, 0, 0, np.log(self.share_good / (1 - self.share_good))])

    def fit(self, sizes: np.ndarray, labels: np.ndarray) -> None:
        """Learn from the compressed sizes of labelled texts; without both labels nothing changes."""
        if len(set(labels)) == 2:
            self.usual = np.quantile(sizes[labels == 1], [0.05, 0.95], axis=0)
            self._fit(self._features(sizes), labels, self.share_good)

    def _features(self, sizes: np.ndarray) -> np.ndarray:
        (low, shortest), (high, longest) = self.usual
        difference = np.clip((sizes[:, 0] - low) / (high - low or 1), -5, 1)
        below, above = np.maximum(shortest - sizes[:, 1], 0), np.maximum(sizes[:, 1] - longest, 0)
        return np.stack((difference, 5 * below, 5 * above, np.ones(len(sizes))), axis=1)

    def probabilities(self, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._features(sizes) @ self.weights, -500, 500)))

    def _fit(self, x: np.ndarray, labels: np.ndarray, share_good: float) -> None:
        """Logistic regression by Newton's method, with both kinds weighted as they occur."""
        weight = np.where(labels == 1, share_good / labels.mean(), (1 - share_good) / (1 - labels.mean()))
        ridge = np.array([0.05, 0.05, 0.05, 1e-6])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (weight * (labels - p)) - ridge * self.weights
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
            self.weights = self.weights + np.clip(np.linalg.solve(curve, slope), -2, 2)

    def measured(self, text: str) -> Column:
        """The two compressed sizes of each text, as an array."""
        return self._column(lambda sizes: pa.FixedSizeListArray.from_arrays(sizes.ravel(), 2).cast(pa.list_(pa.float64())), "array<double>")(text)

    def score(self, text: str) -> Column:
        return self._column(lambda sizes: pa.array(self.probabilities(sizes)), "double")(text)

    def _column(self, result: Callable[[np.ndarray], pa.Array], returns: str) -> Callable[[str], Column]:
        made: list = []  # in each Python worker

        def run(texts: pa.Array) -> pa.Array:
            if not made:
                made.extend(_compressors(self.dictionaries))
            return result(compressed_sizes(texts, made))

        return by_slices(run, returns)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from about ``sample`` good and bad texts each, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is ignored).
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", "quality")
    counts = dict(marked.groupBy("quality").count().collect())
    picked = [
        marked.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for kind in (0, 1)
    ]
    # At most twice ``sample`` rows of three numbers.
    halves = [rows.withColumn("half", F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id")) % 2) for rows in picked]
    chosen = docs.select("doc_id", "text").join(F.broadcast(halves[0].union(halves[1])), "doc_id")
    excerpts = chosen.where("half = 1").select("quality", _excerpt(F.col("text")), F.xxhash64("doc_id")).collect()
    excerpts.sort(key=lambda row: (row[2], row[1]))
    texts = [[text for quality, text, _ in excerpts if quality == kind] for kind in (0, 1)]
    model = QualityModel(texts[1], texts[0], counts.get(1, 0) / max(1, sum(counts.values())))
    rows = chosen.where("half = 0").select("quality", model.measured("text").alias("sizes")).collect()
    rows.sort()
    model.fit(np.array([row.sizes for row in rows], float).reshape(-1, 2), np.array([row.quality for row in rows], float))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE) -> DataFrame:
    """Score every text, learning from the labels of the rows that ``learn`` selects by ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``held_out`` (not learned from),
    ``score`` (0 to 1, higher for good text) and ``predicted`` (1 from a score of
    0.3 on, else 0). A null text is scored as an empty one. Without labels of both kinds,
    every score is the share of good labels.
    """
    model = train_quality_model(docs, labels.where(learn), sample)
    scored = docs.select("doc_id", (~learn).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
