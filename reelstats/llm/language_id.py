"""Language identification from averaged hashed subword embeddings.

Every run of 3 and of 5 bytes of a text is hashed to a row of an embedding
table. The rows are averaged over the whole text and a linear softmax gives
the languages' probabilities. Table and softmax are trained by stochastic
gradient descent in numpy on a bounded sample of each language.

The softmax only compares the learned languages, so a text in another language
can get a high score. How usual a text's subwords are in the training texts
tells such texts apart: the table's last column holds the logarithm of each
subword's share in the language where it is most frequent.

Part of the sample is held out of the training. It sets the softmax's
temperature, so that scores are probabilities, and what to accept: no text with
clearly less usual subwords than all rightly predicted held-out texts, and no
score lower than theirs or below the one from which on ``PRECISION`` of the
predictions are right. A score of ``PRECISION`` is always high enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.arrow import by_slices
from reelstats.llm.words import FOLD_CASE, text_bytes

BUCKETS = 1 << 15
WIDTH = 8
SUBWORDS = (3, 5)  # bytes
SAMPLE = 400  # about so many training texts of each language
SAMPLE_TEXTS = 20_000  # of all languages together
PIECE_BYTES = 1 << 16  # text whose subwords are looked up at once
PRECISION = 0.95
FEW = 20  # with fewer held-out texts, these limits hold:
FEW_SCORE = 0.5
FEW_USUAL = -11.0  # about half of the subwords are in no training text
RARE = 1e-6  # stands for the share of a subword that no training text has
UNKNOWN = "und"


@dataclass
class LanguageModel:
    names: list[str]
    table: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = FEW_SCORE
    least_usual: float = FEW_USUAL

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        return _softmax((means[:, :WIDTH] @ self.weights + self.bias) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _subword_pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The table rows of all subwords, ``PIECE_BYTES`` at a time.

    Yields the piece's first text, where that text and those after it start in the
    piece, and the rows of the subwords that start at each byte. Beyond the end of
    its text, a subword goes on with spaces.
    """
    data, first = text_bytes(texts)
    longest = max(SUBWORDS)
    for low in range(0, len(data), PIECE_BYTES):
        high = min(low + PIECE_BYTES, len(data))
        size = high - low
        codes = np.full(size + longest, 32, np.uint32)
        codes[: min(high + longest, len(data)) - low] = FOLD_CASE[data[low : high + longest]]
        text = int(np.searchsorted(first, low, side="right")) - 1
        starts = np.concatenate(([low], first[text + 1 : int(np.searchsorted(first, high))])) - low
        # Bytes left in its text, from each byte on.
        left = np.repeat(first[text + 1 : text + 1 + len(starts)] - low, np.diff(starts, append=size)) - np.arange(size)
        rows = np.empty((size, len(SUBWORDS)), np.int32)
        for i, width in enumerate(SUBWORDS):
            rolled = np.full(size, width, np.uint32)
            for k in range(width):
                rolled = rolled * np.uint32(0x01000193) + np.where(left > k, codes[k : k + size], np.uint32(32))
            rows[:, i] = (rolled * np.uint32(0x9E3779B1)) >> np.uint32(17)
        yield text, starts, rows


def mean_embeddings(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """The average embedding of each text's subwords (0 for an empty text)."""
    sums = np.zeros((len(texts), table.shape[1]))
    for text, starts, rows in _subword_pieces(texts):
        filled = np.diff(starts, append=len(rows)) > 0
        both = table[rows[:, 0]]
        for i in range(1, len(SUBWORDS)):
            both += table[rows[:, i]]
        sums[text : text + len(starts)][filled] += np.add.reduceat(both, starts[filled], axis=0)
    lengths = np.diff(text_bytes(texts)[1])
    return (sums / np.maximum(lengths * len(SUBWORDS), 1)[:, None]).astype(np.float32)


def _subword_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's table rows with their shares: at most ``BUCKETS`` numbers, however long the text."""
    for batch in batches:
        for i in range(batch.num_rows):
            counts = np.zeros(BUCKETS, np.int64)
            for _, _, rows in _subword_pieces(batch.column("text").slice(i, 1)):
                counts += np.bincount(rows.ravel(), minlength=BUCKETS)
            found = np.flatnonzero(counts)
            shares = (counts[found] / max(1, counts.sum())).astype(np.float32)
            columns = [batch.column("lang").slice(i, 1), pa.array([found.astype(np.int32)], pa.list_(pa.int32())),
                       pa.array([shares], pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "rows", "shares"])


def train_language_model(docs: DataFrame, sample: int = SAMPLE, seed: int = 7) -> LanguageModel:
    """Train on the texts of ``docs`` (``doc_id``, ``text``, ``lang``) that have a language.

    Learns every language from about ``sample`` texts, chosen by a hash of
    ``doc_id``; from fewer where ``SAMPLE_TEXTS`` in all would be exceeded.
    """
    named = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = named.groupBy("lang").count().collect()
    each = min(sample, max(1, SAMPLE_TEXTS // max(1, len(counts))))
    chances = [F.lit(x) for row in counts for x in (row["lang"], min(1.0, each / row["count"]))]
    chance = F.create_map(*chances)[F.col("lang")] if chances else F.lit(0.0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = named.where(draw < chance).select("text", "lang")
    found = chosen.mapInArrow(_subword_shares, "lang string, rows array<int>, shares array<float>").toArrow()
    found = found.take(np.lexsort((np.array([len(x) for x in found["rows"]]), found["lang"].to_numpy(zero_copy_only=False)))) if len(found) else found
    names = sorted({row["lang"] for row in counts})
    return _fit(found, names, np.random.default_rng(seed))


def _fit(found: pa.Table, names: list[str], random: np.random.Generator) -> LanguageModel:
    model = LanguageModel(
        names or [UNKNOWN],
        np.pad(random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32), ((0, 0), (0, 1))),
        np.zeros((WIDTH, max(1, len(names))), np.float32),
        np.zeros(max(1, len(names)), np.float32),
    )
    if not len(found):
        return model
    labels = np.array([names.index(x) for x in found["lang"].to_pylist()])
    rows = [x.values.to_numpy() for x in found["rows"]]
    shares = [x.values.to_numpy() for x in found["shares"]]
    order = random.permutation(len(labels))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    model.weights = random.normal(0, 0.5, model.weights.shape).astype(np.float32)
    vectors = model.table[:, :WIDTH]
    model.table[:, WIDTH] = _usual(rows, shares, labels, train)

    def means(chosen: np.ndarray, table: np.ndarray = vectors) -> np.ndarray:
        return np.array([shares[i] @ table[rows[i]] for i in chosen], np.float32).reshape(len(chosen), table.shape[1])

    for epoch in range(12):
        rate = 2.0 * (1 - epoch / 12)
        for batch in np.array_split(random.permutation(train), max(1, len(train) // 16)):
            x = means(batch)
            error = model.probabilities(x)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= max(1, len(batch))
            back = error @ model.weights.T
            model.weights -= rate * (x.T @ error)
            model.bias -= rate * error.sum(axis=0)
            for i, step in zip(batch, back, strict=True):
                # Shares are small numbers; the factor gives frequent and rare subwords a like pace.
                vectors[rows[i]] -= 50 * rate * shares[i][:, None] * step
    if len(held):
        x = means(held, model.table)
        losses = []
        for model.temperature in np.geomspace(0.2, 5, 30):
            right = model.probabilities(x)[np.arange(len(held)), labels[held]]
            losses.append((-np.log(np.maximum(right, 1e-12)).mean(), model.temperature))
        model.temperature = float(min(losses)[1])
        scores = model.probabilities(x)
        right = scores.argmax(axis=1) == labels[held]
        if len(held) >= FEW:
            model.least_score = _least_score(scores.max(axis=1), right)
            model.least_usual = _least_usual(x[right, WIDTH]) if right.any() else FEW_USUAL
    return model


def _usual(rows: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, train: np.ndarray) -> np.ndarray:
    """The logarithm of each subword's share in the language where it is most frequent."""
    most = np.zeros(BUCKETS)
    for label in np.unique(labels[train]):
        own = train[labels[train] == label]
        share = np.bincount(np.concatenate([rows[i] for i in own]), np.concatenate([shares[i] for i in own]), BUCKETS)
        np.maximum(most, share / len(own), out=most)
    return np.log(most + RARE)


def _least_score(scores: np.ndarray, right: np.ndarray) -> float:
    """The lowest score of a right prediction from which on at least ``PRECISION`` of them are right; 1 if there is none."""
    order = np.argsort(-scores)
    precise = right[order] & (np.cumsum(right[order]) >= PRECISION * np.arange(1, len(order) + 1))
    return min(PRECISION, float(scores[order][np.flatnonzero(precise)[-1]])) if precise.any() else 1.0


def _least_usual(usual: np.ndarray) -> float:
    """Somewhat below the lowest value, as other texts of the same languages may be lower than a sample's lowest."""
    return float(usual.min() - (np.median(usual) - usual.min()) / 4)


def predict_language(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function from text to a struct of ``lang``, ``score`` and ``accepted``."""

    def predict(texts: pa.Array) -> pa.Array:
        means = mean_embeddings(texts, model.table)
        scores = model.probabilities(means)
        best, score = scores.argmax(axis=1), scores.max(axis=1).astype(np.float64)
        letters = np.array([any(map(str.isalpha, x or "")) for x in texts.to_pylist()], bool)
        names = np.where(letters, np.array(model.names, object)[best], UNKNOWN)
        score = np.where(letters, np.clip(score, 0, 1), 0.0)
        accepted = letters & (score >= model.least_score) & (means[:, WIDTH] >= model.least_usual)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
            ["lang", "score", "accepted"],
        )

    return by_slices(predict, "lang string, score double, accepted boolean")


def identify_languages(docs: DataFrame, learn: Column, sample: int = SAMPLE) -> DataFrame:
    """Predict the language of every text, learning from the rows that ``learn`` selects.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``held_out`` (not learned from),
    ``lang_pred``, ``score`` and ``accepted``. A text that is null or has no
    letter is ``und`` with score 0, never accepted. Without any row to learn
    from, every prediction is ``und``.
    """
    docs = docs.select("doc_id", "text", "lang")
    model = train_language_model(docs.where(learn), sample)
    found = docs.select("doc_id", (~learn).alias("held_out"), predict_language(model)("text").alias("_p"))
    return found.select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), "_p.score", "_p.accepted")


def keep_identified(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with enough certainty; columns stay unchanged."""
    model = train_language_model(docs, sample)
    return docs.where(predict_language(model)("text")["accepted"])
