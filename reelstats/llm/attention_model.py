"""A small causal self-attention model over subword ids, in numpy.

The model predicts the class of the next id from the ids before it. Classes
hold ids that occur in the same texts, so the context tells the language and
manner of a text. What counts is how much likelier the context makes a class
than it is in general.

A first model is fitted on a sample. Then any number of tasks train copies of it,
each on its own texts, and the changes of all copies are averaged.

A window has ``CONTEXT`` ids that only lend context and ``SCORED`` ids that are
scored; windows overlap so that every id is scored once, with at least
``CONTEXT`` ids before it, or all that the text has.
"""

from __future__ import annotations

import numpy as np

CONTEXT = 16
SCORED = 16
WIDTH = 8
CLASSES = 32
DOUBT = 0.05  # weight of the usual frequencies in each prediction
NEVER = -1e9
MOST = 80  # exp of scores beyond this would leave the range of 32-bit floats

# Query i of a window may see the keys up to its own place.
_SEEN = (np.arange(CONTEXT + SCORED) <= np.arange(SCORED)[:, None] + CONTEXT).astype(np.float32)


def _powers(scores: np.ndarray) -> np.ndarray:
    """exp of ``scores``, in place."""
    return np.exp(np.clip(scores, -MOST, MOST, out=scores), out=scores)


def _sums(rows: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays; a product is much faster than a sum over short rows."""
    return rows @ np.ones((rows.shape[-1], 1), np.float32)


def _outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of the outer products of all rows of ``a`` and ``b``."""
    return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])


def windows(ids: np.ndarray, first: np.ndarray, border: int, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into overlapping windows.

    Returns what each window reads (one row per window, ``blank`` before a
    text's start; every text begins with ``border``) and what it predicts (the
    next ids, ``border`` after the last one and ``blank`` beyond).
    """
    lengths = np.diff(first)
    blocks = lengths // SCORED + 1
    room = np.full(int((blocks * SCORED).sum()), blank, np.int32)
    starts = (np.cumsum(blocks) - blocks) * SCORED
    place = np.arange(len(ids)) + np.repeat(starts - first[:-1], lengths)
    room[place] = ids
    room[starts + lengths] = border
    wanted = room.reshape(-1, SCORED)
    read = np.empty_like(room)
    read[1:] = room[:-1]
    read[starts] = border
    read = read.reshape(-1, SCORED)
    before = np.roll(read, 1, axis=0)
    before[starts // SCORED] = blank
    return np.concatenate((before, read), axis=1), wanted


class AttentionModel:
    """``size`` is the number of ids; id ``size`` stands for a blank."""

    def __init__(self, size: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self.size = size
        self.classes = np.zeros(size + 1, np.int64)
        self.usual = np.full(CLASSES, 1 / CLASSES)  # how often each class occurs
        draw = lambda scale, *shape: random.normal(0, scale, shape).astype(np.float32)
        self.parts = {
            "embedding": draw(0.3, size + 1, WIDTH),
            "query": draw(0.3, WIDTH, WIDTH),
            "key": draw(0.3, WIDTH, WIDTH),
            "value": draw(0.3, WIDTH, WIDTH),
            "near": np.zeros((SCORED, CONTEXT + SCORED), np.float32),
            "out": draw(0.3, WIDTH, CLASSES),
            "bias": np.zeros(CLASSES, np.float32),
        }

    def _forward(self, read: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.parts
        x = p["embedding"][read]
        last = x[:, CONTEXT:]
        q, k, v = last @ p["query"], x @ p["key"], x @ p["value"]
        score = q @ k.transpose(0, 2, 1)
        score += p["near"]
        _powers(score)
        score *= _SEEN
        score *= (read != self.size).astype(np.float32)[:, None]
        score /= _sums(score)
        hidden = last + score @ v
        chances = hidden.reshape(-1, WIDTH) @ p["out"]
        chances += p["bias"]
        _powers(chances)
        chances /= _sums(chances)
        return x, q, k, v, score, hidden, chances.reshape(*hidden.shape[:2], CLASSES)

    def log_gains(self, read: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """How much the context raises the log10 probability of each wanted id's class; 0 for blanks."""
        out = np.empty(wanted.shape, np.float32)
        for i in range(0, len(read), 512):
            ids = wanted[i : i + 512]
            own = self.classes[ids]
            chosen = np.take_along_axis(self._forward(read[i : i + 512])[-1], own[:, :, None], axis=2)[:, :, 0]
            out[i : i + 512] = np.log10((1 - DOUBT) * chosen / np.maximum(self.usual[own], 1e-30) + DOUBT)
        out[wanted == self.size] = 0
        return out

    def set_usual(self, mass: np.ndarray) -> None:
        """Take how often each id occurs in general; classes that never occur are never predicted.

        Then the usual frequencies, each raised by its gain, add up to 1 in any context.
        """
        usual = np.bincount(self.classes, np.append(mass, 0), CLASSES)
        self.usual = usual / usual.sum()
        self.parts["bias"] = np.where(usual > 0, self.parts["bias"], np.float32(NEVER))

    def fit(self, read: np.ndarray, wanted: np.ndarray, texts: np.ndarray, epochs: int = 3, seed: int = 6) -> None:
        """Train on windows; ``texts`` tells which text each window is from."""
        random = np.random.default_rng(seed)
        self._make_classes(wanted, texts, random)
        training, batches = Training(self), max(1, len(read) // 64)
        for _ in range(epochs):
            for batch in np.array_split(random.permutation(len(read)), batches):
                training.step(read[batch], wanted[batch], 0.02 * (1 - (training.steps + 1) / (epochs * batches + 1)))

    def _slopes(self, read: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The different ids that were read, and the slopes of their embeddings and of the other parts."""
        p = self.parts
        x, q, k, v, weight, hidden, error = self._forward(read)
        real = wanted != self.size
        error.reshape(-1, CLASSES)[np.arange(wanted.size), self.classes[wanted].ravel()] -= 1
        error *= (real / np.float32(max(1, real.sum()))).astype(np.float32)[:, :, None]
        back = (error.reshape(-1, CLASSES) @ p["out"].T).reshape(hidden.shape)
        d_weight = back @ v.transpose(0, 2, 1)
        d_score = weight * (d_weight - _sums(d_weight * weight))
        d_q, d_k, d_v = d_score @ k, d_score.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ back
        d_x = d_k @ p["key"].T + d_v @ p["value"].T
        d_x[:, CONTEXT:] += back + d_q @ p["query"].T
        order = np.argsort(read.astype(np.min_scalar_type(self.size)), axis=None, kind="stable")  # fast for short integers
        ids = read.ravel()[order]
        starts = np.flatnonzero(np.diff(ids, prepend=-1))
        return ids[starts], {
            "embedding": np.add.reduceat(d_x.reshape(-1, WIDTH)[order], starts),
            "query": _outer(x[:, CONTEXT:], d_q),
            "key": _outer(x, d_k),
            "value": _outer(x, d_v),
            "near": d_score.sum(axis=0),
            "out": _outer(hidden, error),
            "bias": error.sum(axis=(0, 1)),
        }

    def _make_classes(self, wanted: np.ndarray, texts: np.ndarray, random: np.random.Generator) -> None:
        """Group ids that occur in the same texts, by k-means over sums of random text vectors."""
        text_vectors = random.normal(0, 1, (int(texts.max()) + 1, 16))
        ids, rows = wanted.ravel(), np.repeat(texts, wanted.shape[1])
        count = np.bincount(ids, minlength=self.size + 1).astype(float)
        count[self.size] = 0
        sums = np.stack([np.bincount(ids, text_vectors[rows, i], self.size + 1) for i in range(16)], axis=1)
        place = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        often = np.argsort(-count)[: min(64 * CLASSES, max(1, np.count_nonzero(count)))]
        centres = place[random.choice(often, CLASSES, replace=len(often) < CLASSES)]
        for _ in range(15):
            self.classes = (place @ centres.T).argmax(axis=1)
            for c in range(CLASSES):
                own = self.classes == c
                if count[own].sum():
                    centres[c] = count[own] @ place[own] / count[own].sum()
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)


class Training:
    """Trains a model by Adam, a batch of windows at a time; embeddings change when their ids are read."""

    def __init__(self, model: AttentionModel):
        self.model, self.steps = model, 0
        self.moments = {name: [np.zeros_like(part), np.zeros_like(part)] for name, part in model.parts.items()}

    def step(self, read: np.ndarray, wanted: np.ndarray, rate: float) -> None:
        self.steps += 1
        ids, slopes = self.model._slopes(read, wanted)
        for name, slope in slopes.items():
            own = ids if name == "embedding" else slice(None)
            mean, square = self.moments[name]
            new_mean = mean[own] + np.float32(0.1) * (slope - mean[own])
            new_square = square[own] + np.float32(0.01) * (slope**2 - square[own])
            mean[own], square[own] = new_mean, new_square
            scale = np.sqrt(new_square / (1 - 0.99**self.steps)) + 1e-6
            self.model.parts[name][own] -= rate * (new_mean / (1 - 0.9**self.steps)) / scale
