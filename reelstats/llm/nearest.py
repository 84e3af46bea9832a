"""Nearest vectors with vantage-point trees, one tree per shard.

Every vector is in one shard. A task builds the shard's tree and searches it
with a block of queries; the best of all shards make the result. A tree node
keeps how far the vectors of each half lie from its vantage point. By the
triangle inequality, a query at distance ``d`` from that point is at least
``max(low - d, d - high)`` away from a half with distances ``low`` to
``high``. A half is skipped if that bound times ``relax`` exceeds the query's
worst result so far: 1 gives exact results, larger factors skip more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_BLOCK = 2048
LEAF = 64
RELAX = 1.1


def nearest_vectors(
    vectors: DataFrame, is_query: Column, neighbours: int = 10, relax: float = RELAX, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """The nearest other vectors of each query by Euclidean distance.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. ``is_query`` selects the queries by ``vec_id``.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance), nearest first and equal distances by ``vec_id``; fewer rows
    where there are fewer candidates. Vectors that are null or zero or hold
    null or non-finite numbers take no part, and vectors of different lengths
    are never compared. An empty table gives an empty result.
    """
    usable = (
        F.col("vec_id").isNotNull()
        & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    clean = vectors.select("vec_id", "embedding").where(usable).withColumn("width", F.size("embedding"))
    queries = clean.where(is_query)
    shards, blocks = -(-clean.count() // shard_rows) or 1, -(-queries.count() // QUERY_BLOCK) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = clean.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    key = ["width", "shard", "block"]
    found = dealt.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        _search_shard(neighbours, relax), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_shard(neighbours: int, relax: float) -> Callable:
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        tree = VantageTree(*_matrix(candidates))
        ids, points = _matrix(queries)
        near, score = tree.search(ids, points, neighbours, relax)
        row, column = np.nonzero(np.isfinite(score))
        return pa.table({"query_id": ids[row], "vec_id": near[row, column], "score": score[row, column]})

    return search


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table.column("embedding").combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table.column("vec_id").to_numpy().astype(np.int64), flat.reshape(len(table), -1)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distances of each left and right row, in double precision."""
    out = np.empty((len(left), len(right)))
    for i in range(0, len(left), 64):
        out[i : i + 64] = np.sqrt(((left[i : i + 64, None] - right) ** 2).sum(axis=2))
    return out


@dataclass
class _Half:
    low: float  # distances of its vectors from the vantage point
    high: float
    node: _Node


@dataclass
class _Node:
    rows: np.ndarray | None = None  # of a leaf
    vantage: int = -1
    halves: tuple[_Half, _Half] | None = None


class VantageTree:
    """A vantage-point tree over the rows of ``points``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids)  # the same tree whatever order the rows arrive in
        self.ids, self.points = ids[order], points[order]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> _Node:
        if len(rows) <= LEAF:
            return _Node(rows)
        vantage = int(rows[len(rows) // 2])
        away = distances(self.points[rows], self.points[vantage : vantage + 1])[:, 0]
        order = np.argsort(away, kind="stable")
        rows, away = rows[order], away[order]
        middle = len(rows) // 2
        inner = _Half(away[0], away[middle - 1], self._build(rows[:middle]))
        return _Node(None, vantage, (inner, _Half(away[middle], away[-1], self._build(rows[middle:]))))

    def search(self, ids: np.ndarray, points: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest rows of each query but itself; missing ones are infinitely far."""
        near = np.full((len(ids), k), np.iinfo(np.int64).max)
        score = np.full((len(ids), k), np.inf)

        def visit(node: _Node, asked: np.ndarray) -> None:
            if len(asked) == 0:
                return
            if node.halves is None:
                away = distances(points[asked], self.points[node.rows])
                away[ids[asked, None] == self.ids[node.rows]] = np.inf
                both = np.concatenate((score[asked], away), axis=1)
                names = np.concatenate((near[asked], np.broadcast_to(self.ids[node.rows], away.shape)), axis=1)
                best = np.lexsort((names, both), axis=1)[:, :k]
                score[asked] = np.take_along_axis(both, best, axis=1)
                near[asked] = np.take_along_axis(names, best, axis=1)
                return
            away = distances(points[asked], self.points[node.vantage : node.vantage + 1])[:, 0]
            inner, outer = node.halves
            closer = away <= (inner.high + outer.low) / 2
            for half, chosen in ((inner, closer), (outer, ~closer), (outer, closer), (inner, ~closer)):
                bound = np.maximum(half.low - away, away - half.high) * relax
                visit(half.node, asked[chosen & (bound <= score[asked, -1] * (1 + 1e-12))])

        visit(self.root, np.arange(len(ids)))
        return near, score
