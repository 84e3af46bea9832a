"""How well lists of recommended movies foretell what users will like.

Ratings before a point in time are the past. A liked pair is a user with a past
and a movie new to them that they later rate highly. Only movies with past
ratings can be listed, and none that the user has already rated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.home_page import free_places
from reelstats.operators.ranking import global_place, top_k_per_group

PAIR = ["user_id", "movie_id"]
LIKED_FROM = 4.0
USER_BLOCK = 8192
MOVIE_BLOCK = 32768
SCORED_AT_ONCE = 128  # users whose scores for a block of movies are in memory together


def liked_pairs(past: DataFrame, later: DataFrame) -> DataFrame:
    """Distinct ``(user_id, movie_id)`` that ``later`` rates highly; ``past`` holds the rated pairs before it."""
    liked = later.where(F.col("rating") >= LIKED_FROM).select(*PAIR).distinct()
    return liked.join(past, "user_id", "left_semi").join(past, PAIR, "left_anti")


def popular_unrated(past: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """For each of ``users``, the ``k`` movies with the most raters among those they have not rated.

    ``past`` holds distinct pairs. Ties go to the lower movie id.
    """
    raters = past.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
    popular = global_place(raters, [F.col("raters").desc(), "movie_id"], "popularity").select("movie_id", "popularity")
    taken = past.join(users, "user_id", "left_semi").join(popular, "movie_id").select("user_id", "popularity")
    skipped = F.coalesce(F.get("skipped", F.col("n") - 1), F.lit(0))
    places = (
        users.join(free_places(taken, k), "user_id", "left")
        .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .select("user_id", (F.col("n") + skipped).cast("int").alias("popularity"))
    )
    return places.join(popular, "popularity").select(*PAIR)


def best_unrated(model: ALSModel, past: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """For each of ``users``, the ``k`` movies with the highest scores among those they have not rated.

    ``past`` holds distinct pairs. Ties go to the lower movie id. Blocks of
    users meet blocks of movies, so no task holds more than one of each.
    """
    taken = past.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.collect_list("movie_id").alias("taken"))
    asked = taken.join(model.userFactors.withColumnRenamed("id", "user_id"), "user_id")
    movies = model.itemFactors.withColumnRenamed("id", "movie_id")
    user_blocks = -(-model.userFactors.count() // USER_BLOCK) or 1
    movie_blocks = -(-movies.count() // MOVIE_BLOCK) or 1

    def own(name: str, blocks: int) -> F.Column:
        return F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")

    def every(blocks: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    blocks = ["user_block", "movie_block"]
    left = asked.withColumn("user_block", own("user_id", user_blocks)).withColumn("movie_block", every(movie_blocks))
    right = movies.withColumn("movie_block", own("movie_id", movie_blocks)).withColumn("user_block", every(user_blocks))
    scored = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(
        _best_of_block(k), "user_id int, movie_id int, score float"
    )
    return top_k_per_group(scored, ["user_id"], [F.col("score").desc(), "movie_id"], k).select(*PAIR)


def _best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def factors(table: pa.Table) -> np.ndarray:
        return table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def best(users: pa.Table, movies: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
        if len(users) and len(movies):
            movies = movies.sort_by("movie_id")
            ids, columns = movies["movie_id"].to_numpy(), factors(movies).T
            names, rows, taken = users["user_id"].to_numpy(), factors(users), users["taken"]
            for start in range(0, len(users), SCORED_AT_ONCE):
                scores = rows[start : start + SCORED_AT_ONCE] @ columns
                for i, score in enumerate(scores, start):
                    score[np.isin(ids, taken[i].values.to_numpy())] = -np.inf
                    least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
                    among = np.flatnonzero((score >= least) & (score > -np.inf))
                    among = among[np.argsort(-score[among], kind="stable")][:k]
                    found.append((np.full(len(among), names[i]), ids[among], score[among]))
        columns = (np.concatenate(parts) for parts in zip(*found, strict=True))
        return pa.table(dict(zip(["user_id", "movie_id", "score"], columns, strict=True)))

    return best


def list_quality(listed: DataFrame, liked: DataFrame) -> DataFrame:
    """One row per ``method`` of ``listed``: how many liked pairs its lists hit.

    ``precision`` is the share of listed movies that were liked, ``recall`` the
    share of liked pairs that were listed; null where there are none.
    """
    size = liked.agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("liked"))
    marked = listed.join(liked.withColumn("hit", F.lit(1)), PAIR, "left")
    counts = marked.groupBy("method").agg(F.count(F.lit(1)).alias("listed"), F.count("hit").alias("hits"))
    share = lambda whole: F.try_divide(F.col("hits"), F.col(whole))
    # Both sides are single rows or one row per method.
    methods = listed.sparkSession.createDataFrame([("model",), ("popular",)], "method string")
    rows = methods.join(counts, "method", "left").na.fill(0).join(size)
    return rows.select("method", "users", "liked", "hits", share("listed").alias("precision"), share("liked").alias("recall"))
