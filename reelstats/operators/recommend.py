"""Matrix-factorisation recommendations and their keyed-store encoding.

Training uses Spark ML's explicit-feedback ALS. Every
call trains on the ratings as they are then.
Scores are dot products of user and movie factors; nothing filters out
already rated movies or clips scores to the rating scale.
"""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import float_text
from reelstats.operators.ranking import top_k_per_group
from reelstats.session import checkpoint_root

log = logging.getLogger(__name__)

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.01
SEED = 42
USER_BLOCKS = 10
# Every iteration sends a user's factors to each block of movies that the user rated, so these are few.
MOVIE_BLOCKS = 3
UNKNOWN_TITLE = "unknown"


class NoTrainingRows(ValueError):
    """Raised when no rating line is usable for training."""


def als_estimator(rank: int = RANK, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
                  seed: int = SEED) -> ALS:
    return ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        seed=seed,
        implicitPrefs=False,
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
        checkpointInterval=5,
    )


def train_als(training: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
              seed: int = SEED, user_blocks: int = USER_BLOCKS, movie_blocks: int = MOVIE_BLOCKS) -> ALSModel:
    """Fit ALS on all training rows (no hold-out).

    The factors of users and movies are solved in that many tasks each; more
    blocks suit more data but send more of it. The seed and the blocks of users
    decide the factors; the blocks of movies change no more than their rounding.
    """
    checkpoint_root(training.sparkSession)  # ALS checkpoints its factor lineage there
    if training.isEmpty():
        raise NoTrainingRows("no rating line is usable for training")
    als = als_estimator(rank, max_iter, reg_param, seed)
    return als.setNumUserBlocks(user_blocks).setNumItemBlocks(movie_blocks).fit(training)


def factor_rows(model: ALSModel) -> DataFrame:
    """User and movie factors as ``(kind, id, features)``."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int").alias("id"), "features")
    movies = model.itemFactors.select(F.lit("movie").alias("kind"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(movies)


def flatten(recs: DataFrame, score: str = "rating") -> DataFrame:
    """One row per recommended movie (an empty list gives no row)."""
    return recs.select("user_id", F.explode("recommendations").alias("rec")).select(
        "user_id",
        F.col("rec.movie_id").cast("int").alias("movie_id"),
        F.col("rec.rating").cast("float").alias(score),
    )


def recommend_for(model: ALSModel, users: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-scoring movies for each given user (rated ones included)."""
    return flatten(model.recommendForUserSubset(users.select("user_id"), k))


def recommend_all(model: ALSModel, k: int = 3) -> DataFrame:
    return flatten(model.recommendForAllUsers(k))


def score_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Scores of (user, movie) pairs; pairs with an unseen side are dropped."""
    return model.transform(pairs.select("user_id", "movie_id")).select(
        "user_id", "movie_id", F.col("prediction").cast("float").alias("prediction")
    )


def split_latest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(remaining, held out)`` training rows: each user's rows with their latest time are held out.

    ``ratings`` are training rows with ``rated_at``; rows without a time always remain.
    """
    latest = ratings.groupBy("user_id").agg(F.max("rated_at").alias("_latest"))
    marked = ratings.join(latest, "user_id").withColumn("_held", F.coalesce(F.col("rated_at") == F.col("_latest"), F.lit(False)))
    rows = marked.select("user_id", "movie_id", "rating", "_held")
    return rows.where(~F.col("_held")).drop("_held"), rows.where("_held").drop("_held")


def held_out_error(model: ALSModel, remaining: DataFrame, held: DataFrame) -> tuple[int, float | None, float | None]:
    """Rows of ``held`` that the model can score, its error on them, and that of each movie's mean rating."""
    means = remaining.groupBy("movie_id").agg(F.avg("rating").alias("_mean"))
    row = model.transform(held).join(means, "movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("_mean") - F.col("rating"), 2))).alias("baseline"),
    ).first()
    return row.n, row.rmse, row.baseline


def top_rated(training: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` highest-rated movies: a stand-in for model output.

    A re-rated pair takes its highest rating; ties go to the lower movie id.
    """
    best = training.groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating"))
    ranked = top_k_per_group(best, ["user_id"], [F.col("rating").desc(), F.col("movie_id").asc()], k)
    return ranked.select("user_id", "movie_id", F.col("rating").cast("float").alias("rating"))


def attach_titles(recs: DataFrame, titles: DataFrame, default: str = UNKNOWN_TITLE,
                  score: str = "rating") -> DataFrame:
    """Add ``movie_title`` per row, ``default`` when the catalogue lacks it.

    ``titles`` holds one ``(movie_id, title)`` per movie with a title.
    """
    joined = recs.join(titles, "movie_id", "left")
    return joined.select(
        "user_id",
        "movie_id",
        F.coalesce("title", F.lit(default)).alias("movie_title"),
        F.col(score).cast("float").alias("predict_rating"),
    )


def keyed_rows(recs: DataFrame) -> DataFrame:
    """Recommendations as key-value rows: key ``<user>_<movie>``, all text."""
    user = F.col("user_id").cast("string")
    movie = F.col("movie_id").cast("string")
    return recs.select(
        F.concat_ws("_", user, movie).alias("row_key"),
        user.alias("user_id"),
        movie.alias("movie_id"),
        F.col("movie_title"),
        float_text("predict_rating").alias("predict_rating"),
    )
