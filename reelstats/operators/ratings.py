"""Rating cleaning and the rating matrix.

Training rows are rating lines with user and movie ids in 1..2147483647
(ALS needs 32-bit ids) and a rating that is neither null nor NaN. Repeated
lines and re-rated pairs are all kept: each line is one observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import valid_id
from reelstats.operators.ranking import global_place, top_k

RATING_COLUMNS = ["user_id", "movie_id", "rating"]


def drop_incomplete(ratings: DataFrame, cols: list[str] = RATING_COLUMNS) -> DataFrame:
    """Project to ``cols``, then drop rows with a null or NaN among them."""
    return ratings.select(*cols).na.drop(how="any")


def usable_rating() -> F.Column:
    return F.col("rating").isNotNull() & ~F.isnan("rating")


def rejection_reason() -> F.Column:
    """The first failed check of a rating line, or null when it passes."""
    return (
        F.when(~valid_id("user_id"), F.lit("user_id"))
        .when(~valid_id("movie_id"), F.lit("movie_id"))
        .when(~usable_rating(), F.lit("rating"))
    )


def with_reason(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id", "movie_id", "rating", "rated_at", rejection_reason().alias("reason"))


def rejected(ratings: DataFrame) -> DataFrame:
    """Lines that cannot be trained on, each with its first failed check."""
    return with_reason(ratings).where(F.col("reason").isNotNull())


def training_rows(ratings: DataFrame, *more: str) -> DataFrame:
    """Typed training rows ``(user_id int, movie_id int, rating double)``, with ``more`` columns as they are."""
    return ratings.where(valid_id("user_id") & valid_id("movie_id") & usable_rating()).select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("movie_id").cast("int").alias("movie_id"),
        "rating",
        *more,
    )


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Users with at least one complete rating (no id range check)."""
    return drop_incomplete(ratings).select("user_id").distinct()


def target_users(training: DataFrame, n: int | None = 5) -> DataFrame:
    """The ``n`` lowest training user ids with their place (all when ``n`` is None)."""
    users = training.select("user_id").distinct()
    if n is None:
        return global_place(users, ["user_id"]).select("place", "user_id")
    return top_k(users, [F.col("user_id").asc()], n).select("place", "user_id")


def matrix_summary(training: DataFrame) -> DataFrame:
    """Rows, distinct users, movies and (user, movie) pairs of the training set."""
    return training.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("movie_id").alias("movies"),
        F.countDistinct("user_id", "movie_id").alias("pairs"),
    )


def category_ratings(training: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings per catalogue category: lines, distinct raters and mean rating.

    Ratings are first summed per movie (one row per movie), so the join with
    the catalogue moves one row per movie however skewed the ratings are;
    raters are counted from distinct (category, user) pairs.
    """
    movies = catalog.select(F.col("movie_id").cast("int").alias("movie_id"), "category").distinct()
    per_movie = training.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    sums = per_movie.join(movies, "movie_id").groupBy("category").agg(
        F.sum("n").alias("ratings"), F.sum("total").alias("total")
    )
    raters = (
        training.select("movie_id", "user_id").distinct()
        .join(movies, "movie_id")
        .select("category", "user_id").distinct()
        .groupBy("category").agg(F.count(F.lit(1)).alias("raters"))
    )
    # Null is a category of its own, so the two halves join null-safely.
    joined = sums.join(raters.withColumnRenamed("category", "_c"), F.col("category").eqNullSafe(F.col("_c")))
    return joined.select(
        "category", "ratings", "raters", (F.col("total") / F.col("ratings")).alias("mean_rating")
    )


def best_rated(ratings: DataFrame, k: int = 10, prior_votes: int = 10) -> DataFrame:
    """The ``k`` movies with the highest weighted mean rating.

    A user's latest rating of a movie is their vote (without a time: the
    earliest; of equal times, the highest rating). Every movie gets
    ``prior_votes`` more votes at the mean of all votes, so a few high ratings
    do not beat many good ones.
    """
    latest = F.max(F.struct(F.coalesce("rated_at", F.lit(-(2**63))).alias("at"), "rating"))
    complete = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & usable_rating())
    votes = complete.groupBy("user_id", "movie_id").agg(latest.alias("last"))
    movies = votes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("votes"), F.sum("last.rating").alias("total"))
    usual = movies.select(F.sum("total") / F.sum("votes")).scalar()
    weighted = (F.col("total") + prior_votes * usual) / (F.col("votes") + prior_votes)
    rated = movies.select(
        "movie_id", "votes", (F.col("total") / F.col("votes")).alias("mean_rating"), weighted.alias("weighted_rating")
    )
    return top_k(rated, [F.col("weighted_rating").desc(), "movie_id"], k)
