"""The keyed recommendation store.

Rows are keyed ``<user_id>_<movie_id>``. User ids are compared as exact
text, never by key prefix, so user 7 never sees the rows of 70 or 712.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE_COLUMNS = ["row_key", "user_id", "movie_id", "movie_title", "predict_rating"]


def lookup(store: DataFrame, user_id: int | str) -> DataFrame:
    """Every stored row of one user (an equality filter, pushed to the scan)."""
    return store.where(F.col("user_id") == F.lit(str(user_id))).select(
        "user_id", "movie_id", "movie_title", "predict_rating"
    )


def overfull_users(store: DataFrame, limit: int = 3) -> DataFrame:
    """Users holding more than ``limit`` stored rows."""
    return (
        store.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("stored_rows"))
        .where(F.col("stored_rows") > limit)
    )


def typed(store: DataFrame) -> DataFrame:
    """Stored text read back as typed values (unreadable text gives null)."""
    return store.select(
        "row_key",
        F.expr("try_cast(user_id AS INT)").alias("user_id"),
        F.expr("try_cast(movie_id AS INT)").alias("movie_id"),
        "movie_title",
        F.expr("try_cast(predict_rating AS FLOAT)").alias("predict_rating"),
    )


def upsert_by_key(stored: DataFrame, new: DataFrame, key: str = "row_key") -> DataFrame:
    """Last write wins per ``key``; stored rows with other keys survive.

    With ``key="user_id"`` a user's whole stored list is replaced.
    """
    keys = new.select(key).distinct()
    kept = stored.select(*STORE_COLUMNS).join(keys, key, "left_anti")
    return kept.unionByName(new.select(*STORE_COLUMNS))


def to_pairs(store: DataFrame) -> DataFrame:
    """Distinct stored (user, movie) pairs as integers."""
    return typed(store).select("user_id", "movie_id").where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    ).distinct()


def outdated_titles(store: DataFrame, titles: DataFrame) -> DataFrame:
    """The stored rows whose title differs from the catalogue's, with the catalogue's title.

    ``titles`` holds one ``(movie_id, title)`` per movie with a title. Rows of other
    movies keep what they have, so they are not returned.
    """
    current = titles.select(F.col("movie_id").cast("string").alias("movie_id"), "title")
    changed = store.join(current, "movie_id").where(~F.col("title").eqNullSafe(F.col("movie_title")))
    return changed.withColumn("movie_title", F.col("title")).select(*STORE_COLUMNS)
