"""Leaderboards over the stored all-time totals.

The order is total clicks descending, ties to the lower movie id, so equal
totals get distinct consecutive places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import display_label, time_text_or_dash
from reelstats.operators.ranking import global_place, top_k

def totals_order() -> list[F.Column]:
    return [F.col("total_click").desc(), F.col("movie_id").asc()]


def typed_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("movie_id").cast("int").alias("movie_id"), "total_click", "update_time"
    )


def ranked_totals(totals: DataFrame) -> DataFrame:
    """Every stored total with its place, in place order."""
    placed = global_place(typed_totals(totals), totals_order())
    return placed.select("place", "movie_id", "total_click", "update_time")


def top_movies(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movies with the most stored clicks."""
    return top_k(typed_totals(totals), totals_order(), n).select("place", "movie_id", "total_click")


def labelled(ranked: DataFrame) -> DataFrame:
    """Ranked totals with the dashboard's label and update-time text."""
    return ranked.select(
        "place",
        "movie_id",
        display_label("movie_id").alias("label"),
        "total_click",
        time_text_or_dash("update_time").alias("update_text"),
    )


def serving_totals(totals: DataFrame) -> DataFrame:
    """Totals as the leaderboard API returns them, in camel case."""
    t = typed_totals(totals)
    return t.select(
        F.col("movie_id").alias("movieId"),
        F.col("total_click").alias("totalClick"),
        F.col("update_time").alias("updateTime"),
    )


def with_titles(top: DataFrame, catalog: DataFrame, default: str = "unknown") -> DataFrame:
    """Top rows with catalogue title (``default`` when missing) and category."""
    lines = catalog.select(
        F.col("movie_id").cast("int").alias("movie_id"), "title", "category"
    ).distinct()
    joined = top.join(lines, "movie_id", "left")
    return joined.select(
        "place",
        "movie_id",
        "total_click",
        F.coalesce("title", F.lit(default)).alias("title"),
        "category",
    )


def top_clicked(increments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movies with the most clicks in a per-movie count table."""
    totals = increments.select("movie_id", F.col("increment").alias("total_click"))
    return top_k(totals, totals_order(), n).select("place", "movie_id", "total_click")
