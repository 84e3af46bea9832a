"""Approximate most-clicked movies in bounded memory.

Spark's frequent-items sketch keeps at most ``tracked`` movies per task and
merges the sketches, so memory does not grow with the number of movies. With
10,000 tracked movies, a count is off by less than a thousandth of all clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_top_movies(clicks: DataFrame, n: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``n`` movies with the largest estimated counts; without clicks, none."""
    top = clicks.agg(F.expr(f"approx_top_k(movie_id, {int(n)}, {int(tracked)})").alias("top"))
    return top.selectExpr("inline(top)").toDF("movie_id", "approx_clicks")
