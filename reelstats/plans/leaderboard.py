"""Leaderboard queries over the stored all-time totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats import session
from reelstats.operators import leaderboard as lb
from reelstats.tables import read_table

RANKED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_click DESC, movie_id) AS INTEGER) AS place,
       CAST(movie_id AS INTEGER) AS movie_id, total_click
FROM click_totals"""

TOTALS_LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_click DESC, movie_id) AS INTEGER) AS place,
       CAST(movie_id AS INTEGER) AS movie_id, total_click, update_time
FROM click_totals ORDER BY place"""

TOP_MOVIES_SQL = f"{RANKED_SQL} ORDER BY place LIMIT 10"

LABELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_click DESC, movie_id) AS INTEGER) AS place,
       CAST(movie_id AS INTEGER) AS movie_id, '电影' || movie_id AS label, total_click,
       coalesce(strftime(update_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '--') AS update_text
FROM click_totals"""

SERVING_SQL = """
SELECT CAST(movie_id AS INTEGER) AS movieId, total_click AS totalClick, update_time AS updateTime
FROM click_totals"""

TOP_WITH_TITLES_SQL = f"""
WITH top AS ({TOP_MOVIES_SQL}),
lines AS (SELECT DISTINCT CAST(movie_id AS INTEGER) AS movie_id, title, category FROM movie_catalog)
SELECT place, movie_id, total_click, coalesce(title, 'unknown') AS title, category
FROM top LEFT JOIN lines USING (movie_id)"""


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "click_totals")


def totals_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored total, most clicked first, with its place."""
    return lb.ranked_totals(_totals(spark, data_dir))


def ranked_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored total's leaderboard place."""
    return lb.ranked_totals(_totals(spark, data_dir)).select("place", "movie_id", "total_click")


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies with the most stored clicks."""
    return lb.top_movies(_totals(spark, data_dir))


def leaderboard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked totals with the dashboard's labels."""
    return lb.labelled(lb.ranked_totals(_totals(spark, data_dir)))


def totals_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals with the API's camel-case names."""
    return lb.serving_totals(_totals(spark, data_dir))


def top_movies_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked stored movies with catalogue title and category."""
    top = lb.top_movies(_totals(spark, data_dir))
    return lb.with_titles(top, read_table(spark, data_dir, "movie_catalog"))
