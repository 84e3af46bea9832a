"""Distinct raters from summaries that merge.

A day's raters of a category are kept as a sketch of a few kilobytes. Sketches of
several days, categories or loads merge into that of their union, so months and
late ratings need no second look at old ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.ratings import RATING_COLUMNS, drop_incomplete

SUMMARY = "day string, category string, raters binary"
LOG_SIZE = 14  # sketches of 2**14 registers: a standard error of about 0.8%


def daily_raters(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """The raters per UTC day and category; ratings without a time are left out.

    Movies that the catalogue lacks count under a null category.
    """
    timed = drop_incomplete(ratings, [*RATING_COLUMNS, "rated_at"])
    day = F.date_format(F.timestamp_seconds("rated_at"), "yyyy-MM-dd")
    categories = catalog.select("movie_id", "category").distinct()
    rated = timed.select("user_id", "movie_id", day.alias("day")).join(categories, "movie_id", "left")
    return rated.groupBy("day", "category").agg(F.hll_sketch_agg("user_id", LOG_SIZE).alias("raters"))


def merge_raters(summaries: DataFrame) -> DataFrame:
    """One summary per day and category."""
    return summaries.groupBy("day", "category").agg(F.hll_union_agg("raters").alias("raters"))


def rater_counts(summaries: DataFrame) -> DataFrame:
    """About how many users rated per day, per month and per category."""
    group = lambda name, value: F.struct(F.lit(name).alias("grouping"), value.alias("group_value"))
    groups = F.array(
        group("day", F.col("day")), group("month", F.substring("day", 1, 7)), group("category", F.col("category"))
    )
    rows = summaries.select(F.explode(groups).alias("group"), "raters").select("group.*", "raters")
    return rows.groupBy("grouping", "group_value").agg(F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("raters"))
