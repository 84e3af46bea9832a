"""Time-window click counts.

Windows are ``[start, end)`` and start at every multiple of the slide from
the epoch, so with a 10 s size and a 5 s slide each click falls in exactly
two windows. Spark expands each click into its windows and counts them
with a partial (map-side) aggregation before the shuffle, so a movie with a
large share of the clicks ships one partial count per task and window. Tasks hold
a row per movie and window in memory, so only the start of a window is a key.
Clicks without a time are in no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import window_text
from reelstats.operators.ranking import global_place, top_k, top_k_per_group

SLIDING_SIZE = "10 seconds"
SLIDING_SLIDE = "5 seconds"


def window_order() -> list[F.Column]:
    return [F.col("click_count").desc(), F.col("movie_id").asc(), F.col("window_start").asc()]


def windowed_click_counts(
    clicks: DataFrame,
    size: str = SLIDING_SIZE,
    slide: str | None = SLIDING_SLIDE,
    time_col: str = "event_time",
) -> DataFrame:
    """``(movie_id, click_count, window_start, window_end)`` per window with clicks."""
    slide = slide or size
    counted = (
        clicks.where(F.col(time_col).isNotNull())
        .select("movie_id", F.window(time_col, size, slide).alias("w"))
        .select("movie_id", "w.start")
        .groupBy("movie_id", "start")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    return counted.select(
        "movie_id",
        "click_count",
        window_text("start").alias("window_start"),
        window_text(F.col("start") + F.lit(size).cast("interval")).alias("window_end"),
    )


def order_window_counts(counts: DataFrame) -> DataFrame:
    """All window counts with their place in leaderboard order."""
    placed = global_place(counts, window_order())
    return placed.select("place", "movie_id", "click_count", "window_start", "window_end")


def top_window_counts(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest (movie, window) counts across all windows."""
    return top_k(counts, window_order(), n).select(
        "place", "movie_id", "click_count", "window_start", "window_end"
    )


def top_movies_per_window(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most clicked movies of every window."""
    ranked = top_k_per_group(
        counts, ["window_start"], [F.col("click_count").desc(), F.col("movie_id").asc()], n
    )
    return ranked.select("window_start", "place", "movie_id", "click_count", "window_end")


def daily_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC calendar day and movie; clicks without a time left out."""
    return (
        clicks.where(F.col("event_time").isNotNull())
        .groupBy(F.date_format("event_time", "yyyy-MM-dd").alias("click_day"), "movie_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def top_movies_per_day(clicks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most clicked movies of each UTC day."""
    ranked = top_k_per_group(
        daily_click_counts(clicks), ["click_day"], [F.col("clicks").desc(), F.col("movie_id").asc()], n
    )
    return ranked.select("click_day", "place", "movie_id", "clicks")


def rising_movies(clicks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movies of each UTC day whose clicks rose most over the day before.

    Movies without a rise are left out. The comparison runs on one row per movie
    and day, so a movie with many clicks makes no large group.
    """
    day = F.to_date("click_day")
    earlier = Window.partitionBy("movie_id").orderBy("click_day")
    follows = F.lag(day).over(earlier) == F.date_sub(day, 1)
    daily = daily_click_counts(clicks).withColumn(
        "previous_clicks", F.when(follows, F.lag("clicks").over(earlier)).otherwise(F.lit(0).cast("long"))
    )
    risen = daily.withColumn("rise", F.col("clicks") - F.col("previous_clicks")).where("rise > 0")
    ranked = top_k_per_group(risen, ["click_day"], [F.col("rise").desc(), F.col("movie_id").asc()], n)
    return ranked.select("click_day", "place", "movie_id", "clicks", "previous_clicks", "rise")


def serving_windows(snapshot: DataFrame) -> DataFrame:
    """Window rows as the rank API serves them: camel case, timestamp bounds."""
    return snapshot.select(
        F.col("movie_id").alias("movieId"),
        F.col("click_count").alias("clickCount"),
        F.to_timestamp("window_start").alias("windowStart"),
        F.to_timestamp("window_end").alias("windowEnd"),
        F.col("create_time").alias("createTime"),
    )
