"""Summaries of clicks over time that merge: bursts of viewing and fading scores.

Both start from the clicks per movie and distinct time, which a partial count
makes before the shuffle, so a very popular movie is one row per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BURSTS = "movie_id int, burst_start timestamp, burst_end timestamp, clicks bigint"
SCORES = "movie_id int, last_click timestamp, score double, scored_at timestamp"
BURST_GAP = "30 minutes"
HALF_LIFE_DAYS = 1.0
FORGET_DAYS = 7
_MICROS_PER_DAY = 86_400_000_000


def clicks_at_times(clicks: DataFrame) -> DataFrame:
    """``(movie_id, event_time, clicks)`` of all clicks with a time."""
    timed = clicks.where(F.col("event_time").isNotNull())
    return timed.groupBy("movie_id", "event_time").agg(F.count(F.lit(1)).alias("clicks"))


def single_bursts(clicks: DataFrame) -> DataFrame:
    """Each distinct click time of a movie as a burst of its own, ready to merge."""
    at = clicks_at_times(clicks)
    return at.select("movie_id", F.col("event_time").alias("burst_start"), F.col("event_time").alias("burst_end"), "clicks")


def merge_bursts(bursts: DataFrame, gap: str = BURST_GAP) -> DataFrame:
    """Join bursts of a movie that come less than ``gap`` after one another."""
    in_order = Window.partitionBy("movie_id").orderBy("burst_start", "burst_end")
    earlier_end = F.max("burst_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("burst_start") >= earlier_end + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = bursts.withColumn("opens", opens.cast("int")).withColumn(
        "burst", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    joined = numbered.groupBy("movie_id", "burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("clicks").alias("clicks")
    )
    return joined.drop("burst")


def _faded(earlier: str, later: F.Column) -> F.Column:
    """The weight at ``later`` of what weighed 1 at ``earlier``."""
    age = (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_DAY * HALF_LIFE_DAYS)
    return F.pow(F.lit(0.5), age)


def single_scores(clicks: DataFrame) -> DataFrame:
    """Each distinct click time of a movie as a score at that time, ready to merge."""
    at = clicks_at_times(clicks)
    time = F.col("event_time")
    return at.select("movie_id", time.alias("last_click"), F.col("clicks").cast("double").alias("score"), time.alias("scored_at"))


def merge_scores(scores: DataFrame, forget_days: int = FORGET_DAYS) -> DataFrame:
    """One score per movie at the time of the latest click of all.

    Movies without a click in the ``forget_days`` before it are dropped.
    """
    latest = F.lit(scores.agg(F.max("scored_at").alias("at")).first().at).cast("timestamp")
    merged = scores.groupBy("movie_id").agg(
        F.max("last_click").alias("last_click"), F.sum(F.col("score") * _faded("scored_at", latest)).alias("score")
    )
    recent = F.col("last_click") >= latest - F.expr(f"INTERVAL {forget_days} DAYS")
    return merged.where(recent).withColumn("scored_at", latest)
