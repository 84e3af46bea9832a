"""Click-log cleaning: redelivered copies, id and time validation, counts.

A click is one distinct ``seq_no`` of the log: the log redelivers some
records, and a copy is identical to the original. Ids and times are parsed
before the de-duplicating shuffle so that only typed, valid columns cross
the network; because copies are identical, filtering before or after the
de-duplication gives the same clicks, and de-duplicating whole rows
(``distinct``) equals keeping one row per ``seq_no``. ``distinct`` over
fixed-width columns runs as a hash aggregate with a map-side partial step,
where keeping the first value of text columns per key would fall back to a
sort-based aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import parse_click_time, parse_movie_id


def typed_records(raw: DataFrame) -> DataFrame:
    """Raw records with the parsed id and time beside the raw text."""
    return raw.select(
        "seq_no",
        F.col("movie_id").alias("movie_id_text"),
        F.col("click_time"),
        parse_movie_id("movie_id").alias("movie_id"),
        parse_click_time("click_time").alias("event_time"),
    )


def normalize_clicks(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed clicks ``(seq_no, movie_id, event_time)``; invalid ids dropped.

    Rows with an unreadable time are kept with a null ``event_time``: they
    still count in the all-time totals, though in no time window.
    """
    clicks = (
        raw.select(
            "seq_no",
            parse_movie_id("movie_id").alias("movie_id"),
            parse_click_time("click_time").alias("event_time"),
        )
        .where(F.col("movie_id").isNotNull())
    )
    return clicks.distinct() if dedupe else clicks


def click_times(raw: DataFrame) -> DataFrame:
    """Every distinct record with its click-time text and parsed time."""
    return (
        raw.select("seq_no", "click_time").distinct()
        .withColumn("event_time", parse_click_time("click_time"))
    )


def flag_records(raw: DataFrame) -> DataFrame:
    """Distinct records with ``bad_movie_id`` / ``bad_click_time`` flags."""
    typed = typed_records(raw).distinct()
    return typed.select(
        "seq_no",
        "movie_id_text",
        "click_time",
        "movie_id",
        "event_time",
        F.col("movie_id").isNull().alias("bad_movie_id"),
        F.col("event_time").isNull().alias("bad_click_time"),
    )


def quarantined(flagged: DataFrame) -> DataFrame:
    """Records whose id or time cannot be read, raw text unchanged."""
    return flagged.where(F.col("bad_movie_id") | F.col("bad_click_time")).select(
        "seq_no",
        F.col("movie_id_text").alias("movie_id"),
        "click_time",
        "bad_movie_id",
        "bad_click_time",
    )


def accepted(flagged: DataFrame) -> DataFrame:
    """Clicks with a valid id and a valid time."""
    return flagged.where(~F.col("bad_movie_id") & ~F.col("bad_click_time")).select(
        "seq_no", "movie_id", "event_time"
    )


def click_increments(clicks: DataFrame, name: str = "increment") -> DataFrame:
    """Clicks per movie, ignoring time (partial counts are combined map-side)."""
    return clicks.groupBy("movie_id").agg(F.count(F.lit(1)).alias(name))


def assign_buckets(
    df: DataFrame,
    key: str = "seq_no",
    modulus: int = 8,
    ranges: Sequence[tuple[int, int, int]] = ((0, 3, 101), (4, 5, 102), (6, 7, 105)),
    name: str = "bucket",
) -> DataFrame:
    """Label rows by inclusive ranges of ``key mod modulus``; no match is null.

    The default is the synthetic click rule: remainders 0-3 are movie 101,
    4-5 movie 102 and 6-7 movie 105.
    """
    r = F.pmod(F.col(key), F.lit(modulus))
    label = None
    for low, high, value in ranges:
        cond = r.between(low, high)
        label = F.when(cond, F.lit(value)) if label is None else label.when(cond, F.lit(value))
    return df.withColumn(name, label.cast("int"))


def ingest_summary(raw: DataFrame) -> DataFrame:
    """One row counting what the log held and what validation did with it."""
    per_record = (
        typed_records(raw)
        .groupBy("seq_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("movie_id").alias("movie_id"),
            F.first("event_time").alias("event_time"),
        )
    )
    counts = per_record.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("records"),
        F.count(F.lit(1)).alias("clicks_distinct"),
        F.count(F.when(F.col("movie_id").isNull(), 1)).alias("bad_id"),
        F.count(F.when(F.col("movie_id").isNotNull() & F.col("event_time").isNull(), 1)).alias("no_time"),
    )
    return counts.select(
        "records",
        "clicks_distinct",
        (F.col("records") - F.col("clicks_distinct")).alias("redelivered"),
        "bad_id",
        "no_time",
        (F.col("clicks_distinct") - F.col("bad_id")).alias("counted"),
    )


def lateness_by_day(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC ingest day, how far click times trail ingest times.

    ``late_*`` count clicks whose time is more than 10 seconds, 1 minute or
    1 hour behind their ingest time (the watermark and de-duplication delays
    to choose between); ``p50_s`` / ``p99_s`` are approximate quantiles of the
    lateness in seconds (mergeable sketches, bounded memory per group) and
    ``max_s`` the exact largest lateness. Clicks are distinct valid records
    with a readable time.
    """
    typed = (
        raw.select(
            "seq_no",
            "ingest_time",
            parse_movie_id("movie_id").alias("movie_id"),
            parse_click_time("click_time").alias("event_time"),
        )
        .where(F.col("movie_id").isNotNull() & F.col("event_time").isNotNull())
        .distinct()
    )
    lag = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1_000_000)
    return (
        typed.select(F.date_format("ingest_time", "yyyy-MM-dd").alias("ingest_day"), lag.alias("lag"))
        .groupBy("ingest_day")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count(F.when(F.col("lag") > 10, 1)).alias("late_10s"),
            F.count(F.when(F.col("lag") > 60, 1)).alias("late_1m"),
            F.count(F.when(F.col("lag") > 3600, 1)).alias("late_1h"),
            F.percentile_approx("lag", 0.5, accuracy).alias("p50_s"),
            F.percentile_approx("lag", 0.99, accuracy).alias("p99_s"),
            F.max("lag").alias("max_s"),
        )
    )
