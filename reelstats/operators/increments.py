"""The micro-batch increment log and the all-time totals it feeds.

A batch is one ``(run_id, batch_id)``. A replayed batch repeats its lines;
each (run, batch, movie) line counts once. The totals store keeps a ledger
of the batches already applied, so applying a log twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_KEYS = ["run_id", "batch_id"]
LINE_KEYS = ["run_id", "batch_id", "movie_id"]


def distinct_lines(log: DataFrame) -> DataFrame:
    """One line per (run, batch, movie): replayed copies removed."""
    return log.select(
        "run_id", "batch_id", F.col("movie_id").cast("int").alias("movie_id"), "increment"
    ).dropDuplicates(LINE_KEYS)


def batches_of(lines: DataFrame) -> DataFrame:
    return lines.select(*BATCH_KEYS).distinct()


def unapplied(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines of batches the ledger does not hold yet."""
    return lines.join(ledger.select(*BATCH_KEYS), BATCH_KEYS, "left_anti")


def per_movie(lines: DataFrame) -> DataFrame:
    return lines.groupBy("movie_id").agg(F.sum("increment").cast("long").alias("increment"))


def merge_totals(stored: DataFrame, increments: DataFrame, at: F.Column | None = None) -> DataFrame:
    """Stored totals plus per-movie increments; untouched rows keep their time."""
    at = F.current_timestamp() if at is None else at
    s = stored.select(
        F.col("movie_id").cast("int").alias("movie_id"),
        F.col("total_click").alias("_stored"),
        F.col("update_time").alias("_time"),
    )
    merged = s.join(increments.select("movie_id", F.col("increment").alias("_inc")), "movie_id", "full_outer")
    changed = F.col("_inc").isNotNull()
    return merged.select(
        "movie_id",
        (F.coalesce("_stored", F.lit(0)) + F.coalesce("_inc", F.lit(0))).cast("long").alias("total_click"),
        F.when(changed, at).otherwise(F.col("_time")).alias("update_time"),
    )


def compact(lines: DataFrame) -> DataFrame:
    """One row per (run, movie): summed increments, batches, last batch."""
    return lines.groupBy("run_id", "movie_id").agg(
        F.sum("increment").cast("long").alias("increment"),
        F.count(F.lit(1)).alias("batches"),
        F.max("batch_id").alias("last_batch"),
    )


def replayed_batches(log: DataFrame) -> DataFrame:
    """Batches with some line written more than once."""
    per_line = log.groupBy(*LINE_KEYS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_line.groupBy(*BATCH_KEYS)
        .agg(F.max("_copies").alias("copies"), F.count(F.lit(1)).alias("movies"))
        .where(F.col("copies") > 1)
    )


def audit_totals(clicked: DataFrame, log: DataFrame, stored: DataFrame) -> DataFrame:
    """Movies whose stored total disagrees with their clicks or with the increment log.

    ``clicked`` holds ``(movie_id, increment)`` counted from the clicks, ``log`` the
    lines ``(batch_id, movie_id, increment)`` of an ingest job, where a line that a
    replay repeated counts once, and ``stored`` entries ``(movie_id, total_click)``
    that add up to a movie's total. A movie absent from one of them has 0 there.
    """
    movie, none = F.col("movie_id").cast("int").alias("movie_id"), F.lit(0).cast("long")
    lines = log.dropDuplicates(["batch_id", "movie_id"])
    numbers = (
        stored.select(movie, F.col("total_click").alias("stored_total"), none.alias("log_clicks"), none.alias("logged_increments"))
        .unionByName(clicked.select(movie, none.alias("stored_total"), F.col("increment").alias("log_clicks"), none.alias("logged_increments")))
        .unionByName(lines.select(movie, none.alias("stored_total"), none.alias("log_clicks"), F.col("increment").alias("logged_increments")))
    )
    sums = numbers.groupBy("movie_id").agg(*(F.sum(c).alias(c) for c in numbers.columns[1:]))
    wrong = (F.col("stored_total") != F.col("log_clicks")) | (F.col("stored_total") != F.col("logged_increments"))
    return sums.where(wrong).withColumn("drift", F.col("stored_total") - F.col("log_clicks"))
