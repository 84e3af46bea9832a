"""Click-log queries: cleaning, validation, per-movie counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.operators import catalog as cat
from reelstats.operators import clicks as ck
from reelstats.operators import heavy_hitters
from reelstats.operators import leaderboard as lb
from reelstats.plans.sql_parts import CLICKS_CTE, RECORDS_CTE
from reelstats.tables import read_table

NORMALIZE_CLICKS_SQL = f"WITH {CLICKS_CTE} SELECT seq_no, movie_id, event_time FROM clicks"

PARSE_CLICK_TIME_SQL = f"WITH {RECORDS_CTE} SELECT seq_no, click_time, event_time FROM records"

QUARANTINE_SQL = f"""WITH {RECORDS_CTE}
SELECT seq_no, movie_id_text AS movie_id, click_time,
       movie_id IS NULL AS bad_movie_id, event_time IS NULL AS bad_click_time
FROM records WHERE movie_id IS NULL OR event_time IS NULL"""

CLICK_INCREMENTS_SQL = f"""WITH {CLICKS_CTE}
SELECT movie_id, count(*) AS increment FROM clicks GROUP BY movie_id"""

BUCKETS_SQL = """
SELECT seq_no, CAST(CASE WHEN seq_no % 8 BETWEEN 0 AND 3 THEN 101
                         WHEN seq_no % 8 BETWEEN 4 AND 5 THEN 102
                         WHEN seq_no % 8 BETWEEN 6 AND 7 THEN 105 END AS INTEGER) AS bucket
FROM (SELECT DISTINCT seq_no FROM click_log)"""

UNKNOWN_CLICKED_SQL = f"""WITH {CLICKS_CTE}
SELECT movie_id, count(*) AS clicks FROM clicks
WHERE movie_id NOT IN (SELECT CAST(movie_id AS INTEGER) FROM movie_catalog)
GROUP BY movie_id"""

CATEGORY_CLICKS_SQL = f"""WITH {CLICKS_CTE},
movies AS (SELECT DISTINCT CAST(movie_id AS INTEGER) AS movie_id, category FROM movie_catalog)
SELECT category, count(*) AS clicks FROM clicks JOIN movies USING (movie_id) GROUP BY category"""

INGEST_SUMMARY_SQL = f"""WITH {RECORDS_CTE}
SELECT (SELECT count(*) FROM click_log) AS records,
       count(*) AS clicks_distinct,
       (SELECT count(*) FROM click_log) - count(*) AS redelivered,
       count(*) FILTER (WHERE movie_id IS NULL) AS bad_id,
       count(*) FILTER (WHERE movie_id IS NOT NULL AND event_time IS NULL) AS no_time,
       count(*) FILTER (WHERE movie_id IS NOT NULL) AS counted
FROM records"""

# The exact columns of the lateness report (quantiles are approximate and left out).
LATENESS_COUNTS_SQL = f"""WITH {RECORDS_CTE},
timed AS (SELECT DISTINCT r.seq_no, c.ingest_time, r.event_time FROM records r
          JOIN (SELECT DISTINCT seq_no, ingest_time FROM click_log) c USING (seq_no)
          WHERE r.movie_id IS NOT NULL AND r.event_time IS NOT NULL),
lags AS (SELECT strftime(ingest_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS ingest_day,
                (epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0 AS lag FROM timed)
SELECT ingest_day, count(*) AS clicks, count(*) FILTER (WHERE lag > 10) AS late_10s,
       count(*) FILTER (WHERE lag > 60) AS late_1m, count(*) FILTER (WHERE lag > 3600) AS late_1h,
       max(lag) AS max_s
FROM lags GROUP BY ingest_day"""

TOP_CLICKED_SQL = f"""WITH {CLICKS_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_click DESC, movie_id) AS INTEGER) AS place, movie_id, total_click
FROM (SELECT movie_id, count(*) AS total_click FROM clicks GROUP BY movie_id)
ORDER BY place LIMIT 10"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "click_log")


def clicks_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.normalize_clicks(_log(spark, data_dir))


def normalize_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks, one per distinct sequence number, invalid ids dropped."""
    return clicks_of(spark, data_dir)


def parse_click_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record's click-time text with its parsed time."""
    return ck.click_times(_log(spark, data_dir))


def split_records(spark: SparkSession, log_path_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write unreadable records to a quarantine table and the rest as clicks.

    The validated records are written once, partitioned by outcome, so the
    log is de-duplicated and parsed a single time; the two tables are the two
    partitions. Returns (quarantine, clicks) read back.
    """
    flagged = ck.flag_records(_log(spark, log_path_dir))
    outcome = F.when(F.col("bad_movie_id") | F.col("bad_click_time"), F.lit("quarantine")).otherwise(
        F.lit("clicks")
    )
    path = f"{out_dir}/validated"
    flagged = flagged.withColumn("outcome", outcome)
    flagged.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    stored = spark.read.schema(flagged.schema).parquet(path)
    quarantine = ck.quarantined(stored.where(F.col("outcome") == "quarantine"))
    clicks = ck.accepted(stored.where(F.col("outcome") == "clicks"))
    return quarantine, clicks


def quarantine_bad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose id or time cannot be read, with the reasons."""
    quarantine, _ = split_records(spark, data_dir, session.work_dir(spark, "quarantine"))
    return quarantine


def click_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per movie over the whole log, whatever their time."""
    return ck.click_increments(clicks_of(spark, data_dir))


def bucket_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record labelled by its sequence number modulo 8."""
    records = _log(spark, data_dir).select("seq_no").distinct()
    return ck.assign_buckets(records)


def unknown_clicked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked movie ids missing from the catalogue, with their clicks."""
    increments = ck.click_increments(clicks_of(spark, data_dir))
    return cat.unknown_clicked(increments, read_table(spark, data_dir, "movie_catalog"))


def category_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time clicks per catalogue category."""
    increments = ck.click_increments(clicks_of(spark, data_dir))
    return cat.category_click_totals(increments, read_table(spark, data_dir, "movie_catalog"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row counting records, copies, bad ids, missing times and clicks."""
    return ck.ingest_summary(_log(spark, data_dir))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten most clicked movies in bounded memory."""
    return heavy_hitters.approx_top_movies(clicks_of(spark, data_dir))


def top_clicked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked movies of the log, with their places."""
    return lb.top_clicked(ck.click_increments(clicks_of(spark, data_dir)))


def click_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest day, how late click times arrive (to size watermark delays)."""
    return ck.lateness_by_day(_log(spark, data_dir))
