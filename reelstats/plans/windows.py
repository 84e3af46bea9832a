"""Time-window queries over the click log and the window snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats import session
from reelstats.operators import windows as win
from reelstats.plans.clicks import clicks_of
from reelstats.plans.sql_parts import CLICKS_CTE, windows_sql
from reelstats.sinks.stores import SnapshotTable, stamp_rows

SLIDING_COUNTS_SQL = windows_sql(10, 5)
DAILY_SLIDING_COUNTS_SQL = windows_sql(2 * 86400, 86400)
HOURLY_COUNTS_SQL = windows_sql(3600, 3600)

RISING_SQL = f"""WITH {CLICKS_CTE},
daily AS (SELECT CAST(event_time AS DATE) AS d, movie_id, count(*) AS clicks
          FROM clicks WHERE event_time IS NOT NULL GROUP BY ALL),
risen AS (SELECT t.d, t.movie_id, t.clicks, coalesce(y.clicks, 0) AS previous_clicks,
                 t.clicks - coalesce(y.clicks, 0) AS rise
          FROM daily t LEFT JOIN daily y ON y.movie_id = t.movie_id AND y.d = t.d - 1)
SELECT strftime(d, '%Y-%m-%d') AS click_day,
       CAST(row_number() OVER (PARTITION BY d ORDER BY rise DESC, movie_id) AS INTEGER) AS place,
       movie_id, clicks, previous_clicks, rise
FROM risen WHERE rise > 0 QUALIFY place <= 10"""

ORDERED_WINDOWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY click_count DESC, movie_id, window_start) AS INTEGER) AS place,
       movie_id, click_count, window_start, window_end
FROM ({SLIDING_COUNTS_SQL})"""

TOP_WINDOWS_SQL = f"{ORDERED_WINDOWS_SQL} ORDER BY place LIMIT 10"

TOP_PER_WINDOW_SQL = f"""
SELECT window_start, place, movie_id, click_count, window_end FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY click_count DESC, movie_id) AS INTEGER) AS place
  FROM ({SLIDING_COUNTS_SQL})) WHERE place <= 10"""

TOP_PER_DAY_SQL = f"""WITH {CLICKS_CTE},
daily AS (SELECT strftime(event_time, '%Y-%m-%d') AS click_day, movie_id, count(*) AS clicks
          FROM clicks WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT click_day, place, movie_id, clicks FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY click_day ORDER BY clicks DESC, movie_id) AS INTEGER) AS place
  FROM daily) WHERE place <= 10"""


def sliding_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per movie in 10-second windows sliding by 5 seconds."""
    return win.windowed_click_counts(clicks_of(spark, data_dir))


def daily_sliding_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per movie in 2-day windows sliding by 1 day."""
    return win.windowed_click_counts(clicks_of(spark, data_dir), "2 days", "1 day")


def hourly_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per movie in tumbling one-hour windows."""
    return win.windowed_click_counts(clicks_of(spark, data_dir), "1 hour", None)


def order_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sliding window counts with their leaderboard place."""
    return win.order_window_counts(sliding_click_counts(spark, data_dir))


def top_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest (movie, window) counts across all windows."""
    return win.top_window_counts(sliding_click_counts(spark, data_dir))


def top_movies_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked movies of every sliding window."""
    return win.top_movies_per_window(sliding_click_counts(spark, data_dir))


def top_movies_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked movies of each UTC day."""
    return win.top_movies_per_day(clicks_of(spark, data_dir))


def rising_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies of each UTC day whose clicks rose most over the day before."""
    return win.rising_movies(clicks_of(spark, data_dir))


def write_window_snapshot(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Replace the snapshot table at ``root`` with the sliding counts of the log."""
    counts = sliding_click_counts(spark, data_dir)
    table = SnapshotTable(spark, root)
    table.replace(stamp_rows(counts, "create_time"))
    return table.read()


def replace_window_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window snapshot table after replacing it with the log's counts."""
    return write_window_snapshot(spark, data_dir, session.work_dir(spark, "window-snapshot"))


def window_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored window counts as the rank API serves them."""
    return win.serving_windows(replace_window_snapshot(spark, data_dir))
