"""Shared pieces of the SQL (DuckDB dialect) that states what queries return; the tests run it."""

# A click id: ASCII digits (leading zeros and surrounding spaces allowed) up to 2^31-1.
MOVIE_ID_SQL = """CASE WHEN length(regexp_extract({col}, '^\\s*0*([0-9]+)\\s*$', 1)) BETWEEN 1 AND 10
      AND CAST(regexp_extract({col}, '^\\s*0*([0-9]+)\\s*$', 1) AS BIGINT) <= 2147483647
     THEN CAST(regexp_extract({col}, '^\\s*0*([0-9]+)\\s*$', 1) AS INTEGER) END"""

# A click time: year/month/day hour:minute, UTC, real dates only.
EVENT_TIME_SQL = """CASE WHEN regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{2}}')
     THEN try_strptime({col}, '%Y/%m/%d %H:%M') END"""

# Distinct records with parsed id and time.
RECORDS_CTE = f"""records AS (
  SELECT seq_no, movie_id AS movie_id_text, click_time,
         {MOVIE_ID_SQL.format(col='movie_id')} AS movie_id,
         {EVENT_TIME_SQL.format(col='click_time')} AS event_time
  FROM (SELECT DISTINCT seq_no, movie_id, click_time FROM click_log)
)"""

CLICKS_CTE = f"""{RECORDS_CTE},
clicks AS (SELECT seq_no, movie_id, event_time FROM records WHERE movie_id IS NOT NULL)"""

TRAINING_CTE = """training AS (
  SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, rating
  FROM movie_ratings
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND rating IS NOT NULL AND NOT isnan(rating)
)"""


def windows_sql(size_s: int, slide_s: int) -> str:
    """Per (movie, window) click counts for a sliding window, as DuckDB SQL."""
    n = size_s // slide_s
    return f"""WITH {CLICKS_CTE},
expanded AS (
  SELECT movie_id, (epoch(event_time)::BIGINT // {slide_s} - i) * {slide_s} AS ws
  FROM clicks, range({n}) r(i) WHERE event_time IS NOT NULL
)
SELECT movie_id, count(*) AS click_count,
       strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((ws + {size_s}) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end
FROM expanded GROUP BY movie_id, ws"""
