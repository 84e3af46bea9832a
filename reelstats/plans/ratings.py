"""Rating queries: cleaning, validation and the shape of the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.operators import audience
from reelstats.operators import ratings as rt
from reelstats.operators.catalog import with_title
from reelstats.plans.sql_parts import TRAINING_CTE
from reelstats.sinks.merged import MergedTable
from reelstats.tables import read_table

DROP_INCOMPLETE_SQL = """
SELECT user_id, movie_id, rating FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"""

VALIDATE_SQL = """
SELECT * FROM (
  SELECT user_id, movie_id, rating, rated_at,
         CASE WHEN user_id IS NULL OR user_id NOT BETWEEN 1 AND 2147483647 THEN 'user_id'
              WHEN movie_id IS NULL OR movie_id NOT BETWEEN 1 AND 2147483647 THEN 'movie_id'
              WHEN rating IS NULL OR isnan(rating) THEN 'rating' END AS reason
  FROM movie_ratings) WHERE reason IS NOT NULL"""

DISTINCT_USERS_SQL = f"SELECT DISTINCT user_id FROM ({DROP_INCOMPLETE_SQL})"

TARGET_USERS_SQL = f"""WITH {TRAINING_CTE}
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS place, user_id
FROM (SELECT DISTINCT user_id FROM training) ORDER BY user_id LIMIT 5"""

MATRIX_SUMMARY_SQL = f"""WITH {TRAINING_CTE}
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM training)) AS pairs
FROM training"""


CATEGORY_RATINGS_SQL = f"""WITH {TRAINING_CTE},
movies AS (SELECT DISTINCT CAST(movie_id AS INTEGER) AS movie_id, category FROM movie_catalog)
SELECT category, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
FROM training JOIN movies USING (movie_id) GROUP BY category"""


BEST_RATED_SQL = """WITH votes AS (
  SELECT movie_id, rating FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1),
movies AS (
  SELECT movie_id, count(*) AS votes, avg(rating) AS mean_rating,
         (sum(rating) + 10 * (SELECT avg(rating) FROM votes)) / (count(*) + 10) AS weighted_rating
  FROM votes GROUP BY movie_id),
titles AS (SELECT DISTINCT movie_id, title FROM movie_catalog WHERE title IS NOT NULL)
SELECT row_number() OVER (ORDER BY weighted_rating DESC, movie_id) AS place, movie_id,
       coalesce(title, 'unknown') AS title, votes, mean_rating, weighted_rating
FROM movies LEFT JOIN titles USING (movie_id) ORDER BY place LIMIT 10"""

# The exact numbers that the sketches estimate.
ACTIVE_RATERS_SQL = """WITH rated AS (
  SELECT user_id, strftime(make_timestamp(rated_at * 1000000), '%Y-%m-%d') AS day, category
  FROM movie_ratings LEFT JOIN (SELECT DISTINCT movie_id, category FROM movie_catalog) USING (movie_id)
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT 'day' AS grouping, day AS group_value, count(DISTINCT user_id) AS raters FROM rated GROUP BY day
UNION ALL SELECT 'month', day[:7], count(DISTINCT user_id) FROM rated GROUP BY day[:7]
UNION ALL SELECT 'category', category, count(DISTINCT user_id) FROM rated GROUP BY category"""

YEAR_2024 = 1_704_067_200  # its first second in UTC


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "movie_ratings")


def training_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.training_rows(_ratings(spark, data_dir))


def drop_incomplete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines with user, movie and a real rating, projected to those three."""
    return rt.drop_incomplete(_ratings(spark, data_dir))


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that cannot be trained on, with the first failed check."""
    return rt.rejected(_ratings(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least one complete rating."""
    return rt.distinct_users(_ratings(spark, data_dir))


def target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lowest trainable user ids."""
    return rt.target_users(training_of(spark, data_dir))


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users, movies and pairs that training will see."""
    return rt.matrix_summary(training_of(spark, data_dir))


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating per catalogue category."""
    return rt.category_ratings(training_of(spark, data_dir), read_table(spark, data_dir, "movie_catalog"))


def best_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best rated movies, weighted by their number of votes."""
    best = with_title(rt.best_rated(_ratings(spark, data_dir)), read_table(spark, data_dir, "movie_catalog"))
    return best.select("place", "movie_id", "title", "votes", "mean_rating", "weighted_rating")


def count_active_raters(spark: SparkSession, loads: dict[str, DataFrame], catalog: DataFrame, root: str) -> DataFrame:
    """Add each named load of ratings to the stored summaries and count raters per day, month and category.

    A load whose name was added before adds nothing.
    ``root`` may hold the summaries of earlier runs' loads; their ratings are not read again.
    """
    summaries = MergedTable(spark, root, audience.SUMMARY, audience.merge_raters)
    for name, load in loads.items():
        summaries.add_batch(name, 0, audience.daily_raters(load, catalog))
    return audience.rater_counts(summaries.read())


def active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many users rate per day, month and category: ratings before 2024 are one load, later ones another."""
    ratings, catalog = _ratings(spark, data_dir), read_table(spark, data_dir, "movie_catalog")
    new = F.col("rated_at") >= YEAR_2024
    loads = {"until 2023": ratings.where(~new), "from 2024": ratings.where(new)}
    return count_active_raters(spark, loads, catalog, session.work_dir(spark, "active-raters"))
