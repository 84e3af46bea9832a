"""Recommendation queries, the keyed store and the training job."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.operators import ratings as rt
from reelstats.operators.catalog import with_title
from reelstats.operators.evaluation import best_unrated, liked_pairs, list_quality, popular_unrated
from reelstats.operators.home_page import home_pages
from reelstats.operators.metrics import counted
from reelstats.operators.similar import common_raters, most_similar
from reelstats.operators import reco_store as rs
from reelstats.operators import recommend as rec
from reelstats.plans.sql_parts import TRAINING_CTE
from reelstats.sinks.lists import write_lists
from reelstats.sinks.stores import KeyedStore
from reelstats.sources.files import read_optional_catalog
from reelstats.tables import read_table, table_path

log = logging.getLogger(__name__)

NEW_RATINGS_SINCE = 1_704_067_200  # 2024-01-01 UTC
MODEL_SETTINGS = [(10, 0.01), (10, 0.1), (20, 0.01), (20, 0.1)]  # rank and regularisation

STAND_IN_CTE = f"""{TRAINING_CTE},
best AS (SELECT user_id, movie_id, max(rating) AS rating FROM training GROUP BY ALL),
stand_in AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS rn FROM best)
  WHERE rn <= 3),
titles AS (SELECT DISTINCT CAST(movie_id AS INTEGER) AS movie_id, title FROM movie_catalog WHERE title IS NOT NULL),
titled AS (
  SELECT user_id, movie_id, coalesce(title, 'unknown') AS movie_title, CAST(rating AS FLOAT) AS predict_rating
  FROM stand_in LEFT JOIN titles USING (movie_id))"""

ATTACH_TITLES_SQL = f"WITH {STAND_IN_CTE} SELECT * FROM titled"

# Half-step ratings print the same in both engines ('4.0', '4.5').
KEYED_ROWS_SQL = f"""WITH {STAND_IN_CTE}
SELECT user_id || '_' || movie_id AS row_key, CAST(user_id AS VARCHAR) AS user_id,
       CAST(movie_id AS VARCHAR) AS movie_id, movie_title, CAST(predict_rating AS VARCHAR) AS predict_rating
FROM titled"""

UPSERT_SQL = f"""WITH new AS ({KEYED_ROWS_SQL})
SELECT * FROM new
UNION ALL
SELECT row_key, user_id, movie_id, movie_title, predict_rating FROM reco_store
WHERE row_key NOT IN (SELECT row_key FROM new)"""

REPLACE_LISTS_SQL = f"""WITH new AS ({KEYED_ROWS_SQL})
SELECT * FROM new
UNION ALL
SELECT row_key, user_id, movie_id, movie_title, predict_rating FROM reco_store
WHERE user_id NOT IN (SELECT user_id FROM new)"""

TYPED_STORE_SQL = """
SELECT row_key, try_cast(user_id AS INTEGER) AS user_id, try_cast(movie_id AS INTEGER) AS movie_id,
       movie_title, try_cast(predict_rating AS FLOAT) AS predict_rating
FROM reco_store"""

LOOKUP_SQL = """
SELECT user_id, movie_id, movie_title, predict_rating FROM reco_store WHERE user_id = '7'"""

REFRESHED_TITLES_SQL = """
WITH titles AS (SELECT DISTINCT CAST(movie_id AS VARCHAR) AS movie_id, title FROM movie_catalog WHERE title IS NOT NULL)
SELECT row_key, user_id, movie_id, coalesce(title, movie_title) AS movie_title, predict_rating
FROM reco_store LEFT JOIN titles USING (movie_id)"""

OVERFULL_SQL = """
SELECT user_id, count(*) AS stored_rows FROM reco_store GROUP BY user_id HAVING count(*) > 3"""


SIMILAR_SQL = """WITH raters AS (
  SELECT DISTINCT user_id, movie_id FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
sizes AS (SELECT movie_id, count(*) AS n FROM raters GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_raters
  FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 3),
titles AS (SELECT DISTINCT movie_id, title FROM movie_catalog WHERE title IS NOT NULL)
SELECT p.movie_id, row_number() OVER (PARTITION BY p.movie_id ORDER BY similarity DESC, similar_movie_id) AS place,
       similar_movie_id, coalesce(title, 'unknown') AS similar_title, common_raters, similarity
FROM (SELECT p.*, common_raters / (a.n + b.n - common_raters) AS similarity
      FROM pairs p JOIN sizes a USING (movie_id) JOIN sizes b ON b.movie_id = similar_movie_id) p
LEFT JOIN titles t ON t.movie_id = similar_movie_id QUALIFY place <= 10"""

# The row of popular movies; what the model lists depends on its factors.
POPULAR_QUALITY_SQL = f"""WITH timed AS (
  SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, rating, rated_at FROM movie_ratings
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647 AND NOT isnan(rating)),
past AS (SELECT DISTINCT user_id, movie_id FROM timed WHERE rated_at < {NEW_RATINGS_SINCE}),
liked AS (
  SELECT DISTINCT user_id, movie_id FROM timed ANTI JOIN past USING (user_id, movie_id)
  WHERE rated_at >= {NEW_RATINGS_SINCE} AND rating >= 4 AND user_id IN (SELECT user_id FROM past)),
popular AS (SELECT movie_id, count(*) AS raters FROM past GROUP BY movie_id),
listed AS (
  SELECT user_id, movie_id
  FROM (SELECT * FROM (SELECT DISTINCT user_id FROM liked), popular) ANTI JOIN past USING (user_id, movie_id)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, movie_id) <= 3),
found AS (SELECT count(*) AS hits FROM listed SEMI JOIN liked USING (user_id, movie_id))
SELECT 'popular' AS method, (SELECT count(DISTINCT user_id) FROM liked) AS users, (SELECT count(*) FROM liked) AS liked, hits,
       hits / nullif((SELECT count(*) FROM listed), 0) AS precision, hits / nullif((SELECT count(*) FROM liked), 0) AS recall
FROM found"""

HOME_PAGE_SQL = """WITH scores AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, CAST(movie_id AS BIGINT) AS movie_id, max(TRY_CAST(predict_rating AS FLOAT)) AS score
  FROM reco_store
  WHERE regexp_full_match(user_id, '[0-9]{1,18}') AND regexp_full_match(movie_id, '[0-9]{1,18}')
    AND NOT isnan(TRY_CAST(predict_rating AS FLOAT)) GROUP BY ALL),
users AS (SELECT user_id FROM movie_ratings WHERE user_id IS NOT NULL UNION SELECT user_id FROM scores),
choices AS (
  SELECT user_id, movie_id, 'personal' AS source, score FROM scores
  UNION ALL SELECT user_id, movie_id, 'popular', total_click
  FROM users, (SELECT movie_id, max(total_click) AS total_click FROM click_totals WHERE movie_id IS NOT NULL GROUP BY 1)),
unrated AS (
  SELECT * FROM choices ANTI JOIN movie_ratings USING (user_id, movie_id)
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY source) = 1),
titles AS (SELECT DISTINCT movie_id, title FROM movie_catalog WHERE title IS NOT NULL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY source, score DESC, movie_id) AS place, movie_id,
       coalesce(title, 'unknown') AS movie_title, source
FROM unrated LEFT JOIN titles USING (movie_id) QUALIFY place <= 3"""


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return rt.training_rows(read_table(spark, data_dir, "movie_ratings"))


def model_of(spark: SparkSession, data_dir: str):
    """A rating model trained on the stored ratings as they are now."""
    return rec.train_als(_training(spark, data_dir))


def train_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie factors of the fitted model."""
    return rec.factor_rows(model_of(spark, data_dir))


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best-scoring movies for each of the five lowest user ids."""
    model = model_of(spark, data_dir)
    users = rt.target_users(_training(spark, data_dir))
    return rec.recommend_for(model, users, 3)


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best-scoring movies for every user with training rows."""
    return rec.recommend_all(model_of(spark, data_dir), 3)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the stored (user, movie) pairs that the model has seen."""
    model = model_of(spark, data_dir)
    pairs = rs.to_pairs(read_table(spark, data_dir, "reco_store"))
    return rec.score_pairs(model, pairs)


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = rec.top_rated(_training(spark, data_dir))
    titles = read_optional_catalog(spark, table_path(data_dir, "movie_catalog"))
    return rec.attach_titles(recs, titles)


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three top-rated movies with catalogue titles."""
    return _stand_in(spark, data_dir)


def keyed_reco_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled recommendations encoded as keyed text rows."""
    return rec.keyed_rows(_stand_in(spark, data_dir))


def _store(spark: SparkSession, data_dir: str, name: str) -> KeyedStore:
    store = KeyedStore(spark, session.work_dir(spark, name))
    store.seed(table_path(data_dir, "reco_store"))
    return store


def upsert_reco_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after upserting new keyed rows (other keys survive)."""
    store = _store(spark, data_dir, "reco-store")
    store.upsert(keyed_reco_rows(spark, data_dir))
    return store.read()


def replace_user_reco_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after replacing each retrained user's whole list."""
    store = _store(spark, data_dir, "reco-store")
    store.upsert(keyed_reco_rows(spark, data_dir), key="user_id")
    return store.read()


def refresh_reco_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after rows whose catalogue title changed, or was missing, got the current one."""
    session.prepare(spark)
    store = _store(spark, data_dir, "reco-store")
    titles = read_optional_catalog(spark, table_path(data_dir, "movie_catalog"))
    store.upsert(rs.outdated_titles(store.read(), titles))
    return store.read()


def typed_reco_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed store read back as typed rows."""
    session.prepare(spark)
    return rs.typed(read_table(spark, data_dir, "reco_store"))


def lookup_recommendations(spark: SparkSession, data_dir: str, user_id: int = 7) -> DataFrame:
    """Every stored recommendation of one user."""
    session.prepare(spark)
    return rs.lookup(read_table(spark, data_dir, "reco_store"), user_id)


def overfull_reco_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose stored list grew past three rows."""
    session.prepare(spark)
    return rs.overfull_users(read_table(spark, data_dir, "reco_store"))


def run_recommendations(
    spark: SparkSession,
    ratings: DataFrame,
    catalog_path: str,
    store: KeyedStore,
    out_dir: str,
    n_users: int = 5,
    k: int = 3,
    seed: int = rec.SEED,
) -> DataFrame:
    """The training job: set aside untrainable lines, train, recommend ``k``
    movies to the ``n_users`` lowest ids, attach titles, upsert keyed rows.

    Returns the titled recommendations as written.
    """
    judged = rt.with_reason(ratings)
    judged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    training = rt.training_rows(ratings)
    model = rec.train_als(training, seed=seed)  # raises when no line is usable
    users = rt.target_users(training, n_users)
    titled = rec.attach_titles(rec.recommend_for(model, users, k), read_optional_catalog(spark, catalog_path))
    recs_path = f"{out_dir}/recommendations"
    observed, obs = counted(titled, "recommendations")
    observed.write.mode("errorifexists").parquet(recs_path)
    log.info("recommendation job wrote %d rows", obs.get["rows"])
    written = spark.read.parquet(recs_path)
    store.upsert(rec.keyed_rows(written))
    return written


def recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job against a copy-on-write store seeded from ``reco_store``."""
    session.prepare(spark)
    out_dir = session.work_dir(spark, "recommendation-job")
    store = KeyedStore(spark, f"{out_dir}/store")
    store.seed(table_path(data_dir, "reco_store"))
    return run_recommendations(
        spark, read_table(spark, data_dir, "movie_ratings"), table_path(data_dir, "movie_catalog"), store, out_dir,
    )


def refresh_recommendations(
    spark: SparkSession, ratings: DataFrame, new_since: int, out_dir: str, k: int = 3
) -> DataFrame:
    """Train on all ratings, list every user's ``k`` best movies, and add the previous model's scores.

    The previous model is the one trained on ratings with ``rated_at`` (epoch
    seconds) below ``new_since``. Its score is null for a user or movie that it
    had not seen. The lists are written to a table under ``out_dir``.
    """
    lists = f"{out_dir}/lists"
    rec.recommend_all(rec.train_als(rt.training_rows(ratings)), k).write.parquet(lists)
    recs = spark.read.parquet(lists)
    earlier = rt.training_rows(ratings.where(F.col("rated_at") < new_since))
    try:
        before = rec.score_pairs(rec.train_als(earlier), recs).withColumnRenamed("prediction", "previous_rating")
    except rec.NoTrainingRows:
        before = spark.createDataFrame([], "user_id int, movie_id int, previous_rating float")
    compared = f"{out_dir}/compared"
    recs.join(before, ["user_id", "movie_id"], "left").write.parquet(compared)
    return spark.read.parquet(compared)


def retraining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's top three after retraining, beside the scores of the model from before 2024."""
    session.prepare(spark)
    ratings = read_table(spark, data_dir, "movie_ratings")
    return refresh_recommendations(spark, ratings, NEW_RATINGS_SINCE, session.work_dir(spark, "retraining-job"))


def select_model(spark: SparkSession, ratings: DataFrame, out_dir: str) -> DataFrame:
    """Compare rating models on each user's latest ratings; train and save the best on all rows.

    Returns one row per setting with its error, and which one was chosen: the
    lowest error, ties to the lower rank and then the lower regularisation. The
    final model is saved as ``model`` under ``out_dir``.
    """
    split = f"{out_dir}/split"
    for name, part in zip(("remaining", "held"), rec.split_latest(rt.training_rows(ratings, "rated_at")), strict=True):
        part.write.parquet(f"{split}/{name}")
    remaining, held = (spark.read.parquet(f"{split}/{name}") for name in ("remaining", "held"))
    found = []
    for rank, reg in MODEL_SETTINGS:
        try:
            model = rec.train_als(remaining, rank=rank, reg_param=reg)
            found.append((rank, reg, *rec.held_out_error(model, remaining, held)))
        except rec.NoTrainingRows:
            found.append((rank, reg, 0, None, None))
    best = min(found, key=lambda x: (math.inf if x[3] is None else x[3], x[0], x[1]))
    final = rec.train_als(rt.training_rows(ratings), rank=best[0], reg_param=best[1])
    final.save(f"{out_dir}/model")
    return spark.createDataFrame(
        [(*row, row is best) for row in found],
        "rank int, reg_param double, test_rows long, rmse double, baseline_rmse double, chosen boolean",
    )


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out error of four model settings, and the one that the final model uses."""
    session.prepare(spark)
    return select_model(spark, read_table(spark, data_dir, "movie_ratings"), session.work_dir(spark, "model-selection"))


def compare_lists(spark: SparkSession, ratings: DataFrame, since: int, out_dir: str) -> DataFrame:
    """Do users later like what the model lists for them, and more so than popular movies?

    The model is trained on ratings with ``rated_at`` (epoch seconds) below
    ``since`` and judged by the later ones; ratings without a time are left out.
    """
    timed = rt.training_rows(ratings, "rated_at")
    before, later = timed.where(F.col("rated_at") < since).drop("rated_at"), timed.where(F.col("rated_at") >= since)
    tables = {"past": before.select("user_id", "movie_id").distinct()}
    tables["liked"] = liked_pairs(tables["past"], later)
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}")
    past, liked = (spark.read.parquet(f"{out_dir}/{name}") for name in tables)
    users = liked.select("user_id").distinct()
    listed = popular_unrated(past, users).withColumn("method", F.lit("popular"))
    try:
        own = best_unrated(rec.train_als(before), past, users)
        listed = listed.unionByName(own.withColumn("method", F.lit("model")))
    except rec.NoTrainingRows:
        log.warning("no ratings before %d: the model lists nothing", since)
    return list_quality(listed, liked)


def recommendation_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many movies that users came to like since 2024 were in their top three before, by model and by popularity."""
    session.prepare(spark)
    out_dir = session.work_dir(spark, "recommendation-quality")
    return compare_lists(spark, read_table(spark, data_dir, "movie_ratings"), NEW_RATINGS_SINCE, out_dir)


def similar_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie, the ten movies that share most of its raters, in a table that is looked up by movie."""
    session.prepare(spark)
    ratings = rt.drop_incomplete(read_table(spark, data_dir, "movie_ratings"))
    similar = with_title(
        most_similar(common_raters(ratings, k=10), 10), read_table(spark, data_dir, "movie_catalog"), "similar_movie_id", "similar_title"
    )
    columns = ["movie_id", "place", "similar_movie_id", "similar_title", "common_raters", "similarity"]
    return write_lists(similar.select(*columns), session.work_dir(spark, "similar-movies"), "movie_id")


def home_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three unrated movies for every known user's home page, in a table that is looked up by user."""
    session.prepare(spark)
    store, ratings, totals, catalog = (
        read_table(spark, data_dir, name) for name in ("reco_store", "movie_ratings", "click_totals", "movie_catalog")
    )
    pages = with_title(home_pages(store, ratings, totals), catalog, name="movie_title")
    columns = ["user_id", "place", "movie_id", "movie_title", "source"]
    return write_lists(pages.select(*columns), session.work_dir(spark, "home-pages"), "user_id")
