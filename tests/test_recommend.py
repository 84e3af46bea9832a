"""ALS invariants: top-k equals a brute-force scoring, seeds repeat, RMSE beats a baseline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import ratings as rt
from reelstats.operators import recommend as rec
from reelstats.plans import recommendations as plans
from reelstats.sinks.stores import KeyedStore
from reelstats.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def training(spark):
    return rt.training_rows(read_table(spark, data_dir(), "movie_ratings")).persist()


@pytest.fixture(scope="module")
def model(training):
    return rec.train_als(training)


def _factors(df):
    return {r.id: np.array(r.features, dtype=np.float64) for r in df.collect()}


def test_top_k_equals_brute_force(spark, training, model):
    users = rt.target_users(training)
    recs = rec.recommend_for(model, users, 3).collect()
    targets = [r.user_id for r in users.collect()]
    assert len(targets) == 5 and targets == sorted(targets)
    items = _factors(model.itemFactors)
    user_f = _factors(model.userFactors.where(F.col("id").isin(targets)))
    ids = np.array(list(items))
    matrix = np.stack([items[i] for i in ids])
    for u in targets:
        mine = [r for r in recs if r.user_id == u]
        assert len(mine) == 3 and len({r.movie_id for r in mine}) == 3
        scores = matrix @ user_f[u]
        listed = {r.movie_id for r in mine}
        lowest = min(r.rating for r in mine)
        others = scores[~np.isin(ids, list(listed))]
        assert others.max() <= lowest + 1e-4
        for r in mine:
            assert abs(scores[ids == r.movie_id][0] - r.rating) < 1e-3


def test_same_seed_same_factors(spark, training, model):
    again = rec.train_als(training)
    a, b = _factors(model.userFactors), _factors(again.userFactors)
    assert a.keys() == b.keys()
    assert all(np.allclose(a[k], b[k], atol=1e-5) for k in a)


def test_few_blocks_of_movies_give_the_same_factors(training, model):
    assert model.itemFactors.rdd.getNumPartitions() == 3  # a user's factors are sent to each of them
    many = rec.train_als(training, movie_blocks=10)
    for few, more in ((model.userFactors, many.userFactors), (model.itemFactors, many.itemFactors)):
        a, b = _factors(few), _factors(more)
        assert a.keys() == b.keys()
        assert all(np.allclose(a[k], b[k], atol=1e-4) for k in a)


def test_rmse_beats_movie_means(spark, training, model):
    scored = model.transform(training)
    rmse = scored.select(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
    means = training.groupBy("movie_id").agg(F.avg("rating").alias("m"))
    base = training.join(means, "movie_id").select(F.sqrt(F.avg((F.col("m") - F.col("rating")) ** 2))).first()[0]
    assert rmse <= base


def test_unknown_users_get_nothing_and_full_raters_get_k(spark):
    # Made-up ratings: user 3 rated every movie.
    rows = [(1, 10, 4.0), (1, 11, 3.0), (2, 10, 5.0), (2, 12, 1.0), (3, 10, 2.0), (3, 11, 4.5), (3, 12, 3.5)]
    training = spark.createDataFrame(rows, "user_id int, movie_id int, rating double")
    model = rec.train_als(training)
    users = spark.createDataFrame([(3,), (99,)], "user_id int")
    got = rec.recommend_for(model, users, 3).collect()
    assert {r.user_id for r in got} == {3} and len(got) == 3
    pairs = spark.createDataFrame([(1, 10), (99, 10), (1, 999)], "user_id int, movie_id int")
    assert [(r.user_id, r.movie_id) for r in rec.score_pairs(model, pairs).collect()] == [(1, 10)]


def test_training_fails_without_usable_lines(spark):
    empty = spark.createDataFrame([(None, 1, 3.0, 0)], schemas.MOVIE_RATINGS)
    with pytest.raises(rec.NoTrainingRows):
        rec.train_als(rt.training_rows(empty))


def test_job_without_catalogue_titles_unknown(spark, scratch):
    folder = data_dir()
    store = KeyedStore(spark, f"{scratch}/store")
    store.seed(None)
    written = plans.run_recommendations(
        spark, read_table(spark, folder, "movie_ratings"), f"{scratch}/no-catalogue", store, f"{scratch}/out",
    )
    rows = written.collect()
    assert len(rows) == 15 and {r.movie_title for r in rows} == {"unknown"}
    keyed = store.read().collect()
    assert len(keyed) == 15 and all(r.row_key == f"{r.user_id}_{r.movie_id}" for r in keyed)
    rejected = spark.read.parquet(f"{scratch}/out/rejected")
    assert rejected.where("reason IS NULL").count() == 0 and rejected.count() > 0


def test_keyed_text_of_scores(spark):
    # Made-up recommendations.
    recs = spark.createDataFrame([(7, 100, "t", 4.1), (70, 1, "u", 4.0)],
                                 "user_id int, movie_id int, movie_title string, predict_rating float")
    got = sorted(tuple(r) for r in rec.keyed_rows(recs).collect())
    assert got == [("70_1", "70", "1", "u", "4.0"), ("7_100", "7", "100", "t", "4.1")]


def test_rewritten_ratings_change_the_model(spark, scratch):
    # Made-up ratings: first four users, then nine.
    for users in (4, 9):
        rows = [(u, m, float(1 + (u * m) % 5), 0) for u in range(1, users + 1) for m in range(1, 6)]
        ratings = spark.createDataFrame(rows, schemas.TABLES["movie_ratings"])
        ratings.write.mode("overwrite").parquet(f"{scratch}/movie_ratings.parquet")
        assert plans.train_rating_model(spark, scratch).where("kind = 'user'").count() == users


# Ratings made up for the tests below: user 3 and movie 30 are new in 2024.
_OLD, _NEW = plans.NEW_RATINGS_SINCE - 10, plans.NEW_RATINGS_SINCE + 10
_RATINGS = [
    (1, 10, 5.0, _OLD), (1, 20, 1.0, _OLD + 1), (2, 10, 4.0, _OLD), (2, 20, 2.0, _OLD + 1),
    (1, 30, 3.0, _NEW), (2, 30, 5.0, _NEW), (3, 10, 5.0, _NEW), (3, 20, 2.0, None), (None, 10, 3.0, _OLD),
]


def test_retraining_scores_what_the_previous_model_knew(spark, scratch):
    ratings = spark.createDataFrame(_RATINGS, schemas.MOVIE_RATINGS)
    rows = plans.refresh_recommendations(spark, ratings, plans.NEW_RATINGS_SINCE, f"{scratch}/some").collect()
    assert {(r.user_id, r.movie_id) for r in rows} == {(u, m) for u in (1, 2, 3) for m in (10, 20, 30)}
    for r in rows:
        assert (r.previous_rating is None) == (r.user_id == 3 or r.movie_id == 30)
    rows = plans.refresh_recommendations(spark, ratings, 0, f"{scratch}/none").collect()
    assert len(rows) == 9 and all(r.previous_rating is None for r in rows)


def test_model_selection_holds_out_latest_ratings(spark, scratch):
    ratings = spark.createDataFrame(_RATINGS, schemas.MOVIE_RATINGS)
    remaining, held = rec.split_latest(rt.training_rows(ratings, "rated_at"))
    assert {(r.user_id, r.movie_id) for r in held.collect()} == {(1, 30), (2, 30), (3, 10)}
    assert remaining.count() == 5
    rows = plans.select_model(spark, ratings, scratch).collect()
    # Movie 30 has no remaining rating; user 3 has one, without a time.
    assert [(r.rank, r.reg_param, r.test_rows) for r in rows] == [(*s, 1) for s in plans.MODEL_SETTINGS]
    assert all(abs(r.baseline_rmse - 0.5) < 1e-9 for r in rows)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].rmse == min(r.rmse for r in rows)
    assert ALSModel.load(f"{scratch}/model").rank == chosen[0].rank
