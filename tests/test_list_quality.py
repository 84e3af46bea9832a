"""Recommended lists judged by later ratings, against SQL and a score of every movie."""

from __future__ import annotations

import numpy as np
import pytest

from reelstats.operators import ratings as rt
from reelstats.operators import recommend as rec
from reelstats.operators import evaluation
from reelstats.plans import recommendations as plans
from reelstats.tables import read_table
from tests.conftest import data_dir
from tests.frames import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_popular_lists_equal_sql(spark, scale):
    folder = data_dir(scale)
    rows = {row.method: row for row in plans.recommendation_quality_job(spark, folder).collect()}
    assert tuple(rows["popular"]) == duck(folder).execute(plans.POPULAR_QUALITY_SQL).fetchone()
    assert rows["model"][1:3] == rows["popular"][1:3] and 0 <= rows["model"].hits <= rows["model"].liked


def test_best_unrated_equals_scoring_every_movie(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "MOVIE_BLOCK", 300)
    monkeypatch.setattr(evaluation, "USER_BLOCK", 20)
    training = rt.training_rows(read_table(spark, data_dir("sf0.001"), "movie_ratings"))
    model, past = rec.train_als(training), training.select("user_id", "movie_id").distinct()
    got = {tuple(row) for row in evaluation.best_unrated(model, past, past.select("user_id").distinct()).collect()}
    movies = sorted((row.id, row.features) for row in model.itemFactors.collect())
    ids, columns = np.array([i for i, _ in movies]), np.array([f for _, f in movies], np.float32).T
    rated = {tuple(row) for row in past.collect()}
    for user in model.userFactors.collect():
        score = np.array(user.features, np.float32) @ columns
        free = np.array([(user.id, movie) not in rated for movie in ids.tolist()])
        own = np.array([(user.id, movie) in got for movie in ids.tolist()])
        assert own.sum() == min(3, free.sum()) and not (own & ~free).any()
        assert score[own].min() >= score[free & ~own].max(initial=-np.inf) - 1e-4


def test_without_earlier_ratings_nothing_is_liked(spark, scratch):
    ratings = spark.createDataFrame([(1, 2, 5.0, 100), (1, 3, 4.0, None)], "user_id long, movie_id long, rating double, rated_at long")
    found = {tuple(row) for row in plans.compare_lists(spark, ratings, 50, scratch + "/lists").collect()}
    assert found == {("model", 0, 0, 0, None, None), ("popular", 0, 0, 0, None, None)}
