"""Similar movies with sliced lists, rater counts from merged sketches, free places on home pages."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from reelstats.operators.home_page import free_places, home_pages
from reelstats.operators.ratings import best_rated
from reelstats.plans import ratings as plans
from reelstats.schemas import TABLES
from reelstats.tables import read_table
from tests.conftest import data_dir
from tests.frames import duck


def test_rater_counts_are_close_however_ratings_arrive(spark, scratch):
    folder = data_dir("odd")
    ratings, catalog = read_table(spark, folder, "movie_ratings"), read_table(spark, folder, "movie_catalog")
    exact = {(g, v): n for g, v, n in duck(folder).execute(plans.ACTIVE_RATERS_SQL).fetchall()}
    part = F.pmod(F.floor(F.col("rated_at") / 86_400), F.lit(3))
    loads = {f"load {n}": ratings.where(part == n) for n in range(3)}
    for _ in range(2):  # the second run repeats its loads, which adds nothing
        got = plans.count_active_raters(spark, loads, catalog, f"{scratch}/raters")
        found = {(row.grouping, row.group_value): row.raters for row in got.collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[key] - n) <= max(1, 0.05 * n) for key, n in exact.items())


def test_free_places_skip_the_taken_ones(spark):
    taken = {1: [1, 2, 5], 2: [2, 3, 4, 9], 3: [7], 4: [1, 3, 5, 7]}
    rows = spark.createDataFrame([(u, p) for u, places in taken.items() for p in places], "user_id long, popularity int")
    skipped = {row.user_id: row.skipped for row in free_places(rows, 3).collect()}
    for user, places in taken.items():
        free = [n for n in range(1, 20) if n not in places][:3]
        assert [n + s for n, s in enumerate(skipped.get(user, [0, 0, 0]), 1)] == free


def test_empty_tables_give_empty_lists(spark, scratch):
    store, ratings, totals, catalog = (
        spark.createDataFrame([], TABLES[name]) for name in ("reco_store", "movie_ratings", "click_totals", "movie_catalog")
    )
    assert home_pages(store, ratings, totals).count() == 0
    assert best_rated(ratings).count() == 0
    assert plans.count_active_raters(spark, {"none": ratings}, catalog, f"{scratch}/none").count() == 0
