"""Physical-plan properties: JVM-side expressions, pushed filters, pruned scans."""

from __future__ import annotations

import re

import pytest

from reelstats.plans import catalog, clicks, increments, leaderboard, ratings, recommendations, windows
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_QUERIES = [
    catalog.category_counts, catalog.movies_in_category, catalog.catalog_preview,
    clicks.approx_top_movies, windows.rising_movies, increments.totals_audit,
    clicks.normalize_clicks, clicks.click_increments, clicks.category_click_totals, clicks.ingest_summary,
    windows.sliding_click_counts, windows.top_movies_per_window, windows.top_movies_per_day,
    windows.top_window_counts, leaderboard.top_movies, leaderboard.top_movies_with_titles,
    ratings.validate_ratings, ratings.rating_matrix_summary, ratings.category_rating_summary,
    recommendations.attach_titles, clicks.unknown_clicked_movies,
    recommendations.keyed_reco_rows, recommendations.typed_reco_store,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_in_the_plan(spark, query):
    plan = _plan(query(spark, data_dir()))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_pairwise_join(spark, query):
    plan = _plan(query(spark, data_dir()))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan


def test_click_scan_reads_only_needed_columns(spark):
    plan = _plan(clicks.click_increments(spark, data_dir()))
    assert "ReadSchema: struct<seq_no:bigint,movie_id:string,click_time:string>" in plan


def test_lookup_filter_reaches_the_scan(spark):
    plan = _plan(recommendations.lookup_recommendations(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,7)]" in plan


@pytest.mark.parametrize("query", [windows.sliding_click_counts, windows.top_window_counts, windows.top_movies_per_window],
                         ids=lambda q: q.__name__)
def test_tasks_count_windows_by_their_start_alone(spark, query):
    plan = _plan(query(spark, data_dir()))
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\], functions=\[(?:partial_)?count\(1\)\]", plan)
    assert keys and all(re.fullmatch(r"movie_id#\d+, start#\d+", k) for k in keys), keys
