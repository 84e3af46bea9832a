"""Every query that SQL can state, compared with DuckDB on the stored tables."""

from __future__ import annotations

import pytest

from reelstats.plans import catalog, clicks, increments, leaderboard, ratings, recommendations, windows
from tests.conftest import data_dir
from tests.frames import assert_same, duck

CASES = [
    ("category_counts", catalog.category_counts, catalog.CATEGORY_COUNTS_SQL, None),
    ("movies_in_category", catalog.movies_in_category, catalog.MOVIES_IN_CATEGORY_SQL, None),
    ("read_optional_catalog", catalog.read_optional_catalog, catalog.TITLES_SQL, None),
    ("duplicate_catalog_ids", catalog.duplicate_catalog_ids, catalog.DUPLICATE_IDS_SQL, None),
    ("catalog_preview", catalog.catalog_preview, catalog.PREVIEW_SQL, None),
    ("catalog_explore_job", catalog.catalog_explore_job, catalog.CATEGORY_COUNTS_SQL, None),
    ("normalize_clicks", clicks.normalize_clicks, clicks.NORMALIZE_CLICKS_SQL, None),
    ("parse_click_time", clicks.parse_click_time, clicks.PARSE_CLICK_TIME_SQL, None),
    ("quarantine_bad_clicks", clicks.quarantine_bad_clicks, clicks.QUARANTINE_SQL, None),
    ("click_increments", clicks.click_increments, clicks.CLICK_INCREMENTS_SQL, None),
    ("bucket_by_sequence", clicks.bucket_by_sequence, clicks.BUCKETS_SQL, None),
    ("unknown_clicked_movies", clicks.unknown_clicked_movies, clicks.UNKNOWN_CLICKED_SQL, None),
    ("category_click_totals", clicks.category_click_totals, clicks.CATEGORY_CLICKS_SQL, None),
    ("ingest_summary", clicks.ingest_summary, clicks.INGEST_SUMMARY_SQL, None),
    ("top_clicked_movies", clicks.top_clicked_movies, clicks.TOP_CLICKED_SQL, None),
    ("sliding_click_counts", windows.sliding_click_counts, windows.SLIDING_COUNTS_SQL, None),
    ("daily_sliding_click_counts", windows.daily_sliding_click_counts, windows.DAILY_SLIDING_COUNTS_SQL, None),
    ("hourly_click_counts", windows.hourly_click_counts, windows.HOURLY_COUNTS_SQL, None),
    ("order_window_counts", windows.order_window_counts, windows.ORDERED_WINDOWS_SQL, None),
    ("top_window_counts", windows.top_window_counts, windows.TOP_WINDOWS_SQL, None),
    ("top_movies_per_window", windows.top_movies_per_window, windows.TOP_PER_WINDOW_SQL, None),
    ("top_movies_per_day", windows.top_movies_per_day, windows.TOP_PER_DAY_SQL, None),
    ("replace_window_snapshot", windows.replace_window_snapshot, windows.SLIDING_COUNTS_SQL,
     ["movie_id", "click_count", "window_start", "window_end"]),
    ("totals_leaderboard", leaderboard.totals_leaderboard, leaderboard.TOTALS_LEADERBOARD_SQL, None),
    ("ranked_leaderboard", leaderboard.ranked_leaderboard, leaderboard.RANKED_SQL, None),
    ("top_movies", leaderboard.top_movies, leaderboard.TOP_MOVIES_SQL, None),
    ("leaderboard_labels", leaderboard.leaderboard_labels, leaderboard.LABELS_SQL, None),
    ("totals_serving_view", leaderboard.totals_serving_view, leaderboard.SERVING_SQL, None),
    ("top_movies_with_titles", leaderboard.top_movies_with_titles, leaderboard.TOP_WITH_TITLES_SQL, None),
    ("replayed_batches", increments.replayed_batches, increments.REPLAYED_SQL, None),
    ("totals_audit", increments.totals_audit, increments.AUDIT_SQL, None),
    ("rising_movies", windows.rising_movies, windows.RISING_SQL, None),
    ("compact_increments", increments.compact_increments, increments.COMPACT_SQL, None),
    ("accumulate_totals", increments.accumulate_totals, increments.ACCUMULATED_TOTALS_SQL,
     ["movie_id", "total_click"]),
    ("drop_incomplete_ratings", ratings.drop_incomplete_ratings, ratings.DROP_INCOMPLETE_SQL, None),
    ("validate_ratings", ratings.validate_ratings, ratings.VALIDATE_SQL, None),
    ("distinct_users", ratings.distinct_users, ratings.DISTINCT_USERS_SQL, None),
    ("target_users", ratings.target_users, ratings.TARGET_USERS_SQL, None),
    ("rating_matrix_summary", ratings.rating_matrix_summary, ratings.MATRIX_SUMMARY_SQL, None),
    ("category_rating_summary", ratings.category_rating_summary, ratings.CATEGORY_RATINGS_SQL, None),
    ("click_lateness", clicks.click_lateness, clicks.LATENESS_COUNTS_SQL,
     ["ingest_day", "clicks", "late_10s", "late_1m", "late_1h", "max_s"]),
    ("attach_titles", recommendations.attach_titles, recommendations.ATTACH_TITLES_SQL, None),
    ("keyed_reco_rows", recommendations.keyed_reco_rows, recommendations.KEYED_ROWS_SQL, None),
    ("upsert_reco_store", recommendations.upsert_reco_store, recommendations.UPSERT_SQL, None),
    ("replace_user_reco_lists", recommendations.replace_user_reco_lists, recommendations.REPLACE_LISTS_SQL, None),
    ("refresh_reco_titles", recommendations.refresh_reco_titles, recommendations.REFRESHED_TITLES_SQL, None),
    ("typed_reco_store", recommendations.typed_reco_store, recommendations.TYPED_STORE_SQL, None),
    ("lookup_recommendations", recommendations.lookup_recommendations, recommendations.LOOKUP_SQL, None),
    ("best_rated_movies", ratings.best_rated_movies, ratings.BEST_RATED_SQL, None),
    ("similar_movies_job", recommendations.similar_movies_job, recommendations.SIMILAR_SQL, None),
    ("home_page_job", recommendations.home_page_job, recommendations.HOME_PAGE_SQL, None),
    ("overfull_reco_users", recommendations.overfull_reco_users, recommendations.OVERFULL_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query, sql, columns):
    folder = data_dir(scale)
    assert_same(query(spark, folder), duck(folder), sql, columns)
