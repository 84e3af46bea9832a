"""Laws of the jobs on the stored tables: untouched rows keep their values,
reruns repeat, compaction agrees with the merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.plans import increments, recommendations
from reelstats.tables import read_table
from tests.conftest import data_dir


def _stored(spark, folder):
    return {r.movie_id: (r.total_click, r.update_time) for r in read_table(spark, folder, "click_totals").collect()}


def _untouched_keep_their_time(spark, folder, result, touched):
    stored = _stored(spark, folder)
    rows = {r.movie_id: (r.total_click, r.update_time) for r in result.collect()}
    assert set(stored) <= set(rows)
    for movie, (total, when) in stored.items():
        if movie not in touched:
            assert rows[movie] == (total, when)


def test_accumulated_totals_keep_untouched_rows(spark):
    folder = data_dir("odd")
    touched = {r.movie_id for r in read_table(spark, folder, "total_increments").select("movie_id").collect()}
    _untouched_keep_their_time(spark, folder, increments.accumulate_totals(spark, folder), touched)


def test_compaction_adds_up_to_the_merge(spark):
    folder = data_dir()
    compacted = increments.compact_increments(spark, folder).groupBy("movie_id").agg(F.sum("increment").alias("inc"))
    stored = read_table(spark, folder, "click_totals").select(F.col("movie_id").cast("int"), "total_click")
    via_compaction = stored.join(compacted, "movie_id", "full_outer").select(
        "movie_id", (F.coalesce("total_click", F.lit(0)) + F.coalesce("inc", F.lit(0))).alias("total_click")
    )
    merged = increments.accumulate_totals(spark, folder).select("movie_id", "total_click")
    assert via_compaction.exceptAll(merged).count() == 0 and merged.exceptAll(via_compaction).count() == 0


def test_recommendation_job_repeats(spark, tmp_path):
    from reelstats.sinks.stores import KeyedStore
    from reelstats.tables import table_path

    folder = data_dir()
    runs = []
    for name in ("first", "second"):  # two trainings, no shared model
        store = KeyedStore(spark, f"{tmp_path}/{name}/store")
        store.seed(None)
        written = recommendations.run_recommendations(
            spark, read_table(spark, folder, "movie_ratings"), table_path(folder, "movie_catalog"), store,
            f"{tmp_path}/{name}/out",
        )
        runs.append({(r.user_id, r.movie_id): r.predict_rating for r in written.collect()})
    assert len(runs[0]) == 15 and runs[0].keys() == runs[1].keys()
    assert all(abs(runs[0][k] - runs[1][k]) < 1e-4 for k in runs[0])
