"""Operators on small inputs built here, including the awkward rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from reelstats.operators import clicks as ck
from reelstats.operators import heavy_hitters, ranking
from reelstats.operators import leaderboard as lb
from reelstats.operators import ratings as rt
from reelstats.operators import windows as win
from reelstats.schemas import CLICK_LOG, MOVIE_CATALOG, MOVIE_RATINGS
from reelstats.sources.files import read_optional_catalog
from tests.conftest import data_dir
from reelstats.tables import read_table

# A made-up catalogue with repeated lines and look-alike categories.
CATALOG_ROWS = [
    (101, "星际 (Star)", "Sci-Fi"), (101, "星际 (Star)", "Sci-Fi"), (102, None, "Sci-Fi"),
    (103, "  spaced  ", "sci-fi"), (104, "x", "Sci-Fi "), (105, "y", "Sci‑Fi"),
    (106, "z", "Action|Sci-Fi"), (107, "w", None), (108, "v", "Drama"),
]


def _catalog(spark):
    return spark.createDataFrame(CATALOG_ROWS, MOVIE_CATALOG)


def test_optional_catalog(spark, scratch):
    assert read_optional_catalog(spark, f"{scratch}/missing").count() == 0
    spark.createDataFrame([(1, "a")], "movie_id int, name string").write.parquet(f"{scratch}/no_title")
    empty = read_optional_catalog(spark, f"{scratch}/no_title")
    assert empty.count() == 0 and empty.columns == ["movie_id", "title"]
    _catalog(spark).write.parquet(f"{scratch}/ok")
    titles = read_optional_catalog(spark, f"{scratch}/ok")
    assert titles.count() == 7  # 102 has no title; 101 is repeated


# Made-up click records: copies, bad ids and bad times.
def _raw_clicks(spark):
    ts = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, ts, "101", "2024/6/1 0:00"), (1, ts, "101", "2024/6/1 0:00"),
        (2, ts, " 0102 ", "2024/06/01 00:00"), (3, ts, "abc", "2024/6/1 0:01"),
        (4, ts, "101", "junk"), (5, ts, None, None), (6, ts, "１０１", "2024/6/1 0:02"),
        (7, ts, "105", "2024/6/31 10:00"), (8, ts, "105", "2024/6/1 0:00:05"),
    ]
    return spark.createDataFrame(rows, CLICK_LOG)


def test_normalize_and_increments(spark):
    clicks = ck.normalize_clicks(_raw_clicks(spark))
    assert sorted(r.seq_no for r in clicks.collect()) == [1, 2, 4, 7, 8]
    got = {r.movie_id: r.increment for r in ck.click_increments(clicks).collect()}
    assert got == {101: 2, 102: 1, 105: 2}  # bad times still count


def test_quarantine_and_summary(spark):
    flagged = ck.flag_records(_raw_clicks(spark))
    q = {r.seq_no: (r.bad_movie_id, r.bad_click_time) for r in ck.quarantined(flagged).collect()}
    assert q == {3: (True, False), 4: (False, True), 5: (True, True), 6: (True, False),
                 7: (False, True), 8: (False, True)}
    s = ck.ingest_summary(_raw_clicks(spark)).first().asDict()
    assert s == {"records": 9, "clicks_distinct": 8, "redelivered": 1, "bad_id": 3, "no_time": 3, "counted": 5}


def test_buckets_of_forty_consecutive_numbers(spark):
    df = ck.assign_buckets(spark.range(1000, 1040).withColumnRenamed("id", "seq_no"))
    got = {r.bucket: r["count"] for r in df.groupBy("bucket").count().collect()}
    assert got == {101: 20, 102: 10, 105: 10}


def test_click_on_a_window_boundary(spark):
    clicks = spark.createDataFrame(
        [(1, dt.datetime(2024, 6, 1, 10, 0, 5)), (1, None)], "movie_id int, event_time timestamp"
    )
    rows = win.windowed_click_counts(clicks).orderBy("window_start").collect()
    assert [(r.window_start, r.click_count) for r in rows] == [
        ("2024-06-01 10:00:00", 1), ("2024-06-01 10:00:05", 1)
    ]


def test_global_place_matches_a_full_sort(spark):
    random.seed(3)
    rows = [(i, random.randint(0, 20)) for i in range(5000)]
    df = spark.createDataFrame(rows, "movie_id int, total_click long").repartition(7)
    placed = ranking.global_place(df, lb.totals_order(), partitions=5).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [r.place for r in placed] == list(range(1, 5001))  # in order, no gaps
    assert [(r.movie_id, r.total_click) for r in placed] == expected


def test_tie_across_tenth_place_keeps_lower_id(spark):
    rows = [(i, 100 - i) for i in range(1, 10)] + [(20, 50), (11, 50), (15, 50)]
    totals = spark.createDataFrame(rows, "movie_id long, total_click long").withColumn(
        "update_time", F.lit(None).cast("timestamp")
    )
    top = lb.top_movies(totals).collect()
    assert [r.place for r in top] == list(range(1, 11))
    assert top[-1].movie_id == 11


def test_top_k_per_group_plans_a_partial_limit(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    ranked = ranking.top_k_per_group(df, ["g"], [F.col("v").desc()], 3)
    assert ranked.count() == 21
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_k_is_not_a_full_sort(spark):
    df = spark.range(100).withColumnRenamed("id", "v")
    plan = ranking.top_k(df, [F.col("v").desc()], 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_rating_reasons(spark):
    rows = [(1, 2, 3.0, 1), (None, 2, 3.0, 1), (0, 2, 3.0, 1), (1, None, 3.0, 1), (1, 3000000000, 3.0, 1),
            (1, 2, None, 1), (1, 2, float("nan"), None), (None, None, None, None), (1, 2, 3.0, None)]
    ratings = spark.createDataFrame(rows, MOVIE_RATINGS)
    reasons = [r.reason for r in rt.with_reason(ratings).collect()]
    assert reasons == [None, "user_id", "user_id", "movie_id", "movie_id", "rating", "rating", "user_id", None]
    assert rt.drop_incomplete(ratings).count() == 4  # NaN dropped, null rated_at kept
    assert rt.training_rows(ratings).count() == 2



def test_approx_top_movies_within_bounds(spark):
    folder = data_dir("sf0.1")
    clicks = ck.normalize_clicks(read_table(spark, folder, "click_log"))
    exact = {r.movie_id: r.increment for r in ck.click_increments(clicks).collect()}
    n = sum(exact.values())
    approx = heavy_hitters.approx_top_movies(clicks.repartition(16)).collect()
    assert len(approx) == 10 and len({r.movie_id for r in approx}) == 10
    tenth = sorted(exact.values(), reverse=True)[9]
    for r in approx:
        assert abs(exact[r.movie_id] - r.approx_clicks) <= n / 1000
        assert exact[r.movie_id] >= tenth - 2 * n / 1000
    heavy = {m for m, c in exact.items() if c > n / 10}
    assert heavy <= {r.movie_id for r in approx}


def test_lateness_quantiles_within_rank_error(spark):
    import numpy as np

    log = read_table(spark, data_dir(), "click_log")
    report = {r.ingest_day: r for r in ck.lateness_by_day(log).collect()}
    clicks = (
        ck.typed_records(log).where("movie_id IS NOT NULL AND event_time IS NOT NULL")
        .join(log.select("seq_no", "ingest_time").distinct(), "seq_no")
        .select(F.date_format("ingest_time", "yyyy-MM-dd").alias("day"),
                ((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 1e6).alias("lag"))
        .distinct()
    )
    for day, rows in clicks.toPandas().groupby("day"):
        lags = np.sort(rows.lag.to_numpy())
        for q, got in ((0.5, report[day].p50_s), (0.99, report[day].p99_s)):
            rank = np.searchsorted(lags, got, side="right") / len(lags)
            assert abs(rank - q) <= 0.01, (day, q, rank)


def test_empty_inputs(spark, scratch):
    from reelstats.sinks.stores import SnapshotTable, stamp_rows

    empty_totals = spark.createDataFrame([], "movie_id int, total_click long")
    assert ranking.global_place(empty_totals, lb.totals_order()).count() == 0
    assert ranking.top_k(empty_totals, lb.totals_order(), 10).count() == 0
    one = spark.createDataFrame([(5, 1)], "movie_id int, total_click long")
    assert [tuple(r) for r in ranking.global_place(one, lb.totals_order()).collect()] == [(5, 1, 1)]
    clicks = spark.createDataFrame([], "seq_no long, movie_id int, event_time timestamp")
    counts = win.windowed_click_counts(clicks)
    assert counts.count() == 0
    snap = SnapshotTable(spark, f"{scratch}/snap")
    snap.replace(stamp_rows(counts, "create_time"))
    assert snap.read().count() == 0 and snap.read().columns[-1] == "create_time"


def test_console_preview(spark, capsys):
    from reelstats.sinks.console import preview

    head = preview(_catalog(spark), 2, ["movie_id"])
    out = capsys.readouterr().out
    assert "struct<movie_id:bigint,title:string,category:string>" in out and "星际 (Star)" in out
    assert [r.movie_id for r in head.collect()] == [101, 101]
