"""Id, click-time, float-text and label expressions."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from reelstats.functions import display_label, float_text, parse_click_time, parse_movie_id, time_text_or_dash
from reelstats.functions.ids import valid_id
from reelstats.operators.windows import windowed_click_counts
from reelstats.session import prepare


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_movie_id_text(spark):
    cases = {
        "101": 101, " 101 ": 101, "00101": 101, "000": 0, "2147483647": 2147483647,
        "2147483648": None, "00002147483647": 2147483647, "9999999999999": None,
        "１０１": None, "12a": None, "": None, " ": None, "-1": None, "+1": None, "1 2": None,
        "n/a": None, "abc": None, "0" * 30 + "7": 7, None: None,
    }
    df = _one_column(spark, list(cases)).select("v", parse_movie_id("v").alias("id"))
    got = {r.v: r.id for r in df.collect()}
    assert got == cases


def test_click_time_text(spark):
    t = dt.datetime(2023, 3, 9, 8, 15)
    cases = {
        "2023/3/9 8:15": t, "2023/03/09 08:15": t, "2023/2/30 8:15": None, "junk": None,
        "2024/6/31 10:00": None, "2024/2/29 23:59": dt.datetime(2024, 2, 29, 23, 59),
        "2024/6/8 24:00": None, "2024/6/8 9:60": None, "2024/6/8 9:5": None, "2024/6/8 9:05:00": None,
        " 2024/6/8 9:05": None, "2024/6/8 9:05 ": None, "2024-06-08 09:05": None, "12/6/2024 10:00": None,
        "2024/006/8 9:05": None, "02024/6/8 9:05": None, "null": None, "": None, None: None,
    }
    df = _one_column(spark, list(cases)).select("v", parse_click_time("v").alias("t"))
    got = {r.v: r.t for r in df.collect()}
    assert got == cases


def test_parse_is_utc_whatever_the_host_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    prepare(spark)
    clicks = spark.createDataFrame([(1, dt.datetime(2024, 6, 8, 9, 5))], "movie_id int, event_time timestamp")
    rows = windowed_click_counts(clicks).orderBy("window_start").collect()
    assert [(r.window_start, r.window_end) for r in rows] == [
        ("2024-06-08 09:04:55", "2024-06-08 09:05:05"),
        ("2024-06-08 09:05:00", "2024-06-08 09:05:10"),
    ]
    parsed = _one_column(spark, ["2024/6/8 9:05"]).select(F.unix_timestamp(parse_click_time("v")).alias("s"))
    assert parsed.first().s == int(dt.datetime(2024, 6, 8, 9, 5, tzinfo=dt.timezone.utc).timestamp())


def test_float_text_is_shortest_round_trip(spark):
    rng = np.random.default_rng(7)
    values = [4.1, 4.0, 4.5, 0.5, -0.25, 1e-4, 1.5e-5, 12345678.0, 10.2, 0.001, 9.99e-4]
    values += [float(np.float32(x)) for x in rng.uniform(-2, 12, 2000)]
    df = _one_column(spark, values, "float").select("v", float_text("v").alias("t"))
    for row in df.collect():
        want = np.format_float_positional(np.float32(row.v), unique=True, trim="0")
        assert row.t == want, (row.v, row.t, want)
        assert "E" not in row.t and "." in row.t


def test_labels_and_missing_time(spark):
    df = spark.createDataFrame(
        [(101, dt.datetime(2024, 5, 1, 3, 4, 5)), (7, None)], "movie_id int, update_time timestamp"
    ).select(display_label("movie_id").alias("label"), time_text_or_dash("update_time").alias("text"))
    assert sorted(tuple(r) for r in df.collect()) == [("电影101", "2024-05-01 03:04:05"), ("电影7", "--")]


def test_valid_training_ids(spark):
    df = _one_column(spark, [0, 1, 2147483647, 2147483648, -3, None], "bigint")
    got = [r.ok for r in df.select(valid_id("v").alias("ok")).collect()]
    assert got == [False, True, True, False, False, False]
