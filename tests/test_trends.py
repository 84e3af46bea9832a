"""Bursts, fading scores, snapshot versions and shared totals: equal for any split, unharmed by replays."""

from __future__ import annotations

import datetime as dt

import pytest

from reelstats import schemas
from reelstats.operators.profile import column_profile
from reelstats.plans.imports import import_exports
from tests.conftest import data_dir

BASE = dt.datetime(2024, 6, 10, 12)


def click(seq: int, minutes: float, movie: str = "7", text: str | None = None) -> tuple:
    at = BASE + dt.timedelta(minutes=minutes)
    return seq, BASE + dt.timedelta(seconds=seq), movie, text or f"{at:%Y/%m/%d %H:%M}"


def test_import_keeps_text_unchanged(spark, scratch):
    # Made-up catalogue lines with everything that CSV has to quote.
    titles = ['A "quoted", title', "two\r\nlines", " spaces ", "back\\slash", "", None, "电影（Film）"]
    lines = [f'{i},{"" if t is None else chr(34) + t.replace(chr(34), chr(34) * 2) + chr(34)},Drama' for i, t in enumerate(titles)]
    path = f"{scratch}/catalog.csv"
    with open(path, "w", encoding="utf-8-sig", newline="") as file:
        file.write("\r\n".join(["movie_id,title,category", *lines, ""]))
    report = {r.column_name: r for r in import_exports(spark, {"movie_catalog": path}, f"{scratch}/tables").collect()}
    stored = spark.read.parquet(f"{scratch}/tables/movie_catalog.parquet")
    assert {r.movie_id: r.title for r in stored.collect()} == dict(enumerate(titles))
    assert (report["title"].row_count, report["title"].filled, report["title"].distinct_values) == (7, 5, 5)
    assert (report["category"].distinct_values, report["movie_id"].data_type) == (1, "bigint")


def test_profile_of_an_empty_table_has_no_rows(spark):
    assert column_profile(spark.createDataFrame([], schemas.TITLES)).count() == 0
