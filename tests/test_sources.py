"""CSV sources with a byte-order mark and CRLF line ends, batch and streaming; SQL views."""

from __future__ import annotations

import datetime as dt
import os

from reelstats import schemas
from reelstats.operators import clicks as ck
from reelstats.sources.files import read_click_log, read_csv, run_sql

BOM = "﻿"


def _write(path: str, lines: list[str], bom: bool = True) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write((BOM if bom else "") + "\r\n".join(lines))


def test_catalogue_csv_inferred_and_declared(spark, scratch):
    # A made-up catalogue file.
    _write(f"{scratch}/movies/movies.csv", [
        "movie_id,title,category", "101,星际穿越 (Interstellar),Sci-Fi", "102,霸王别姬,Drama", "103,x,Sci-Fi",
    ])
    inferred = read_csv(spark, f"{scratch}/movies")
    assert inferred.columns == ["movie_id", "title", "category"]
    assert dict(inferred.dtypes)["movie_id"] == "int"
    declared = read_csv(spark, f"{scratch}/movies", schemas.MOVIE_CATALOG)
    rows = sorted(tuple(r) for r in declared.collect())
    assert rows[0] == (101, "星际穿越 (Interstellar)", "Sci-Fi") and len(rows) == 3
    counts = run_sql(spark, "SELECT category, count(*) AS n FROM movies GROUP BY category", movies=declared)
    assert sorted(tuple(r) for r in counts.collect()) == [("Drama", 1), ("Sci-Fi", 2)]


def _text_log(path: str) -> None:
    # A made-up text click log: every column is text, some of it unreadable.
    _write(path, [
        "seq_no,ingest_time,movie_id,click_time",
        "1,2024-06-01 00:00:01,101,2024/6/1 0:00",
        "2,2024-06-01 00:00:02, 0102 ,2024/06/01 00:00",
        "2,2024-06-01 00:00:02, 0102 ,2024/06/01 00:00",
        "3,2024-06-01 00:00:03,n/a,2024/6/1 0:00",
        "4,2024-06-01 00:00:04,101,junk",
    ])


def test_text_click_log_batch(spark, scratch):
    _text_log(f"{scratch}/log/part-0.csv")
    raw = read_click_log(spark, f"{scratch}/log", fmt="csv")
    assert raw.schema == schemas.CLICK_LOG
    first = raw.where("seq_no = 1").first()
    assert first.ingest_time == dt.datetime(2024, 6, 1, 0, 0, 1)
    got = {r.movie_id: r.increment for r in ck.click_increments(ck.normalize_clicks(raw)).collect()}
    assert got == {101: 2, 102: 1}
