"""The tidy catalogue, on lines made up for the test and against plain Python on the stored one."""

from __future__ import annotations

import re
import unicodedata

from reelstats.plans.catalog import clean_catalog
from reelstats.tables import read_table
from tests.conftest import data_dir

LINES = [
    (1, "　Heat （ Hitze) (1995) ", "Sci‑Fi | sci-fi||Drama "),
    (1, "　Heat （ Hitze) (1995) ", "Sci‑Fi | sci-fi||Drama "),
    (2, " \t", None),
    (3, "Up ()", " | "),
    (4, "Open (end", "Crime|Drama"),
    (5, None, ""),
]


def tidy(title: str | None, category: str | None) -> tuple:
    title = (title or "").strip()
    other = re.search(r"[(（]([^)）]*)[)）]", title)
    dashes = lambda text: "".join("-" if unicodedata.category(x) == "Pd" else x for x in text)
    genres = dict.fromkeys(dashes(part.strip().lower()) for part in (category or "").split("|"))
    return title or None, (other and other[1].strip()) or None, [x for x in genres if x]


def cleaned(lines, folder: str) -> dict:
    rows = clean_catalog(lines, folder).collect()
    assert len({row.movie_id for row in rows}) == len(rows)
    return {row.movie_id: (row.title, row.other_title, row.genres) for row in rows}


def test_titles_second_names_and_genres(spark, scratch):
    lines = spark.createDataFrame(LINES, "movie_id long, title string, category string")
    got = cleaned(lines, scratch + "/made")
    assert got[1] == ("Heat （ Hitze) (1995)", "Hitze", ["sci-fi", "drama"])
    assert got == {movie: tidy(title, category) for movie, title, category in LINES}
    counts = {row.genre: row.movies for row in spark.read.parquet(scratch + "/made/genre_counts").collect()}
    assert counts == {"sci-fi": 1, "drama": 2, "crime": 1}

    stored = read_table(spark, data_dir("odd"), "movie_catalog")
    want = {row.movie_id: tidy(row.title, row.category) for row in stored.collect()}
    assert cleaned(stored, scratch + "/odd") == want
