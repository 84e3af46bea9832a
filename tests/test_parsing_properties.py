"""Id and click-time parsing against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstats.functions import parse_click_time, parse_movie_id

SPACES = " \t\n\r\f\v"


def expected_id(text):
    if text is None:
        return None
    core = text.strip(SPACES)
    if core and core.isascii() and core.isdigit() and int(core) <= 2147483647:
        return int(core)
    return None


def expected_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}", text):
        return None
    date, clock = text.split(" ")
    y, m, d = (int(x) for x in date.split("/"))
    h, mi = (int(x) for x in clock.split(":"))
    try:
        return dt.datetime(y, m, d, h, mi)
    except ValueError:
        return None


id_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789 \t1２a-+", max_size=14),
    st.integers(0, 10**12).map(str).map(lambda s: " " * (len(s) % 3) + "0" * (len(s) % 4) + s),
)

time_text = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, h, mi, pad, sep: (
            f"{y}/{m:0{pad}d}/{d:0{pad}d}{sep}{h:0{pad}d}:{mi:02d}"
        ),
        st.integers(1999, 2031), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.sampled_from([1, 2, 3]), st.sampled_from([" ", " ", "  ", "T"]),
    ),
    st.text(alphabet="0123456789/: ", max_size=17),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(id_text, min_size=1, max_size=300))
def test_movie_ids(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.id for r in df.select("i", parse_movie_id("t").alias("id")).collect()}
    assert got == {i: expected_id(t) for i, t in enumerate(texts)}


@SETTINGS
@given(st.lists(time_text, min_size=1, max_size=300))
def test_click_times(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_click_time("t").alias("ts")).collect()}
    assert got == {i: expected_time(t) for i, t in enumerate(texts)}
