"""Text encodings used by the stores and the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.timefmt import WINDOW_TEXT_FORMAT

# The dashboard labels a movie as this prefix ("movie") followed by its id.
LABEL_PREFIX = "电影"
# Shown where a stored total has never been given an update time.
MISSING_TIME_TEXT = "--"

_EXPONENT = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def float_text(value: Column | str) -> Column:
    """A 32-bit float as the shortest decimal text that reads back equal.

    Spark's cast already gives the shortest digits, with at least one digit
    after the point, but switches to exponent form below 1e-3 and from 1e7
    on; those are rewritten as plain decimals from the same digits.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("float").cast("string")
    sign = F.regexp_extract(text, _EXPONENT, 1)
    lead = F.regexp_extract(text, _EXPONENT, 2)
    frac = F.regexp_extract(text, _EXPONENT, 3)
    exp = F.regexp_extract(text, _EXPONENT, 4).cast("int")
    frac_digits = F.when(frac == "0", F.lit("")).otherwise(frac)
    digits = F.concat(lead, frac_digits)
    n_frac = F.length(frac_digits)
    # Negative exponent: 0.000ddd
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    # Positive exponent: ddd000.0, or dd.dd when digits run past the point.
    large_whole = F.concat(sign, digits, F.repeat(F.lit("0"), F.greatest(exp - n_frac, F.lit(0))),
                           F.lit(".0"))
    large_split = F.concat(sign, F.substring(digits, F.lit(1), exp + 1), F.lit("."),
                           F.substring(digits, exp + 2, F.lit(64)))
    large = F.when(n_frac <= exp, large_whole).otherwise(large_split)
    is_exp = text.rlike(_EXPONENT)
    return F.when(~is_exp, text).when(exp < 0, small).otherwise(large)


def display_label(movie_id: Column | str, prefix: str = LABEL_PREFIX) -> Column:
    movie_id = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    return F.concat(F.lit(prefix), movie_id.cast("string"))


def time_text_or_dash(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.date_format(ts, WINDOW_TEXT_FORMAT), F.lit(MISSING_TIME_TEXT))
