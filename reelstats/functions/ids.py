"""Movie and user id parsing.

Click records carry the movie id as text. A valid id is ASCII digits with
optional surrounding white space and leading zeros, at most 2147483647 so it
fits the 32-bit ids the rest of the system (and ALS) uses. Anything else -
letters, signs, full-width digits, empty text, overlong numbers - is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2147483647

# Digits surrounded by optional white space.
_ID_TEXT = r"^\s*([0-9]+)\s*$"


def parse_movie_id(text: Column | str) -> Column:
    """Id text to int, or null when the text is not a valid id.

    One regular expression extracts the digits; ``try_cast`` to a 64-bit
    integer reads leading zeros and gives null for empty or overlong text.
    """
    text = F.col(text) if isinstance(text, str) else text
    value = F.regexp_extract(text, _ID_TEXT, 1).try_cast("long")
    return F.when(value <= F.lit(INT32_MAX), value.cast("int"))


def valid_id(value: Column | str) -> Column:
    """True for a numeric id in 1..2147483647 (the ids training accepts)."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & value.between(1, INT32_MAX)
