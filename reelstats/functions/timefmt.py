"""Click-time parsing and window-bound text.

Click times are UTC text ``year/month/day hour:minute``: a four-digit year,
one or two digits for month, day and hour and two for the minute. Padded and
unpadded forms are the same time. The shape is checked with a regular
expression first so that the lenient number widths of the datetime parser
(``2024/006/8``) are rejected; the parser itself rejects impossible dates
and out-of-range hours or minutes. Invalid text gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK_TIME_FORMAT = "yyyy/M/d H:mm"
CLICK_TIME_SHAPE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}$"
WINDOW_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_click_time(text: Column | str, fmt: str = CLICK_TIME_FORMAT,
                     shape: str | None = CLICK_TIME_SHAPE) -> Column:
    """Click-time text to a timestamp (session time zone, which is UTC)."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(text, F.lit(fmt))
    if shape is None:
        return parsed
    return F.when(text.rlike(shape), parsed)


def window_text(ts: Column | str) -> Column:
    """A window bound as ``yyyy-MM-dd HH:mm:ss`` text."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, WINDOW_TEXT_FORMAT)
