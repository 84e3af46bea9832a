"""Column expressions shared by the operators."""

from reelstats.functions.ids import INT32_MAX, parse_movie_id, valid_id
from reelstats.functions.timefmt import (
    CLICK_TIME_FORMAT,
    WINDOW_TEXT_FORMAT,
    parse_click_time,
    window_text,
)
from reelstats.functions.text import display_label, float_text, time_text_or_dash

__all__ = [
    "INT32_MAX",
    "parse_movie_id",
    "valid_id",
    "CLICK_TIME_FORMAT",
    "WINDOW_TEXT_FORMAT",
    "parse_click_time",
    "window_text",
    "display_label",
    "float_text",
    "time_text_or_dash",
]
