"""Column expressions: tokenising, hashtag and bigram extraction, integer-line parsing,
JSON line classification, time parsing, keyed splits and report formatting."""

from quarry.functions.formatting import bracket_list, float_text, format_lines
from quarry.functions.jsonlines import FEED_STATUSES, classify_json_line
from quarry.functions.keyed import key_fraction
from quarry.functions.numbers import (
    parse_int_array,
    row_distinct,
    row_max,
    row_min,
    row_sum,
    row_sum_multiples,
)
from quarry.functions.text import body_hashtags, char_bigrams, split_tokens
from quarry.functions.times import parse_posted_time

__all__ = [
    "bracket_list",
    "float_text",
    "format_lines",
    "FEED_STATUSES",
    "classify_json_line",
    "key_fraction",
    "parse_int_array",
    "row_distinct",
    "row_max",
    "row_min",
    "row_sum",
    "row_sum_multiples",
    "body_hashtags",
    "char_bigrams",
    "split_tokens",
    "parse_posted_time",
]
