"""Classification of raw JSON feed lines and extraction of their ``body`` text.

A line is a valid record when it is exactly one JSON object whose ``body`` is a string,
number or boolean. Spark's built-in JSON parsers (``parse_json``, ``from_json``,
``get_json_object``) accept trailing content after the first value and re-render numbers,
so alone they cannot tell ``{"body":"a"} x`` from a valid record or give a number "as written".
:func:`plain_text` confirms the usual records, those with a text or boolean body, inside the
JVM. All other lines go to :func:`classify_json_line`, an Arrow-batched pandas UDF around
Python's strict JSON decoder.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions._cols import as_col

# Status values, in the order they are tested.
FEED_STATUSES = ("blank", "bad_json", "not_object", "no_body", "null_body", "nested_body", "valid")

_BLANK_CHARS = " \t\n\r\f\v"


def _reject_constant(name: str) -> None:
    raise ValueError(f"not JSON: {name}")


# Numbers are kept as their literal text so a numeric body is reported as written.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_reject_constant)


# Strings (an unclosed one runs to the end), brackets, and what lies between them.
_PIECES = re.compile(r'"(?:[^"\\]|\\.)*+"|".*|[][{}]|[^][{}"]+', re.DOTALL)


def _without_depth(line: str) -> str:
    """``line`` with every value two or more levels down emptied once it is known to be valid.

    Works through the brackets from the inside out, so any depth is fine; raises ValueError
    where the line isn't JSON.
    """
    levels: list[list[str]] = [[]]
    for piece in _PIECES.findall(line):
        if piece in ("[", "{"):
            levels.append([piece])
        elif piece in ("]", "}") and len(levels) > 1:
            text = "".join(levels.pop()) + piece
            if len(levels) > 1:
                _DECODER.decode(text)
                text = "[]"
            levels[-1].append(text)
        else:
            levels[-1].append(piece)
    if len(levels) > 1:
        raise ValueError("unclosed bracket")
    return "".join(levels[0])


def _utf8_safe(text: str) -> str:
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "replace").decode("utf-8")


def classify_line(line: str | None, field: str = "body") -> tuple[str, str | None]:
    """``(status, text)`` of one raw line; the field's text is set only for valid lines.

    Statuses name the ``body`` field; for another ``field`` they mean the same for it.
    """
    if line is None or not line.strip(_BLANK_CHARS):
        return "blank", None
    try:
        try:
            value = _DECODER.decode(line)
        except RecursionError:
            value = _DECODER.decode(_without_depth(line))
    except ValueError:
        return "bad_json", None
    if not isinstance(value, dict):
        return "not_object", None
    if field not in value:
        return "no_body", None
    body = value[field]
    if body is None:
        return "null_body", None
    if isinstance(body, (dict, list)):
        return "nested_body", None
    if isinstance(body, bool):
        return "valid", "true" if body else "false"
    return "valid", _utf8_safe(body)


_STATUS_BODY = StructType([StructField("status", StringType()), StructField("body", StringType())])


@lru_cache(maxsize=None)
def _classifier(field: str):
    @F.pandas_udf(_STATUS_BODY)
    def classify_batch(lines: pd.Series) -> pd.DataFrame:
        results = [classify_line(x, field) for x in lines]
        return pd.DataFrame(results, columns=["status", "body"])

    return classify_batch


def plain_text(col: str | Column, field: str = "body") -> Column:
    """The text of ``field`` where the line is a valid record that holds a string or boolean
    there; NULL for every other line, valid or not.

    Spark's parser ignores what follows the first value. A line that it accepts both as the
    only element of an array and as the only value of an object is exactly one JSON value,
    since anything after that value would break one of the two.
    """
    line = as_col(col)
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    found = F.try_variant_get(wrapped, f"$.v.{field}", "variant")
    return F.when(F.schema_of_variant(found).isin("STRING", "BOOLEAN") & listed.isNotNull(), found.cast("string"))


def classify_json_line(col: str | Column, field: str = "body") -> Column:
    """Struct ``(status, body)`` for a raw feed line; see :data:`FEED_STATUSES`.

    ``body`` holds the text of ``field`` (the ``body`` field by default) for valid lines.
    """
    return _classifier(field)(as_col(col))
