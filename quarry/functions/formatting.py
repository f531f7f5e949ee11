"""Text renderings used by the printed reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions._cols import as_col


def float_text(col: str | Column) -> Column:
    """A double printed as a 32-bit float, the spelling of the frequency report."""
    return as_col(col).cast("float").cast("string")


def bracket_list(col: str | Column) -> Column:
    """``[a,b,c]`` rendering of an array of strings."""
    return F.concat(F.lit("["), F.array_join(as_col(col), ","), F.lit("]"))


def format_lines(df: DataFrame, template: str, *cols: str | Column, name: str = "line") -> DataFrame:
    """One ``printf``-style text line per row, e.g. ``format_lines(df, "(%s,%d,%s) ", ...)``."""
    return df.select(F.format_string(template, *[as_col(c) for c in cols]).alias(name))
