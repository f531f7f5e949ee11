"""Integer-line expressions: parsing and per-line array reductions in 64-bit arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col


def parse_int_array(col: str | Column) -> Column:
    """A line of single-space-separated integers as ``array<bigint>``.

    A token that is not an integer fails the query, whatever the ANSI setting; white space
    within a token counts too, although a cast would trim it.
    """
    return F.transform(
        F.split(as_col(col), " "),
        lambda t: F.coalesce(
            F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint")),
            F.raise_error(F.concat(F.lit("not an integer token: '"), t, F.lit("'"))).cast("bigint"),
        ),
    )


def row_sum(nums: str | Column) -> Column:
    """Sum of an integer array in 64 bits; 0 for an empty array."""
    return F.aggregate(as_col(nums), F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def row_sum_multiples(nums: str | Column, k: int = 5) -> Column:
    """Sum of the elements divisible by ``k`` (negatives included); 0 when there are none."""
    return F.aggregate(
        F.filter(as_col(nums), lambda x: x % k == 0),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )


def row_max(nums: str | Column) -> Column:
    return F.array_max(as_col(nums))


def row_min(nums: str | Column) -> Column:
    return F.array_min(as_col(nums))


def row_distinct(nums: str | Column) -> Column:
    """The elements without repeats, in first-seen order."""
    return F.array_distinct(as_col(nums))
