"""Counting and ranking.

Counts use ``groupBy().agg()``, which aggregates partially in every map task before the
shuffle, so a hot key (one author writing a large share of the posts, one actor in a tenth
of the events) costs one partial row per task, not a skewed reducer. A limit placed directly
after a sort plans as ``TakeOrderedAndProject``: each task keeps its own top ``n`` and only
those rows meet in the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def count_by(df: DataFrame, keys: Sequence[str | Column], count_name: str = "count") -> DataFrame:
    """Rows per distinct key (NULL keys form their own group)."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(count_name))


def count_top(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    count_name: str = "count",
) -> DataFrame:
    """The ``n`` most frequent key values with their counts.

    Ties on the count are broken by the key columns ascending with NULL last, so the
    returned set is unique.
    """
    counts = count_by(df, keys, count_name)
    order = [F.col(count_name).desc()] + [F.col(k).asc_nulls_last() for k in keys]
    return counts.orderBy(*order).limit(n)


def take_ordered(df: DataFrame, order: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k, not a full sort)."""
    return df.orderBy(*_cols(order)).limit(n)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered 1..n in ``rank_name``.

    The ``row_number() <= n`` filter lets Spark insert a partial group limit before the
    shuffle, so a hot group sends at most ``n`` rows per task to its reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
