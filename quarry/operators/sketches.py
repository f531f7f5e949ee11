"""Approximate aggregates for inputs too large to count exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Relative standard deviation of the sketch: 2^13 registers, a true error of about 1.2%, so
# an estimate more than 5% off is a four-sigma event. Halving it doubles the registers that
# every task ships and merges.
DEFAULT_RSD = 0.0125


def approx_distinct(df: DataFrame, col: str | Column, name: str, rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct non-NULL values of ``col``.

    Each task builds a fixed-size sketch and only sketches are merged, so memory does not
    grow with the data. The sketch hashes values deterministically, so the same input gives
    the same estimate on every run. ``rsd`` is the relative standard deviation.
    """
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.approx_count_distinct(c, rsd).cast("double").alias(name))
