from __future__ import annotations

from pyspark.sql import DataFrame


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL (or NaN) in any column; repeated rows stay repeated."""
    return df.na.drop(how="any")
