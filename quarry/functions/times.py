"""Posting-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col

# Exact shape of a posting time: ISO-8601 with milliseconds and a literal UTC designator.
POSTED_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
POSTED_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def parse_posted_time(col: str | Column) -> Column:
    """UTC instant of a ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text; anything else (or a date that
    does not exist) gives NULL. The result does not depend on the session time zone because
    the zone designator is parsed, not assumed."""
    c = as_col(col)
    return F.when(
        c.rlike(POSTED_TIME_SHAPE),
        F.try_to_timestamp(c, F.lit(POSTED_TIME_PATTERN)),
    )
