"""Lookup joins with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side at or below this many rows is shipped to every task; above it the join
# falls back to a shuffle join (with adaptive skew handling).
BROADCAST_ROW_LIMIT = 200_000


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: Column | str | list[str],
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup only when it is small.

    The size is proven, not assumed: the lookup's rows are counted (stopping one past the
    limit) before the plan is built. A broadcast join never shuffles the large side, so a
    hot key in it costs nothing extra; a lookup too large to broadcast is joined by shuffle
    instead, where adaptive execution splits skewed partitions.
    """
    rows = lookup.limit(max_broadcast_rows + 1).count()
    side = F.broadcast(lookup) if rows <= max_broadcast_rows else lookup
    return big.join(side, on, how)
