"""Seeded, partition-independent row splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col


def key_fraction(seed: int, *keys: str | Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the key values.

    It is the first 8 hex digits of ``md5('seed:k1:k2:...')`` read as an unsigned integer and
    divided by 2^32; a NULL key counts as empty text. Unlike ``randomSplit`` the result
    does not depend on partitioning, row order or retries, so identical rows always land in
    the same part and a lost task recomputes the same split.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(as_col(k).cast("string"), F.lit("")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
