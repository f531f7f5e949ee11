"""Parallelism guards for per-row heavy work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` partitions (default: the cluster's
    default parallelism), but only when it has fewer.

    A large input already arrives in many file splits and passes through untouched; a small
    source that is read as one split (one file with one row group, one arriving feed file)
    would otherwise run expensive per-row work such as JSON parsing or bigram hashing in a
    single task.

    Apply it to a freshly read input: asking a plan that contains a shuffle for its partition
    count makes adaptive execution run that shuffle ahead of the real job.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # A remote (Spark Connect) session exposes no partition count; leave the plan as is.
        return df
    if current >= target:
        return df
    return df.repartition(target)
