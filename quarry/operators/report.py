"""Sectioned text reports: titled sections of result lines written as one ordered file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.sinks import write_single_text


def report_lines(df: DataFrame, line: Column, key: Column | None = None, sub: Column | None = None) -> DataFrame:
    """``(key, sub, line)`` rows for one section; ``key`` then ``sub`` order the lines inside
    the section (for example a line number and a position on that line)."""
    k = key if key is not None else F.lit(0)
    j = sub if sub is not None else F.lit(0)
    return df.select(k.cast("long").alias("key"), j.cast("long").alias("sub"), line.cast("string").alias("line"))


def sectioned_report(
    spark: SparkSession,
    sections: Sequence[tuple[Sequence[str], DataFrame | None]],
) -> DataFrame:
    """Concatenate titled sections into ``(section, part, key, sub, line)`` rows.

    Each section is a list of literal title lines followed by an optional DataFrame of
    ``(key, sub, line)`` rows from :func:`report_lines`. Titles sort before their section's
    lines and sections keep their order, so one global sort on ``(section, part, key, sub)``
    reproduces the report without relying on any shuffle keeping its input order.
    """
    frames: list[DataFrame] = []
    for s, (titles, body) in enumerate(sections):
        if titles:
            rows = [(s, 0, i, 0, t) for i, t in enumerate(titles)]
            frames.append(spark.createDataFrame(rows, "section int, part int, key long, sub long, line string"))
        if body is not None:
            frames.append(
                body.select(
                    F.lit(s).alias("section"),
                    F.lit(1).alias("part"),
                    F.col("key").cast("long").alias("key"),
                    F.col("sub").cast("long").alias("sub"),
                    F.col("line").cast("string").alias("line"),
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_report(report: DataFrame, path: str) -> None:
    """Replace ``path`` with the report as one text file, lines in report order."""
    write_single_text(report, path, ["section", "part", "key", "sub", "line"])
