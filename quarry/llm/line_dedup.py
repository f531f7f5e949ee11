"""Removal of repeated runs of lines.

Every three consecutive lines of a document form a window. A window whose three lines already
occur earlier in the corpus marks those lines as repeated, and overlapping windows merge into
the set of covered lines, so a boilerplate block of any length goes as a whole while a single
line that two documents happen to share stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exprs import let
from quarry.sources.readers import read_table

WINDOW_LINES = 3
#: The most common windows, whose first places every task gets. Of the others, none has more than
#: a thousandth of all places, so none is too much for one task.
COMMON = 1_000


def _window_keys(lines: Column, width: int) -> Column:
    """``(pos, k1, k2)`` of every window with a non-blank line; 128 bits of hash identify it."""

    def window(i: Column) -> Column:
        parts = [F.get(lines, i + k) for k in range(width)]
        return F.struct(
            i.alias("pos"),
            F.xxhash64(*parts).alias("k1"),
            F.xxhash64(F.lit(width), *reversed(parts)).alias("k2"),
            (F.trim(F.concat(*parts)) != "").alias("solid"),
        )

    starts = F.sequence(F.lit(0), F.size(lines) - width)
    return F.when(F.size(lines) >= width, F.filter(F.transform(starts, window), lambda w: w["solid"]))


def _without(lines: Column, starts: Column, width: int) -> Column:
    """``(text, n_lines, n_removed)`` of the lines that no window in ``starts`` covers."""
    covered = F.flatten(F.transform(starts, lambda s: F.sequence(s, s + (width - 1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    return let(
        kept,
        lambda k: F.struct(
            F.array_join(F.transform(k, lambda i: F.get(lines, i)), "\n").alias("text"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(k)).alias("n_removed"),
        ),
    )


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WINDOW_LINES
) -> DataFrame:
    """``(id, text, n_lines, n_removed)`` with every later occurrence of a line window removed.

    The occurrence with the smallest id, then the smallest position, stays. Windows of blank
    lines only don't count, nor do texts of fewer than ``width`` lines. A NULL text stays NULL
    with 0 lines. Rows with a NULL id are returned unchanged. Different texts with one id are
    documents of their own, in the order of their hashes; rows that repeat both id and text count
    as one document, so they lose the same lines.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("doc"), F.col(text_col).alias("body"))
    lines = F.split("body", "\n")
    windows = rows.where("doc.id IS NOT NULL").select("doc", F.inline(let(lines, lambda x: _window_keys(x, width)))).select(
        "k1", "k2", F.struct("doc", "pos").alias("at")
    )
    firsts = windows.groupBy("k1", "k2").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    common = firsts.orderBy(F.desc("n"), "k1", "k2").limit(COMMON).select("k1", "k2", F.col("first").alias("known"))
    # Rows of a common window need no partner any more; a key of their own spreads them over the tasks.
    spread = F.when(F.col("known").isNull(), F.col("k1")).otherwise(F.xxhash64("at"))
    windows = windows.join(F.broadcast(common), ["k1", "k2"], "left").withColumn("k1", spread)
    later = windows.join(firsts.drop("n"), ["k1", "k2"], "left").where(F.col("at") > F.coalesce("known", "first"))
    # One document's own window positions: never more than its lines.
    covered = later.groupBy(F.col("at.doc").alias("doc")).agg(F.collect_set("at.pos").alias("starts"))

    untouched = F.struct(
        F.col("body").alias("text"),
        F.when(F.col("body").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.lit(0).alias("n_removed"),
    )
    cut = F.when(F.col("starts").isNull(), untouched).otherwise(let(lines, lambda x: _without(x, F.col("starts"), width)))
    return (
        rows.join(covered, "doc", "left")
        .select("doc.id", F.inline(F.array(cut)))
        .select(
            F.col("id").alias(id_col),
            F.col("text").alias(text_col),
            F.col("n_lines").cast("long"),
            F.col("n_removed").cast("long"),
        )
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` without the lines that repeat an earlier three-line window."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
