"""Mixing of sources to target weights by Pareto order sampling.

A source whose target is r times its size takes every document floor(r) times for certain. The
rest of the target is a sample without replacement: each document draws random odds, these are
divided by its inclusion odds, and documents are taken from the smallest quotient on until the
words are reached. Random numbers come from the ids, so reruns agree.

Sources are never sorted whole: quotients are first counted in bins, which shows the one bin of
a source in which its sample ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.exprs import WORD_PATTERN
from quarry.session import stored, work_folder
from quarry.sources.readers import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
BINS = 1024


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    The sources, in code-point order with NULL last, weigh ``weights`` in turn and share
    ``share`` times all sizes. No target exceeds ``most`` times its source's size; what it would
    exceed is shared out among the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row a source
    turn = (F.row_number().over(order) - 1) % len(weights)
    by_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("most", F.col("source_size") * float(most))
    )
    # Sources reach their ceilings in the order of ceiling by weight. With i of them there, the
    # others get (budget - their ceilings) / (the others' weights) a unit, which is largest for
    # the right i.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = F.sum("most").over(filling) - F.col("most")
    left = F.sum("weight").over(every) - F.sum("weight").over(filling) + F.col("weight")
    unit = (F.sum("source_size").over(every) * share - before) / left
    return by_source.withColumn("unit", unit).select(
        "source", "source_size", F.least("most", F.max("unit").over(every) * F.col("weight")).alias("target")
    )


def pareto_copies(sizes: DataFrame, targets: DataFrame, seed: int = 11, bins: int = BINS) -> DataFrame:
    """``sizes`` (``id``, ``source``, ``size``, ``draw``, ``preference``) with ``source_size``,
    ``target`` and ``copies``, how often the mix holds the document.

    A document's random odds follow from ``draw``, and ``preference`` multiplies its inclusion
    odds. A source's words end within half a document of its target. Texts without words count 0
    and may be taken at no cost.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("draw", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    ratio = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    share = F.col("ratio") - F.floor("ratio")
    quotient = F.col("u") / (1 - F.col("u")) / (F.greatest(share / (1 - share), F.lit(1e-12)) * F.col("preference"))
    keyed = (
        sizes.join(targets.withColumnRenamed("source", "source_"), F.col("source").eqNullSafe(F.col("source_")))
        .drop("source_")
        .withColumns({"u": uniform, "ratio": ratio})
        .withColumn("place", quotient / (1 + quotient))
        .withColumn("bin", F.least(F.floor(F.col("place") * bins), F.lit(bins - 1)).cast("int"))
        .withColumn("source_key", F.concat(F.col("source").isNull().cast("string"), F.coalesce("source", F.lit(""))))
    )
    by_bin = keyed.groupBy("source_key", "bin").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source_key").orderBy("bin")  # at most ``bins`` rows a source
    start = F.sum("words").over(running) - F.col("words")
    binned = keyed.join(by_bin.select("source_key", "bin", "words", start.alias("start")), ["source_key", "bin"])
    # A bin that ends before the sample does is taken whole, one that starts after it not at all.
    # Only the rows of the bin in between have to be put in order.
    wanted = share * F.col("source_size")
    between = (F.col("start") <= wanted) & (F.col("start") + F.col("words") > wanted)
    settled = binned.where(~between).withColumn("sampled", F.col("start") + F.col("words") <= wanted)
    inner = Window.partitionBy("source_key", "bin").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.sum("size").over(inner) - F.col("size") / 2
    decided = settled.union(binned.where(between).withColumn("sampled", middle <= wanted))
    extra = F.when(F.col("sampled") & (share > 0), 1).otherwise(0)
    return decided.select(*sizes.columns, "source_size", "target", (F.floor("ratio") + extra).cast("long").alias("copies"))


def mix_sources(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", draw_cols: tuple[str, ...] = ()
) -> DataFrame:
    """``(id, source, size, draw, preference, source_size, target, copies)`` of every document, where
    the size is its number of words (0 for a NULL text). Longer texts have better inclusion
    odds, by the logarithm of their size. The random odds follow from the values of ``draw_cols``
    (the id, if there are none). ``folder`` is a new folder for the table of sizes."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(*(draw_cols or [id_col])).alias("draw"))
    sizes = stored(sizes, folder, "sizes").withColumn("preference", F.log2(F.col("size") + 2))
    return pareto_copies(sizes, source_targets(sizes))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: the words that the mix takes from every
    document, repeats counted."""
    mixed = mix_sources(read_table(spark, folder, "documents"), work_folder(spark, "mixing"))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
