"""Preparation of a training corpus from the ``documents`` table, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents that hold
benchmark items go, the sources are mixed to target weights, and the mix is dealt into shards.
Each stage works on all that the one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_leaks
from quarry.llm.mixing import mix_sources
from quarry.llm.near_documents import near_copies
from quarry.llm.sharding import assign_shards
from quarry.llm.toxicity import drop_toxic, fit_toxicity
from quarry.session import discard, stored, work_area, work_folder
from quarry.sources.readers import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without toxic ones, judged by a model of the labelled documents."""
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model)


def _keyed(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique key, stored so that it stays the same, and the key column's new name:
    ids may be NULL or repeat."""
    key = "_row"
    while key in docs.columns:
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), work_folder(spark, "rows"), "keyed"), key


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of each group whose sets of 5-word shingles have a
    similarity of 0.8 or more. A NULL id comes last; of equal ids, one row stays."""
    rows, key = _keyed(spark, docs)
    folder = work_folder(spark, "near-documents")
    groups = stored(near_copies(rows, folder, words=5, percent=80, id_col=key), folder, "groups")
    # A group is named after its smallest row key; where another row comes first, they swap.
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("hash"), F.col(key).alias("first"))
    swapped = groups.select(key, "component_id").join(rows.select(key, "doc_id", "text"), key).groupBy("component_id")
    swapped = swapped.agg(F.min(order)["first"].alias(key)).where(F.col(key) != F.col("component_id"))
    copies = groups.where("NOT kept").select(key).join(swapped, key, "left_anti")
    copies = copies.union(swapped.select("component_id"))
    return rows.join(copies, key, "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that hold an item of ``benchmark``, edited or not."""
    rows, key = _keyed(spark, docs)
    leaks = find_leaks(rows, read_table(spark, sf_dir, "benchmark"), work_folder(spark, "leaks"), id_col=key)
    return rows.join(leaks.select(key).distinct(), key, "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each row as often as the source mix takes it: never, once or twice. The draw follows from id
    and text, so the same rows give the same mix however they are partitioned."""
    rows, key = _keyed(spark, docs)
    mixed = mix_sources(rows, work_folder(spark, "mixing"), id_col=key, draw_cols=("doc_id", "text"))
    copies = mixed.select(F.col("id").alias(key), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias(f"{key}copy"))
    return rows.join(copies, key).select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with ``shard`` (0 to 15) and ``slot`` within it."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of the folder ``sf_dir``; returns what the last one does. Only
    that result stays in the shared folder."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        folder = work_folder(spark, name)
        with work_area(spark, "stage"):
            docs = stored(stage(spark, docs, sf_dir), folder, "documents")
        if before:
            discard(spark, before)
        before = folder
    return docs
