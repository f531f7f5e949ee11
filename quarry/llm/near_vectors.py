"""Near copies of vectors: spherical k-means cells and blocked cosine products.

Equal vectors form one class first. Spherical k-means, fitted on a bounded sample, assigns
every class to its nearest cell and a few next-nearest ones, since two close vectors may lie on
either side of a border. Within a cell, classes are dealt into blocks, and each pair of blocks
is one matrix product, so a crowded cell is many tasks and never one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.row_keys import ids_repeat, named_by_id, with_row_keys
from quarry.session import stored, work_folder
from quarry.sources.readers import read_table

#: Vectors that k-means sees, at most; all vectors are assigned to the cells it finds.
SAMPLE = 20_000
MOST_CELLS = 1_000
CELLS_PER_VECTOR = 4
BLOCK = 1_000


def _usable(v: Column) -> Column:
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & fine & F.exists(v, lambda x: x != 0)


def fit_cells(vectors: DataFrame, cells: int, seed: int = 5) -> np.ndarray:
    """Unit centres of ``cells`` spherical k-means cells of the ``vector`` column."""
    sample = vectors.orderBy(F.xxhash64("vector"), "id").limit(SAMPLE).select(array_to_vector("vector").alias("features"))
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=8, seed=seed).fit(sample.persist())
    sample.unpersist()
    centres = np.array(model.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1) if batch.num_rows else flat.reshape(0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _assign(centres: np.ndarray, near: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near_by = min(near, len(centres))
        for batch in batches:
            if not batch.num_rows:
                continue
            close = np.argpartition(-(_unit(_rows(batch)) @ centres.T), near_by - 1, axis=1)[:, :near_by]
            ends = np.arange(0, close.size + 1, near_by, dtype=np.int32)
            cells = pa.ListArray.from_arrays(ends, np.sort(close, axis=1).astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cells"])

    return run


def _compare(least: float):
    """Links among the rows of one pair of blocks of a cell: per row, how many other vectors it
    is linked to, and the smallest id it reaches here. Two rows that meet in several cells count
    in the first of them."""

    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        cell, low, high = key
        rows = rows.sort_values("id", ignore_index=True)
        vectors = _unit(np.stack(rows["vector"].to_numpy()).astype(np.float64))
        cells, block = np.stack(rows["cells"].to_numpy()), rows["block"].to_numpy()
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= least, 1))
        if low != high:
            a, b = a[block[a] != block[b]], b[block[a] != block[b]]
        both = (cells[a][:, :, None] == cells[b][:, None, :]).any(axis=2)
        first = np.where(both, cells[a], np.iinfo(np.int32).max).min(axis=1) == cell
        a, b = a[first], b[first]
        copies, links, reach = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while True:
            before = reach.copy()
            np.minimum.at(reach, b, reach[a])
            np.minimum.at(reach, a, reach[b])
            reach = reach[reach]
            if (reach == before).all():
                break
        ids, some = rows["id"].to_numpy(), links > 0
        return pd.DataFrame({"a": ids[some], "b": ids[reach][some], "n": links[some]})

    return run


def near_vectors(
    vectors: DataFrame, folder: str, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` of every row.

    Vectors with a cosine of at least ``least`` are linked; a component's smallest id is kept.
    A vector that is NULL, zero, or holds NULL or non-finite parts links with nothing. Vectors
    shorter than the longest count as padded with zeros. Rows with a NULL id link with nothing.
    Rows that share an id are vectors of their own: one of them at most is kept of a component.
    ``folder`` is a new shared folder for intermediate tables.
    """
    if ids_repeat(vectors, id_col):
        keyed = with_row_keys(vectors, folder, id_col, vector_col)
        found = near_vectors(keyed, f"{folder}/keyed", least, "row_key", "content")
        return named_by_id(found, keyed, id_col, "component_id")
    value = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("vector"))
    rows = rows.withColumn("vector", F.when(F.col("id").isNotNull() & _usable(F.col("vector")), F.col("vector")))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), max(width, 1))), 1, max(width, 1))
    rows = stored(rows.withColumn("vector", padded), folder, "vectors")
    heads = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    heads = stored(heads, folder, "classes")
    n = heads.count()
    if not n:
        return vectors.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))

    centres = fit_cells(heads, max(2, min(MOST_CELLS, math.isqrt(n)))) if n > 2 else np.ones((1, width))
    placed = heads.mapInArrow(_assign(centres, CELLS_PER_VECTOR), "vector array<double>, id long, copies long, cells array<int>")
    placed = stored(placed, folder, "placed")
    in_cells = placed.withColumn("cell", F.explode("cells"))
    blocks = in_cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = in_cells.join(F.broadcast(blocks), "cell")  # one row a cell, at most MOST_CELLS
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    dealt = dealt.select("id", "vector", "copies", "cells", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = dealt.groupBy("cell", "low", "high").applyInPandas(_compare(least), "a long, b long, n long")
    found = stored(found, folder, "links")

    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
    parts = connected_components(found.select("a", "b"), f"{folder}/parts")
    classes = heads.join(counts, "id", "left").join(parts, "id", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    component = F.coalesce("component_id", "id")
    return rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in ``embeddings``, at a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"), work_folder(spark, "near-vectors"))
