"""Near copies of documents through an LSH forest over MinHash signatures.

Texts with equal shingle sets form one class from the start, so exact copies cost nothing more.
Every class has one place in each of several sorted signature orders (the trees). Classes that
share a prefix there lie in one region, where

1. each class is compared with its neighbours in the order, those with the longest common
   prefix, however deep the region goes, and with the region's most central class;
2. classes still unconnected are compared with every class of the region that they aren't
   connected to. A parity bitmap of each set bounds from below how many shingles two sets don't
   share, so that pairs which can't reach the threshold are never built.

Every link is confirmed on the full shingle sets. Links between classes that share a region
are therefore never lost; two texts at the threshold share none of the 20 regions with a
probability under one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.row_keys import ids_repeat, named_by_id, with_row_keys
from quarry.llm.words import mix, shingles, split_words, text_pieces
from quarry.session import stored, work_folder
from quarry.sources.readers import read_table

TREES = 20
#: Signature values that make up a region; the next eight order it.
PREFIX = 3
DEEPER = 8
#: 64-bit words of a set's parity bitmap.
PARITY = 16

_SKETCH = "id long, n long, f1 long, f2 long, regions array<long>, orders array<long>"


def _signature(items: np.ndarray, factors: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(items), 2048):
        np.minimum(low, (items[a : a + 2048, None] * factors).min(axis=0), out=low)
    return mix(low)


def _sketches(words: int, trees: int):
    """A function over Arrow batches: each document's set size, set fingerprint and places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.Generator(np.random.PCG64(7))
        factors = rng.integers(1, 1 << 63, trees * PREFIX, dtype=np.uint64) | np.uint64(1)
        # The tree's own values, then those of the trees after it.
        after = (np.arange(trees)[:, None] * PREFIX + PREFIX + np.arange(DEEPER)) % len(factors)
        shifts = np.arange(8 * DEEPER - 8, -1, -8, dtype=np.uint64)
        salt = mix(np.arange(1, trees + 1, dtype=np.uint64))
        for batch in text_pieces(batches, "text"):
            found = split_words(batch.column("text"), lower=True)
            size, f1, f2 = (np.zeros(batch.num_rows, np.uint64) for _ in range(3))
            regions, orders = (np.zeros((batch.num_rows, trees), np.uint64) for _ in range(2))
            for i in np.flatnonzero(np.diff(found.first)):
                items = shingles(found.hashes[found.first[i] : found.first[i + 1]], words)
                size[i], f1[i], f2[i] = len(items), items.sum(), mix(items ^ salt[0]).sum()
                values = _signature(items, factors)
                own = values.reshape(trees, PREFIX)
                for k in range(PREFIX):
                    regions[i] = mix(regions[i] + own[:, k] + salt)
                orders[i] = ((values[after] >> np.uint64(57)) << shifts).sum(axis=1)
            ends = np.arange(0, batch.num_rows * trees + 1, trees, dtype=np.int32)
            flat = [pa.ListArray.from_arrays(ends, x.view(np.int64).ravel()) for x in (regions, orders)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x.view(np.int64)) for x in (size, f1, f2)), *flat],
                names=["id", "n", "f1", "f2", "regions", "orders"],
            )

    return run


def _parity(items: np.ndarray) -> np.ndarray:
    """A bit for each of 64 * PARITY buckets: whether it holds an odd number of ``items``."""
    held = np.bincount((items % np.uint64(64 * PARITY)).astype(np.int64), minlength=64 * PARITY)
    return np.packbits((held & 1).astype(np.uint8)).view(np.uint64)


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            found = split_words(batch.column("text"), lower=True)
            sets = [shingles(found.hashes[a:b], words) for a, b in zip(found.first, found.first[1:])]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            items = pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))
            bits = np.concatenate([_parity(x) for x in sets]).view(np.int64)
            parity = pa.ListArray.from_arrays(np.arange(0, len(bits) + 1, PARITY, dtype=np.int32), bits)
            yield pa.RecordBatch.from_arrays([batch.column("id"), items, parity], names=["id", "items", "parity"])

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of adjacent rows of a region, from rows sorted by region."""
    last_region, last_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        region = np.concatenate([last_region, batch.column("region").to_numpy()])
        ids = np.concatenate([last_id, batch.column("id").to_numpy()])
        same = np.flatnonzero(region[1:] == region[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(ids[same]), pa.array(ids[same + 1])], names=["a", "b"])
        last_region, last_id = region[-1:], ids[-1:]


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` with ``100 * |intersection| >= percent * |union|``."""
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where((100 + percent) * shared >= percent * (F.size("x") + F.size("y")))
        .select("a", "b")
    )


def _may_link(percent: int) -> Column:
    """Whether sets of ``m`` and ``n`` shingles could be linked, judged by their parity bitmaps
    ``p`` and ``q``: each bit in which these differ stands for a shingle of only one set."""
    apart = sum((F.bit_count(F.col("p")[k].bitwiseXOR(F.col("q")[k])) for k in range(PARITY)), F.lit(0))
    both = F.col("m") + F.col("n")
    return (100 + percent) * (both - apart) >= 2 * percent * both


def near_copies(
    docs: DataFrame,
    folder: str,
    words: int = 5,
    percent: int = 80,
    trees: int = TREES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` of every row of ``docs``.

    Two documents are linked if their sets of lower-cased ``words``-word shingles have a
    similarity of at least ``percent`` hundredths; a component holds what links connect, and
    its smallest id is kept. A text of fewer words is one shingle. Texts that are NULL or have
    no words link with nothing. A row with a NULL id takes its text's component, NULL if no
    other row has the text. Rows that share an id are documents of their own: one of them at most
    is kept of a component. ``folder`` is a new shared folder for intermediate tables.
    """
    if ids_repeat(docs, id_col):
        keyed = with_row_keys(docs, folder, id_col, text_col)
        found = near_copies(keyed, f"{folder}/keyed", words, percent, trees, "row_key", "content")
        return named_by_id(found, keyed, id_col, "component_id")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketches(words, trees), _SKETCH), folder, "sketches")
    same = ["f1", "f2", "n"]
    classes = sketches.where("n > 0").groupBy(*same).agg(F.min("id").alias("head")).where("head IS NOT NULL")
    classes = stored(classes, folder, "classes")

    heads = sketches.join(classes.select(F.col("head").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    places = heads.select("id", "n", F.inline(F.arrays_zip(F.col("regions").alias("region"), F.col("orders").alias("place"))))
    crowded = places.groupBy("region").agg(F.count("*").alias("size")).where("size > 1")
    places = stored(places.join(crowded, "region"), folder, "places")
    texts = texts.join(places.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    sets = stored(texts.mapInArrow(_sets(words), "id long, items array<long>, parity array<long>"), folder, "sets")

    central = places.groupBy("id").agg(F.sum("size").alias("centrality"))
    heart = places.join(central, "id").groupBy("region").agg(F.max_by("id", F.struct("centrality", "id")).alias("b"))
    with_heart = places.join(heart, "region").select(F.col("id").alias("a"), "b")
    in_order = places.select("region", "place", "id").repartitionByRange("region", "place", "id")
    in_order = in_order.sortWithinPartitions("region", "place", "id")
    tried = stored(_ordered(in_order.mapInArrow(_neighbours, "a long, b long").union(with_heart)), folder, "pairs-1")
    links = stored(_links(tried, sets, percent), folder, "links-1")
    parts = connected_components(links, f"{folder}/parts-1")

    # In each region, every class outside its largest component meets all classes that it
    # isn't connected to.
    held = places.join(parts, "id", "left").withColumn("part", F.coalesce("component", "id"))
    held = held.select("region", "id", "n", "part")
    counts = held.groupBy("region", "part").agg(F.count("*").alias("size"))
    main = counts.groupBy("region").agg(F.max(F.struct("size", "part")).alias("main"), F.count("*").alias("parts"))
    held = held.join(main.where("parts > 1").select("region", F.col("main.part").alias("main")), "region")
    held = stored(held.join(sets.select("id", F.col("parity").alias("q")), "id"), folder, "open")
    outside = held.where("part != main").selectExpr("region", "id AS a", "n AS m", "part AS own", "q AS p")
    alike = 100 * F.least("m", "n") >= percent * F.greatest("m", "n")
    rest = outside.join(held, "region").where(F.col("own") != F.col("part")).where(alike & _may_link(percent))
    rest = _ordered(rest.select("a", F.col("id").alias("b")))
    rest = rest.join(tried, ["a", "b"], "left_anti")
    links = stored(links.union(_links(rest, sets, percent)), folder, "links-2")
    parts = connected_components(links, f"{folder}/parts-2").withColumnRenamed("id", "head")

    found = sketches.select("id", *same).join(classes.join(parts, "head", "left"), same, "left")
    component = F.coalesce("component", "head", "id")
    return found.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in ``documents``, by 3-word shingles and a similarity of 0.85."""
    docs = read_table(spark, folder, "documents")
    return near_copies(docs, work_folder(spark, "near-documents"), words=3, percent=85)
