"""The prefix trie of a set of conversations, with totals of every subtree.

Conversations that begin alike share the nodes of their common turns, so the trie shows how
much text a trainer or server that caches shared beginnings doesn't have to process again.

Totals are rolled up in bands of ``BAND`` levels. Each node is exploded to its ancestors within
its own band only; the roots of the bands, a small part of all nodes, form a trie of their own
that is rolled up in the same way. Once a band's root has its complete total, that total goes to
the ancestors in the band above. A node thus yields at most ``BAND`` rows a time, and the number
of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

BAND = 16
#: Bytes of a node's key, which stands for all turns from the start up to the node.
KEY = 16
ROOT = bytes(KEY)
#: Levels of bands that keys are collected for: enough for 16^8 turns.
_LEVELS = 8
_IDS_AT_ONCE = 4096


def turn_order(turn: str, role: str, text: str) -> list[Column]:
    """The order of turns in a conversation: NULL numbers first; equal ones by role, then text."""
    words = F.coalesce(text, F.lit(""))
    return [F.col(turn).asc_nulls_first(), F.coalesce(role, F.lit("")), F.substring(words, 1, 64), F.md5(words)]


def _prefixes(band: int):
    """The key of every turn's prefix and those of its ancestors, from turns in order.

    ``ups`` has an entry for each level whose band height to that power divides the depth: the
    joined keys of the ancestors at such depths, back to the last one where a higher band begins.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, above = ROOT, [ROOT] * _LEVELS
        for batch in batches:
            nodes, parents, ups = [], [], []
            for depth, turn in zip(batch.column("depth").to_pylist(), batch.column("turn").to_pylist()):
                if depth == 1:
                    node, above = ROOT, [ROOT] * _LEVELS
                parents.append(node)
                node, level, step, reached = blake2b(node + turn, digest_size=KEY).digest(), 0, 1, []
                while depth % step == 0 and level < _LEVELS:
                    reached.append(above[level])
                    step *= band
                    above[level] = above[level] + node if depth % step else node
                    level += 1
                nodes.append(node)
                ups.append(reached)
            keys = [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), pa.array(ups, pa.list_(pa.binary()))]
            rest = ["depth", "conv", "length", "last"]
            yield pa.RecordBatch.from_arrays([*keys, *map(batch.column, rest)], names=["node", "parent", "ups", *rest])

    return run


def _id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ``(node, conv)`` rows as comma-joined stretches of each node's ids."""
    node, ids = None, []

    def chunk() -> pa.RecordBatch:
        columns = [pa.array([node], pa.binary()), pa.array(ids[:1], pa.int64()), pa.array([",".join(map(str, ids))])]
        return pa.RecordBatch.from_arrays(columns, names=["node", "first", "ids"])

    for batch in batches:
        for key, conv in zip(batch.column("node").to_pylist(), batch.column("conv").to_pylist()):
            if ids and (key != node or len(ids) >= _IDS_AT_ONCE):
                yield chunk()
                ids = []
            node = key
            ids.append(conv)
    if ids:
        yield chunk()


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's stretches, which come in order, joined by commas."""
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            done += [(node, digest.hexdigest())] if node else []
            node, digest = key, sha256(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])


def _id_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` of the ascending ids of each node in ``ends`` (``node``, ``conv``).

    Ranges of the sorted ids are joined in parallel, so a node where very many conversations end
    costs one task only the joined text, never a list of all ids.
    """
    chunks = ends.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").mapInArrow(_id_chunks, "node binary, first long, ids string")
    return chunks.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_joined_digests, "node binary, ends_sha256 string")


def _raised(nodes: DataFrame, amounts: DataFrame, level: int) -> DataFrame:
    """``nodes`` with the ``n_leaves`` and ``saved_tokens`` of ``amounts`` added to each ancestor
    that their ``ups`` list at ``level``."""
    keys = F.get("ups", level)
    places = F.sequence(F.lit(0), (F.octet_length(keys) / KEY - 1).cast("int"))
    above = F.transform(places, lambda i: F.substring(keys, i * KEY + 1, F.lit(KEY)))
    upward = amounts.where("depth > 0").select(F.explode(above).alias("node"), "n_leaves", "saved_tokens")
    sums = upward.groupBy("node").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
    return nodes.join(sums, "node", "left").select(
        "node", "depth", "ups",
        (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))).alias("saved_tokens"),
    )


def _subtree_totals(nodes: DataFrame, folder: str, band: int) -> DataFrame:
    """``(node, n_leaves, saved_tokens)`` summed over the subtree of every node."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    levels = next(n for n in range(1, _LEVELS + 1) if band**n > deepest or n == _LEVELS)
    bands, rest = [], nodes.select("node", "depth", "ups", "n_leaves", "saved_tokens")
    for level in range(levels):
        begins_higher = F.col("depth") % band ** (level + 1) == 0
        bands.append(stored(_raised(rest, rest.where(~begins_higher), level), folder, f"band-{level}"))
        rest = bands[level].where(begins_higher)
    total = bands[-1]
    for level in reversed(range(levels - 1)):
        total = stored(_raised(bands[level], total, level), folder, f"total-{level}")
    return total.select("node", "n_leaves", "saved_tokens")


def prefix_trie(
    turns: DataFrame,
    folder: str,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    band: int = BAND,
) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns,
    ``parent_conv_id`` that of the beginning without its last turn (root: NULL). ``n_convs``
    counts the conversations that begin so, ``n_children`` the ways in which they go on.
    ``n_leaves`` counts the beginnings in the subtree that don't go on; ``saved_tokens`` sums,
    for each of its nodes, the characters of the last text for all conversations but one.
    ``ends_sha256`` is the hash of the comma-joined ids of those that end here. ``node`` and
    ``parent`` are keys.

    A conversation's turns follow :func:`turn_order`; repeated rows are turns of their own. A NULL
    role or text counts as empty. Rows without a conversation id are left out. ``conversations``
    may list further ids, which then count as conversations without turns and end at the root.
    Without any conversation there is no row. ``folder`` is a new shared folder for intermediate
    tables.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    in_order = Window.partitionBy("conv").orderBy("turn_no", "role", "start", "hash")
    order = [c.alias(n) for c, n in zip([F.col(turn_col), *turn_order(turn_col, role_col, text_col)[1:]], ["turn_no", "role", "start", "hash"])]
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), *order, F.length(text).alias("length"),
        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("turn"),
    )
    rows = rows.select(
        "conv", "turn", F.col("length").cast("long"), F.row_number().over(in_order).cast("long").alias("depth"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("last"),
    )
    schema = "node binary, parent binary, ups array<binary>, depth long, conv long, length long, last boolean"
    visits = stored(rows.mapInArrow(_prefixes(band), schema), folder, "visits")

    starts = visits.where("depth = 1").select("conv", F.lit(False).alias("last"))
    if conversations is not None:
        others = conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv IS NOT NULL").distinct()
        starts = starts.union(others.join(starts, "conv", "left_anti").select("conv", F.lit(True)))
    root = [F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.array().cast("array<binary>").alias("ups")]
    visits = visits.unionByName(starts.select(*root, F.lit(0).cast("long").alias("depth"), "conv", F.lit(0).cast("long").alias("length"), "last"))

    # All keys follow from the node's own; as keys they need no aggregation of their own.
    nodes = visits.groupBy("node", "parent", "ups", "depth", "length").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stored(nodes, folder, "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").select(
        "node", "parent", "ups", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens"),
    )
    nodes = stored(nodes, folder, "amounts")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("n_leaves", "saved_tokens", "ups")
        .join(_subtree_totals(nodes, folder, band), "node")
        .join(_id_digests(visits.where("last").select("node", "conv")), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"), "node", "parent",
        )
    )
