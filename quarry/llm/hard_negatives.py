"""Hard negatives: for an anchor and each of its positives, rows of other labels that score almost
as high as the positive.

A multiway hyperplane tree finds them. Each node has up to ``WAYS`` split points, and a row
belongs to the nearest one. For every pair of split points, the node stores how near and how far
the rows of one lie from the other. Scores within a window mean distances within a ring around
the anchor, so a subtree whose stored ranges can't meet that ring is left out. The rows of all
other leaves are scored exactly. Neighbouring leaves form a block, to which an anchor is sent once
with the list of those it has to visit.

On this tree all rows lie on one sphere: an additional coordinate lifts each to the length of the
longest, so that the distance from an anchor depends on the inner product alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k_per_group
from quarry.session import stored

WAYS = 16
#: Rows of a leaf, and anchors that meet them at a time.
LEAF = 2_000
ANCHORS = 1_000
#: Leaves of a block, about, and anchors that meet a block in one task.
BLOCK_LEAVES = 10
GROUP = 8_000
#: Visits of anchors to leaves that are listed at a time.
VISITS = 1 << 20
#: Leaves of the tree, about, at most. A leaf with more rows than a block has several blocks.
MOST_LEAVES = 1 << 14
#: Rows that split points are chosen from, for each leaf; all rows are placed and all ranges cover them.
SAMPLE_PER_LEAF = 8
_SLACK = 1e-6


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), width)


class HyperplaneTree:
    """Split points and distance ranges of every inner node; ``leaves`` are numbered from 0."""

    def __init__(self, sample: np.ndarray, radius: float, per_leaf: int):
        self.radius, self.leaves, self.splits, self.children = radius, 0, [], []
        self._grow(self.lifted(sample), per_leaf)
        self.near = np.full((len(self.splits), WAYS, WAYS), np.inf)
        self.far = np.full((len(self.splits), WAYS, WAYS), -np.inf)

    def lifted(self, x: np.ndarray) -> np.ndarray:
        height = np.sqrt(np.maximum(self.radius**2 - np.einsum("ij,ij->i", x, x), 0))
        return np.column_stack([x, height])

    def _distances(self, x: np.ndarray, node: int) -> np.ndarray:
        squares = np.einsum("ij,ij->i", x, x)[:, None] + self.radius**2 - 2 * (x @ self.splits[node].T)
        return np.sqrt(np.maximum(squares, 0))

    def _grow(self, x: np.ndarray, per_leaf: int) -> int:
        """The number of a new node for ``x``; leaf n has the number -1 - n."""
        points = np.unique(x[: 3 * WAYS], axis=0) if len(x) > per_leaf else x[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        # Split points far from one another: each is the candidate farthest from those chosen.
        chosen, gap = [0], np.linalg.norm(points - points[0], axis=1)
        while len(chosen) < min(WAYS, len(points)):
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, np.linalg.norm(points - points[chosen[-1]], axis=1))
        node = len(self.splits)
        self.splits.append(points[chosen])
        self.children.append([])
        own = self._distances(x, node).argmin(axis=1)
        self.children[node] = [self._grow(x[own == k], per_leaf) for k in range(len(chosen))]
        return node

    def place(self, x: np.ndarray, widen: bool = False) -> np.ndarray:
        """The leaf of each lifted row; with ``widen``, the ranges on its way come to include it."""
        leaf, todo = np.zeros(len(x), np.int32), [(0 if self.splits else -1, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                leaf[rows] = -1 - node
                continue
            distances = self._distances(x[rows], node)
            own = distances.argmin(axis=1)
            for k in np.unique(own):
                if widen:
                    d, ways = distances[own == k], distances.shape[1]
                    self.near[node, :ways, k] = np.minimum(self.near[node, :ways, k], d.min(axis=0))
                    self.far[node, :ways, k] = np.maximum(self.far[node, :ways, k], d.max(axis=0))
                todo.append((self.children[node][k], rows[own == k]))
        return leaf

    def reach(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` of all leaves that may hold a row whose inner product with the anchor
        lies in one of its windows, from ``low`` to ``high`` (a row of them for each anchor)."""
        total, slack = np.einsum("ij,ij->i", anchors, anchors)[:, None] + self.radius**2, _SLACK * (1 + self.radius)
        inner, outer = (np.sqrt(np.maximum(total - 2 * s, 0)) for s in (high, low))
        flat = np.column_stack([anchors, np.zeros(len(anchors))])
        found, todo = [], [(0 if self.splits else -1, np.flatnonzero((low <= high).any(axis=1)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                found.append((rows, np.full(len(rows), -1 - node, np.int32)))
                continue
            d, ways = self._distances(flat[rows], node)[:, :, None], len(self.splits[node])
            near, far = self.near[node, :ways, :ways], self.far[node, :ways, :ways]
            least, most = np.maximum(d - far, near - d).max(axis=1), (d + far).min(axis=1)
            meets = (least[:, :, None] <= outer[rows][:, None] + slack) & (most[:, :, None] >= inner[rows][:, None] - slack)
            alive = (meets & (low <= high)[rows][:, None]).any(axis=2)
            todo += [(self.children[node][k], rows[alive[:, k]]) for k in range(ways) if alive[:, k].any()]
        rows, leaves = zip(*found) if found else ([np.zeros(0, int)], [np.zeros(0, np.int32)])
        return np.concatenate(rows), np.concatenate(leaves)


def _whole_numbers(scale: float, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            x, sizes = np.zeros((len(column), width)), column.value_lengths().to_numpy(zero_copy_only=False)
            x[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
            x = np.floor(x * scale) + 0.0
            packed = pa.array([row.tobytes() for row in x], pa.binary())
            columns = [batch.column("id"), batch.column("label"), packed, pa.array(np.einsum("ij,ij->i", x, x))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "vector", "square"])

    return run


def _fit_tree(points: DataFrame, width: int, leaf_rows: int) -> tuple[HyperplaneTree, np.ndarray]:
    """The tree of ``points`` and the number of rows in each of its leaves."""
    n, longest = points.agg(F.count("*"), F.max("square")).first()
    leaves = min(MOST_LEAVES, -(-n // leaf_rows))
    sample = points.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(leaves * SAMPLE_PER_LEAF)
    rows = _matrix(pa.array([r.vector for r in sample.collect()], pa.binary()), width)
    tree = HyperplaneTree(rows if leaves > 1 else rows[:0], float(longest) ** 0.5, 2 * SAMPLE_PER_LEAF)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(tree.leaves, np.int64)
        for batch in batches:
            np.add.at(sizes, tree.place(tree.lifted(_matrix(batch.column("vector"), width)), widen=True), 1)
        node, split, child = np.nonzero(np.isfinite(tree.near))
        leaf = np.flatnonzero(sizes)
        keys = [np.concatenate([a, b]) for a, b in ((node, leaf), (split, 0 * leaf - 1), (child, 0 * leaf))]
        near, far = (np.concatenate([t[node, split, child], np.zeros(len(leaf))]) for t in (tree.near, tree.far))
        counts = np.concatenate([0 * node, sizes[leaf]])
        yield pa.RecordBatch.from_arrays([*map(pa.array, [*keys, near, far, counts])], names=["node", "split", "child", "near", "far", "n"])

    found = points.select("vector").mapInArrow(ranges, "node long, split long, child long, near double, far double, n long")
    found = found.groupBy("node", "split", "child").agg(F.min("near").alias("near"), F.max("far").alias("far"), F.sum("n").alias("n")).toArrow()
    node, split, child, near, far, counts = (found.column(c).to_numpy() for c in found.column_names)
    inner, sizes = split >= 0, np.zeros(tree.leaves, np.int64)
    tree.near[node[inner], split[inner], child[inner]] = near[inner]
    tree.far[node[inner], split[inner], child[inner]] = far[inner]
    sizes[node[~inner]] = counts[~inner]
    return tree, sizes


def _first(n: int, anchor: np.ndarray, slot: np.ndarray, other: np.ndarray, score: np.ndarray) -> list[np.ndarray]:
    """The ``n`` best rows of each anchor and slot; ties by smaller ``other``."""
    order = np.lexsort((other, -score, slot, anchor))
    anchor, slot, other, score = (c[order] for c in (anchor, slot, other, score))
    starts = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (slot[1:] != slot[:-1])][: len(anchor)])
    place = np.arange(len(anchor)) - np.repeat(starts, np.diff(np.r_[starts, len(anchor)]))
    return [c[place < n] for c in (anchor, slot, other, score)]


def _best(width: int, n: int, same: bool):
    """Each anchor's ``n`` best rows of a block for each of its windows."""

    def run(points: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] * 4]
        if len(points) and len(anchors):
            points, anchors = points.sort_by("leaf").combine_chunks(), anchors.combine_chunks()
            ids, labels, leaf, x = *(points[c].to_numpy() for c in ("id", "label", "leaf")), _matrix(points["vector"], width)
            names, own, y = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"], width)
            low, high = (np.array(anchors[c].to_pylist(), np.float64).reshape(len(names), -1) for c in ("low", "high"))
            visitor, visited = (f(anchors["leaves"]).to_numpy() for f in (pc.list_parent_indices, pc.list_flatten))
            for one in np.unique(leaf):
                start, end = np.searchsorted(leaf, [one, one + 1])
                guests = visitor[visited == one]
                for i in range(start, end, LEAF):
                    for j in range(0, len(guests), ANCHORS):
                        a, b = guests[j : j + ANCHORS], slice(i, min(i + LEAF, end))
                        scores = y[a] @ x[b].T
                        allowed = ((own[a, None] == labels[b]) == same) & (names[a, None] != ids[b])
                        for slot in range(low.shape[1]):
                            fits = allowed & (100 * scores >= low[a][:, [slot]]) & (100 * scores <= high[a][:, [slot]])
                            if scores.shape[1] > n:
                                # Ties with the n-th best stay until they are ranked by id.
                                values = np.where(fits, scores, -np.inf)
                                fits &= values >= np.partition(values, -n, axis=1)[:, [-n]]
                            row, other = np.nonzero(fits)
                            found = scores[row, other].astype(np.int64)
                            out.append(_first(n, names[a][row], np.full(len(row), slot + 1), ids[b][other], found))
        columns = _first(n, *(np.concatenate(c) for c in zip(*out)))
        return pa.table(dict(zip(["anchor", "slot", "other", "score"], columns)))

    return run


class _Search:
    """Exact searches among ``points`` by their tree."""

    def __init__(self, points: DataFrame, width: int, folder: str, leaf_rows: int):
        self.width, self.folder = width, folder
        self.tree, sizes = _fit_tree(points, width, leaf_rows)
        tree, block_rows = self.tree, BLOCK_LEAVES * leaf_rows
        # The first block of each leaf and how many it has.
        self.first = first = (np.cumsum(sizes) - sizes) // block_rows
        self.blocks = blocks = np.maximum(1, -(-sizes // block_rows))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = tree.place(tree.lifted(_matrix(batch.column("vector"), width)))
                block = first[leaf] + batch.column("id").to_numpy() % blocks[leaf]
                columns = [*map(batch.column, ("id", "label", "vector")), pa.array(leaf), pa.array(block)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "vector", "leaf", "block"])

        self.points = stored(points.mapInArrow(place, "id long, label long, vector binary, leaf int, block long"), folder, "placed")

    def best(self, anchors: DataFrame, n: int, same: bool, name: str, own_leaf: bool = False) -> DataFrame:
        """``(anchor, slot, other, score, rank)``: for each window of an anchor (``low`` and ``high``,
        in hundredths), its ``n`` best rows of the same or of other labels; ties by smaller id."""
        tree, width, first, blocks = self.tree, self.width, self.first, self.blocks
        step = max(1, VISITS // int(blocks.sum()))

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (whole.slice(i, step) for whole in batches for i in range(0, whole.num_rows, step)):
                x = _matrix(batch.column("vector"), width)
                if own_leaf:
                    row, leaf = np.arange(len(x)), tree.place(tree.lifted(x))
                else:
                    low, high = (np.array(batch.column(c).to_pylist(), np.float64) / 100 for c in ("low", "high"))
                    row, leaf = tree.reach(x, low, high)
                times = blocks[leaf]
                block = np.repeat(first[leaf], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row, leaf = np.repeat(row, times), np.repeat(leaf, times)
                order = np.lexsort((block, row))
                row, leaf, block = row[order], leaf[order], block[order]
                starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (block[1:] != block[:-1])][: len(row)])
                leaves = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(row)].astype(np.int32)), pa.array(leaf))
                columns = [*batch.take(pa.array(row[starts])).columns, leaves, pa.array(block[starts])]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "leaves", "block"])

        anchors = anchors.select("id", "label", "vector", "low", "high")
        kinds = "id long, label long, vector binary, low array<double>, high array<double>, leaves array<int>, block long"
        visits = stored(anchors.mapInArrow(visit, kinds), self.folder, name)
        # So many anchors may visit a block that they meet its rows in several groups.
        groups = visits.groupBy("block").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("groups"))
        keys = ["block", "group"]
        visits = visits.join(groups, "block").withColumn("group", F.pmod(F.xxhash64("id"), "groups").cast("int")).drop("groups")
        points = self.points.join(groups, "block").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")
        found = points.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(
            _best(width, n, same), "anchor long, slot long, other long, score long"
        )
        return top_k_per_group(found, ["anchor", "slot"], [F.col("score").desc(), F.col("other")], n)


def _finite(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def hard_negatives(
    vectors: DataFrame,
    folder: str,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: float = 256.0,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    leaf_rows: int = LEAF,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of two vectors whose parts are scaled and rounded down. The rows
    for which ``is_anchor`` holds are anchors. Their ``positives`` best other rows of the same label
    are their positives; for each, the ``negatives`` best rows of other labels follow that score
    between ``percent`` percent of the positive's score and all of it. Ties go to the smaller id.

    Rows with a NULL id, label or vector, or with a NULL or non-finite part, take no part. Of rows
    that repeat an id, the one with the smallest label, then vector, counts. Shorter vectors are
    padded with zeros. Scores are exact up to 2^46. ``folder`` is a new shared folder for
    intermediate tables.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")]
    rows = vectors.select(*columns, is_anchor.alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & _finite(F.col("vector")))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("anchor").alias("anchor"))
    rows = stored(rows.select("id", "row.*", "anchor"), folder, "rows")
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    numbers = _whole_numbers(scale, width)
    schema = "id long, label long, vector binary, square double"
    # Of equal rows, only those with the smallest ids can be among the best of any anchor.
    points = top_k_per_group(rows.select("id", "label", "vector").mapInArrow(numbers, schema), ["vector", "label"], [F.col("id")], max(positives + 1, negatives))
    points = stored(points.drop("rank"), folder, "points")
    anchors = stored(rows.where("anchor").select("id", "label", "vector").mapInArrow(numbers, schema), folder, "anchors")
    if points.isEmpty():
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    search = _Search(points, width, folder, leaf_rows)
    every = F.array(F.lit(float("inf")))
    near = search.best(anchors.withColumn("low", F.transform(every, lambda x: -x)).withColumn("high", every), positives, True, "own-leaf", own_leaf=True)
    # The positives score at least as much as the last of those in the anchor's own leaf, if it has enough.
    least = near.where(F.col("rank") == positives).select(F.col("anchor").alias("id"), (F.col("score") * 100.0).alias("least"))
    bounded = anchors.join(least, "id", "left").withColumn("low", F.array(F.coalesce("least", F.lit(float("-inf"))))).withColumn("high", every)
    chosen = stored(search.best(bounded, positives, True, "near-positives"), folder, "positives")

    scores = chosen.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("best"))

    def padded(share: float, missing: float) -> Column:
        slots = F.sequence(F.lit(0), F.lit(positives - 1))
        return F.transform(slots, lambda i: F.coalesce(F.get("best", i)["score"] * F.lit(share), F.lit(missing)))

    windows = anchors.join(scores, "id").withColumn("low", padded(float(percent), float("inf"))).withColumn("high", padded(100.0, float("-inf")))
    found = search.best(windows, negatives, False, "near-negatives")
    pairs = chosen.select("anchor", F.col("rank").cast("long").alias("slot"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int"), F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
