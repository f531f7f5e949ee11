import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.hard_negatives import HyperplaneTree, hard_negatives
from quarry.session import work_folder


def brute_force(rows, anchors, scale=256) -> set:
    """Every result row, by scoring all pairs of ``rows`` (id, label, vector)."""
    good = [r for r in rows if None not in r and all(x is not None and np.isfinite(x) for x in r[2])]
    width = max((len(r[2]) for r in good), default=0)
    x = np.array([[*np.floor(np.array(v, float) * scale), *[0] * (width - len(v))] for _, _, v in good]).astype(int)
    found = set()
    for i, (anchor, own, _) in enumerate(good):
        if anchor not in anchors:
            continue
        ranked = sorted((-int(s), r[0], r[1]) for s, r in zip(x @ x[i], good) if r[0] != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == own][:5]:
            near = [r for r in ranked if r[2] != own and 80 * -p <= 100 * -r[0] <= 100 * -p][:5]
            found |= {(anchor, positive, k + 1, other, -p, -s) for k, (s, other, _) in enumerate(near)}
    return found


def mined(spark, rows, anchors, **options) -> set:
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("anchor", F.lit("x"))
    got = [tuple(r) for r in hard_negatives(df, work_folder(spark, "negatives"), F.col("vec_id").isin(*anchors), **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("leaf_rows", [40, 5_000])
def test_matches_brute_force(spark, leaf_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(1500):
        v = centres[rng.integers(12)] + rng.normal(size=8) * rng.choice([0.05, 0.5])
        v *= rng.choice([0.9, 1, 3]) / np.linalg.norm(v)
        rows.append((i - 20, int(rng.integers(4)) if i % 50 else 100 + i % 3, v.astype(np.float32).tolist()))
    rows += [(5_000 + i, i % 3, rows[7][2]) for i in range(300)]  # a large group of equal vectors
    anchors = {*range(-20, 1480, 25), 5_000, 5_004, 5_299}
    expected = brute_force(rows, anchors)
    assert len(expected) > 500
    assert mined(spark, rows, anchors, leaf_rows=leaf_rows) == expected


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, 0, [1.0, 0.0]), (2, 0, [0.9, 0.1]), (3, 1, [0.9, 0.1]), (4, 1, [0.8]), (5, 1, None), (6, 1, [nan, 1.0]),
        (7, 1, [inf, 1.0]), (8, None, [1.0, 0.0]), (9, 1, [1.0, None]), (10, 1, []), (11, 1, [0.0, 0.0]), (None, 1, [1.0, 0.0]),
    ]
    assert mined(spark, rows, {1, 2, 5, 8, 11}) == brute_force(rows, {1, 2, 5, 8, 11}) != set()
    assert mined(spark, rows + rows, {1, 2}) == brute_force(rows, {1, 2})
    assert mined(spark, rows[4:9], {5}) == mined(spark, [], {5}) == set()


def test_ranges_leave_out_far_subtrees():
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(40, 16)) * 100, 50, axis=0) + rng.normal(size=(2_000, 16))
    tree = HyperplaneTree(x[rng.permutation(2_000)[:400]], np.linalg.norm(x, axis=1).max(), 16)
    leaf = tree.place(tree.lifted(x), widen=True)
    scores = x[::50] @ x.T
    low, high = np.quantile(scores, 0.99, axis=1)[:, None], scores.max(axis=1)[:, None]
    row, reached = tree.reach(x[::50], low, high)
    visits = set(zip(row.tolist(), reached.tolist()))
    assert all((a, leaf[b]) in visits for a, b in zip(*np.nonzero(scores >= low)))
    assert len(visits) < 0.5 * 40 * tree.leaves


def test_anchors_are_sent_once_to_neighbouring_leaves(spark):
    x = np.random.default_rng(5).normal(size=(1_200, 8)).astype(np.float32)
    df = spark.createDataFrame([(i, i % 3, v.tolist()) for i, v in enumerate(x)], "vec_id long, label int, embedding array<float>")
    folder = work_folder(spark, "negatives")
    hard_negatives(df, folder, F.col("vec_id") % 10 == 0, leaf_rows=30)
    # 40 leaves, of which ten or so make a block; each copy of an anchor holds its whole vector.
    assert 0 < spark.read.parquet(f"{folder}/near-negatives").count() <= 120 * 6
