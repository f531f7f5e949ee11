import uuid

import numpy as np

from quarry.llm.near_vectors import near_vectors


def brute_force(x, least):
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = u @ u.T >= least
    np.fill_diagonal(linked, False)
    reach = np.arange(len(x))
    while True:
        new = np.minimum(reach, np.where(linked, reach[None, :], len(x)).min(axis=1))
        if (new == reach).all():
            return linked.sum(axis=1), reach
        reach = new


def test_recall_and_precision_against_brute_force(spark, scratch):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 32))
    near = base[rng.integers(0, 60, 500)] + rng.normal(size=(500, 32)) * 0.25
    x = np.concatenate([base, near, base[:20]]).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<float>, id int")
    got = {r.vec_id: r for r in near_vectors(df, f"{scratch}/{uuid.uuid4().hex}").collect()}
    links, reach = brute_force(x.astype(float), 0.9)
    assert all(got[i].n_links <= links[i] for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.97 * links.sum()
    assert np.mean([got[i].component_id == reach[i] for i in got]) > 0.98


def test_odd_vectors(spark, scratch):
    rows = [(0, None), (1, []), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [1.0, float("nan")]), (5, [float("inf"), 1.0]),
            (6, [2.0, 0.0]), (7, [1.0, 0.0]), (8, [1.0]), (None, [1.0, 0.0]), (9, [-0.0, 1.0]), (10, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df, f"{scratch}/{uuid.uuid4().hex}").collect()}
    assert got == {None: (0, None, True), **{i: (0, i, True) for i in range(6)}, 6: (2, 6, True), 7: (2, 6, False), 8: (2, 6, False),
                   9: (1, 9, True), 10: (1, 9, False)}
    assert near_vectors(df.limit(0), f"{scratch}/{uuid.uuid4().hex}").count() == 0
