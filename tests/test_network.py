import os
import random

import numpy as np
import pytest

from quarry.plans.communities import communities, mention_communities
from quarry.plans.network import account_influence, influence
from quarry.session import work_folder
from quarry.sources.readers import read_table

POSTS = "post_id long, actor struct<displayName:string>, twitter_entities struct<user_mentions:array<struct<name:string>>>"


def network(posts):
    """``(names, links)`` of ``(author, mentioned names)`` rows."""
    names = {a for a, _ in posts} | {m for _, ms in posts for m in ms or []}
    links = {(a, m) for a, ms in posts for m in ms or [] if a != m}
    return sorted(names - {None}), {(a, b) for a, b in links if a is not None and b is not None}


def direct_solution(names, links):
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for a, b in links:
        passed[at[b], at[a]] = 1
    out = passed.sum(axis=0)
    passed[:, out == 0] = 1 / n
    passed[:, out > 0] /= out[out > 0]
    return np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))


def check_influence(rows, names, links):
    assert sorted(r.name for r in rows) == names
    scores, exact = {r.name: r.score for r in rows}, dict(zip(names, direct_solution(names, links)))
    assert all(abs(scores[name] / exact[name] - 1) < 1e-3 for name in names)
    assert sum(scores.values()) == pytest.approx(1)
    assert {r.name: r.mentioned_by for r in rows} == {name: sum(b == name for _, b in links) for name in names}


def table(spark, posts):
    return spark.createDataFrame([(i, (a,), None if ms is None else ([(m,) for m in ms],)) for i, (a, ms) in enumerate(posts)], POSTS)


@pytest.fixture(scope="module")
def few_posts():
    # Made-up posts: a chain, a ring, a crowd that mentions one account, and odd rows.
    posts = [(f"c{i}", [f"c{i + 1}"]) for i in range(12)] + [(f"r{i}", [f"r{(i + 1) % 5}"] * 2) for i in range(5)]
    posts += [(f"f{i}", ["star", f"f{i}"]) for i in range(60)] + [("alone", []), ("quiet", None), (None, ["named by nobody"]), ("x", [None, "c3"])]
    return posts + posts[:9]


def test_influence_of_a_few_posts(spark, few_posts):
    check_influence(influence(table(spark, few_posts), work_folder(spark, "influence")).collect(), *network(few_posts))
    assert influence(table(spark, []), work_folder(spark, "influence")).count() == 0


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_account_influence(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = read_table(spark, folder, "posts").selectExpr("actor.displayName AS a", "twitter_entities.user_mentions.name AS m").collect()
    check_influence(account_influence(spark, folder).collect(), *network([(r.a, r.m) for r in rows]))


def modularity(groups, pairs):
    inside, ends = {}, {}
    for a, b in pairs:
        for x in (a, b):
            ends[groups[x]] = ends.get(groups[x], 0) + 1
        if groups[a] == groups[b]:
            inside[groups[a]] = inside.get(groups[a], 0) + 1
    return sum(inside.get(c, 0) / len(pairs) - (n / (2 * len(pairs))) ** 2 for c, n in ends.items())


def best_known(names, pairs):
    """The best of a few runs that merge and move accounts one after another (Louvain)."""
    best = 0
    for seed in range(3):
        rng, member = random.Random(seed), {x: x for x in names}
        weights = {x: {} for x in names}
        for a, b in pairs:
            weights[a][b] = weights[b][a] = 1
        moved = True
        while moved:
            moved, again, group = False, True, {x: x for x in weights}
            size = {x: sum(w.values()) for x, w in weights.items()}
            total = dict(size)
            while again:
                again = False
                for x in rng.sample(sorted(weights), len(weights)):
                    near = {group[x]: 0}
                    for y, n in weights[x].items():
                        if y != x:
                            near[group[y]] = near.get(group[y], 0) + n
                    total[group[x]] -= size[x]
                    gains = {c: n - size[x] * total[c] / (2 * len(pairs)) for c, n in near.items()}
                    goal = max(gains, key=gains.get)
                    if gains[goal] > gains[group[x]] + 1e-9:
                        group[x], again, moved = goal, True, True
                    total[group[x]] += size[x]
            member = {x: group[c] for x, c in member.items()}
            merged = {}
            for x, w in weights.items():
                for y, n in w.items():
                    row = merged.setdefault(group[x], {})
                    row[group[y]] = row.get(group[y], 0) + n
            weights = merged | {c: {} for c in set(member.values()) - merged.keys()}
        best = max(best, modularity(member, pairs))
    return best


def groups_of(df):
    rows = df.collect()
    groups = {r.name: r.community for r in rows}
    assert len(groups) == len(rows)
    for community in set(groups.values()):
        assert community == min(n for n, c in groups.items() if c == community)
    return groups


def test_planted_communities_are_found(spark):
    # Made-up posts: four groups of 25 that mention their own members, and rarely others.
    rng = random.Random(5)
    posts = [(f"u{i}", [f"u{rng.randrange(25) * 4 + i % 4}" for _ in range(6)] + ([f"u{rng.randrange(100)}"] if i % 5 == 0 else [])) for i in range(100)]
    posts += [("alone", ["alone"]), ("quiet", None)]
    first = groups_of(communities(table(spark, posts), work_folder(spark, "communities")))
    assert {frozenset(n for n, c in first.items() if c == k) for k in set(first.values())} == {frozenset(f"u{i}" for i in range(k, 100, 4)) for k in range(4)} | {frozenset({"alone"}), frozenset({"quiet"})}
    rng.shuffle(posts)
    assert groups_of(communities(table(spark, posts + posts[:30]).repartition(3), work_folder(spark, "communities"))) == first
    assert communities(table(spark, []), work_folder(spark, "communities")).count() == 0


def test_rounds_do_not_grow_with_the_followers_of_an_account(spark):
    # Made-up posts: two popular accounts, each mentioned by 40 others that nobody mentions.
    posts = [(f"f{i}", [f"star{i % 2}"]) for i in range(80)]
    folder = work_folder(spark, "communities")
    groups = groups_of(communities(table(spark, posts), folder, single_rounds=4))
    assert {frozenset(n for n, c in groups.items() if c == k) for k in set(groups.values())} == {frozenset([f"star{k}", *(f"f{i}" for i in range(k, 80, 2))]) for k in (0, 1)}
    assert sum(name.startswith("mergers-") for name in os.listdir(folder)) < 30


def test_mention_communities_reach_a_high_modularity(spark, sf001):
    rows = read_table(spark, sf001, "posts").selectExpr("actor.displayName AS a", "twitter_entities.user_mentions.name AS m").collect()
    names, links = network([(r.a, r.m) for r in rows])
    pairs = {(min(x), max(x)) for x in links}
    groups = groups_of(mention_communities(spark, sf001))
    assert sorted(groups) == names
    assert modularity(groups, pairs) >= 0.85 * best_known(names, pairs)


def test_accounts_are_not_broadcast(spark):
    kind = "actor struct<displayName: string>, twitter_entities struct<user_mentions: array<struct<name: string>>>"
    posts = spark.createDataFrame([(("a",), ([("b",)],)), (("b",), ([("c",), ("a",)],))], kind)
    plan = influence(posts, work_folder(spark, "influence"))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
