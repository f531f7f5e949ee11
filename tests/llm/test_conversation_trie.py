import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from quarry.llm.conversation_trie import prefix_trie
from quarry.session import work_folder

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(talks: dict[int, list[tuple[str, str]]]) -> Counter:
    """The trie rows of ``talks`` (turns in order by conversation id), straight from the definition."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, convs in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(convs) - 1) * len(p[-1][1]) if p else 0
    return Counter(
        (min(c), len(p), min(members[p[:-1]]) if p else None, len(c), children[p], leaves[p], saved[p], sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, c in members.items()
    )


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.select(*COLUMNS).collect())


@pytest.mark.parametrize("band", [2, 3, 16])
def test_matches_brute_force(spark, band):
    # Made-up talks over few turns, so that beginnings are shared; one is far longer than the rest.
    rng, talks = random.Random(band), {}
    for conv in range(-3, 150):
        talks[conv] = [(rng.choice("ua"), rng.choice(["hi", "ok", "", "日本😀"])) for _ in range(rng.randrange(7))]
    talks[200] = [("u", "hi")] * 40
    talks[201] = [("u", "hi")] * 37 + [("a", "ok")]
    talks |= {c: talks[200][:9] for c in range(300, 420)}
    rows = [(c, t, role, text, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    everyone = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    got = prefix_trie(turns, work_folder(spark, "trie"), everyone, band=band)
    assert rows_of(got) == brute_force(talks)


def test_odd_turns(spark):
    # Made up: NULL numbers, roles, texts and ids, equal numbers, repeated rows.
    rows = [
        (1, None, "u", "b"), (1, None, "u", "a"), (1, 0, None, "x"), (1, 0, None, "x"),
        (2, 5, "u", "a"), (2, 7, "u", "b"), (2, 7, None, None), (None, 1, "u", "lost"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    talks = {1: [("u", "a"), ("u", "b"), ("", "x"), ("", "x")], 2: [("u", "a"), ("", ""), ("u", "b")]}
    assert rows_of(prefix_trie(turns, work_folder(spark, "trie"))) == brute_force(talks)
    assert prefix_trie(turns.limit(0), work_folder(spark, "trie")).count() == 0
    silent = spark.createDataFrame([(4,), (3,), (None,)], "conv_id long")
    assert rows_of(prefix_trie(turns.limit(0), work_folder(spark, "trie"), silent)) == brute_force({3: [], 4: []})
