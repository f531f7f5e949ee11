import random
import re
import uuid

import numpy as np

from quarry.llm.fm_index import ShardIndex, suffix_array
from quarry.llm.passage_dedup import remove_repeated_passages


def brute_force(rows, window):
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = set()
        for p in range(len(words) - window + 1):
            w = tuple(words[p : p + window])
            if w in seen:
                covered.update(range(p, p + window))
            seen.add(w)
        out[i] = (len(words), len(covered), " ".join(x for p, x in enumerate(words) if p not in covered))
    return out


def test_index_finds_earlier_windows():
    rng = random.Random(9)
    text = [3, 2, 3, 2, 0, 2, 3, 1]
    assert list(suffix_array(np.array(text))) == sorted(range(len(text)), key=lambda i: text[i:])
    for _ in range(40):
        texts = [[rng.randrange(3) for _ in range(rng.randrange(4, 20))] for _ in range(rng.randrange(1, 9))]
        index = ShardIndex(np.array(sum(texts, []), np.uint64), np.array([len(t) for t in texts]), 4)
        seen, want = set(), set()
        for i, t in enumerate(texts):
            for p in range(len(t) - 3):
                if tuple(t[p : p + 4]) in seen:
                    want.add((i, p))
                seen.add(tuple(t[p : p + 4]))
        assert set(zip(*map(np.ndarray.tolist, index.earlier()))) == want


def test_matches_brute_force(spark, scratch):
    rng = random.Random(12)
    passages = [[f"p{k}w{j}" for j in range(rng.randrange(15, 60))] for k in range(12)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randrange(6)):
            text += [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(30))] + rng.choice(passages)
        rows.append((i, "\n".join(text)))
    rows += [(180 + i, " ".join(f"loop{i}x{j % n}" for j in range(90))) for i, n in enumerate((1, 3, 8, 14, 21))]
    rows += [(200 + i, "same " * n) for i, n in enumerate((19, 20, 21, 400, 150))] + [(300, None), (301, ""), (302, rows[5][1]), (303, rows[5][1])]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, marks int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(df, f"{scratch}/{uuid.uuid4().hex}").collect()}
    want = brute_force(rows, 20)
    assert {i: v[:2] for i, v in got.items()} == {i: v[:2] for i, v in want.items()}
    assert got == want
    assert remove_repeated_passages(df.limit(0), f"{scratch}/{uuid.uuid4().hex}").count() == 0
