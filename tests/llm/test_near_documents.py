import random
import re
import uuid

import numpy as np
import pyarrow as pa

from quarry.llm.near_documents import PARITY, _parity, near_copies
from quarry.llm.words import split_words


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    sets = {i: shingle_set(t, n) for i, t in rows}
    head = {i: i for i in sets}

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j]:
                both = len(sets[i] & sets[j])
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    a, b = sorted((find(i), find(j)))
                    head[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_brute_force(spark, scratch):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(30, 250))]
        texts += [edited(rng, base, rng.randrange(1 + len(base) // 25)) for _ in range(rng.randrange(1, 14))]
    texts += ["One", "one ", "one two", "ONE\ttwo", "", " \n ", None, None, "é É", "É é"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    for n, percent in ((3, 85), (5, 80)):
        got = near_copies(df, f"{scratch}/{uuid.uuid4().hex}", words=n, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows, n, percent)


def test_parity_never_overstates_the_difference():
    rng = np.random.Generator(np.random.PCG64(5))
    for size, changed in ((1, 1), (150, 20), (150, 150), (5000, 900)):
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64)]))
        apart = int(np.bitwise_count(_parity(a) ^ _parity(b)).sum())
        assert len(_parity(a)) == PARITY and not (_parity(a) ^ _parity(a)).any()
        assert apart <= len(np.setxor1d(a, b))
        assert size != 150 or apart > 0.7 * len(np.setxor1d(a, b))


def test_odd_rows(spark, scratch):
    df = spark.createDataFrame([(None, "a b c"), (None, None), (4, "a b c"), (4, "a b c"), (5, "d")], "doc_id long, text string")
    got = near_copies(df, f"{scratch}/{uuid.uuid4().hex}").collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (4, 4), (4, 4), (5, 5)]
    assert near_copies(df.limit(0), f"{scratch}/{uuid.uuid4().hex}").count() == 0


def test_words_of_a_batch():
    texts = ["Ab  c\n", None, "", "ab", "c\x0bAB\u00a0x", "é"]
    found = split_words(pa.array(texts), lower=True)
    assert list(np.diff(found.first)) == [2, 0, 0, 1, 2, 1]
    h = found.hashes
    assert h[0] == h[2] and h[1] == h[3] and len(set(h)) == 4
    assert bytes(found.data[found.starts[4] : found.ends[4]]).decode() == "AB\u00a0x"
    part = split_words(pa.array(texts).slice(3, 2), lower=True)
    assert list(part.hashes) == list(h[2:5])
