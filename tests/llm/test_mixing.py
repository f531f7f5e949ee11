import re
import struct
import uuid
from math import log2

from xxhash import xxh64_intdigest

from quarry.llm.mixing import mix_sources


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= most * sizes[s]}
        out |= {s: most * sizes[s] if s in full else unit * weight[s] for s in full or free}
        left -= sum(out[s] for s in full)
        free = free - full if full else set()
    return out


def rows():
    texts = [(i, "w " * (i % 37 + 1), "abcdefg"[i % 7] if i % 3 else "a") for i in range(900)]
    return texts + [(1000 + i, "x\ty", None) for i in range(50)] + [(2000, None, "a"), (2001, "", "b"), (2002, " \n", "zero")]


def test_sources_meet_their_targets(spark, scratch):
    df = spark.createDataFrame(rows(), "doc_id long, text string, source string")
    got = mix_sources(df, f"{scratch}/{uuid.uuid4().hex}").collect()
    sizes = {}
    for _, text, source in rows():
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = targets(sizes)
    assert len(got) == len(rows())
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert all(abs(r.target - want[source]) < 1e-6 * max(1, want[source]) for r in own)
        assert abs(sum(r.copies * r.size for r in own) - want[source]) <= 20
        assert max(r.copies for r in own) <= 2
    again = mix_sources(df.repartition(5), f"{scratch}/{uuid.uuid4().hex}").collect()
    assert sorted((r.id, r.copies) for r in got) == sorted((r.id, r.copies) for r in again)


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(df, f"{scratch}/{uuid.uuid4().hex}").collect() == []


def test_takes_the_documents_with_the_smallest_quotients(spark, scratch):
    df = spark.createDataFrame(rows(), "doc_id long, text string, source string")
    got = mix_sources(df, f"{scratch}/{uuid.uuid4().hex}").collect()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        ratio = own[0].target / max(1, own[0].source_size)
        share, placed, words = ratio % 1, [], 0
        for r in own:
            draw = xxh64_intdigest(struct.pack("<q", r.id), 42)
            u = ((xxh64_intdigest(struct.pack("<i", 11), xxh64_intdigest(struct.pack("<Q", draw), 42)) >> 11) + 0.5) / 2**53
            placed.append((u / (1 - u) / (max(share / (1 - share), 1e-12) * log2(r.size + 2)), r))
        for _, r in sorted(placed, key=lambda x: x[0]):
            words += r.size
            assert r.copies == int(ratio) + (share > 0 and words - r.size / 2 <= share * r.source_size)
