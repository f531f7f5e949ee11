from collections import Counter, defaultdict

from quarry.llm.sharding import assign_shards


def shards_of(df, **kw):
    return [(r.doc_id, r.shard, r.slot) for r in assign_shards(df, **kw).collect()]


def test_counts_differ_by_at_most_one_and_slots_have_no_gaps(spark):
    for n in (0, 1, 5, 16, 1003):
        df = spark.range(n).selectExpr("id as doc_id", "'x' as shard", "id as low_")
        slots = defaultdict(list)
        for _, s, slot in shards_of(df):
            slots[s].append(slot)
        counts = [len(slots[s]) for s in range(16)]
        assert sum(counts) == n and max(counts) - min(counts) <= 1
        assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_a_further_shard_moves_few_documents(spark):
    df = spark.range(4000).withColumnRenamed("id", "doc_id")
    old = {i: s for i, s, _ in shards_of(df, shards=10)}
    new = {i: s for i, s, _ in shards_of(df, shards=11)}
    moved = sum(old[i] != new[i] for i in old)
    assert moved < 0.5 * len(old)  # a plain modulus moves about 10 of 11


def test_null_and_repeated_ids_all_get_a_place(spark):
    df = spark.createDataFrame([(None,)] * 20 + [(7,)] * 13, "doc_id long")
    counts = Counter(s for _, s, _ in shards_of(df))
    assert sum(counts.values()) == 33 and max(counts.values()) == 3
