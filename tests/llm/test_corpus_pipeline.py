"""Stages on rows whose ids are NULL or repeat, and the whole run; texts are made up for the test."""

import os
import random
import uuid

from corpus_pipeline import deal_into_shards, keep_one_of_near_copies, mix_to_weights, remove_benchmark_leaks, remove_toxic, run
from quarry.sources.readers import read_table

SCHEMA = "doc_id long, text string, source string"


def text(rng, n=40):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(1)
    a, b, c, d = (text(rng) for _ in range(4))
    rows = [(7, a, "x"), (7, a, "x"), (None, a, "x"), (3, a, "x"), (None, b, "x"), (None, b, "x"), (5, c, "x"), (5, d, "x"), (None, None, "x")]
    got = keep_one_of_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(3, a, "x"), (None, b, "x"), (5, c, "x"), (5, d, "x"), (None, None, "x")]))


def test_leaks_go_whatever_the_id(spark, scratch):
    rng, folder = random.Random(2), f"{scratch}/{uuid.uuid4().hex}"
    item, clean = text(rng, 20), text(rng)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"{clean} {item}", "x"), (None, clean, "x"), (4, item, "x"), (4, clean, "x")], SCHEMA)
    got = remove_benchmark_leaks(spark, docs, folder).collect()
    assert {r.text for r in got} == {clean} and len(got) == 2


def test_rows_without_id_are_mixed_like_others(spark):
    rng = random.Random(3)
    rows = [(i, text(rng), "big" if i % 10 else "small") for i in range(1000)]
    sizes = []
    for ids in (lambda i: i, lambda i: None):
        docs = spark.createDataFrame([(ids(i), t, s) for i, t, s in rows], SCHEMA)
        sizes.append({r.source: r["count"] for r in mix_to_weights(spark, docs, "").groupBy("source").count().collect()})
    assert sizes[0] == sizes[1] != {"big": 900, "small": 100}


def test_mix_does_not_depend_on_partitions(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    mixes = [mix_to_weights(spark, docs.repartition(n), sf001).groupBy("doc_id").count().collect() for n in (1, 5)]
    assert sorted(map(tuple, mixes[0])) == sorted(map(tuple, mixes[1])) != []


def test_toxic_rows_go(spark, scratch):
    rng, folder = random.Random(4), f"{scratch}/{uuid.uuid4().hex}"
    rows = [(i, text(rng) + (" nitwit" if i % 5 == 0 else ""), "x") for i in range(400)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([*rows, (None, None, None), (None, "a nitwit", None), (7, "", "x")], SCHEMA)
    kept = remove_toxic(spark, docs, folder).collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", "", *(t for i, t, _ in rows if i % 5)])


def test_all_rows_get_a_shard(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, None), (None, "b", "x"), (5, "", "x")], SCHEMA)
    shards = deal_into_shards(spark, docs, "").collect()
    assert len(shards) == 5 and all(0 <= r.shard < 16 for r in shards)
    assert len({(r.shard, r.slot) for r in shards}) == 5


def test_whole_run_leaves_only_its_result(spark, sf001):
    base = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(base)) if os.path.isdir(base) else set()
    result = run(spark, sf001)
    assert 0 < result.count() and {"shard", "slot"} <= set(result.columns)
    assert {name.split("-")[0] for name in set(os.listdir(base)) - before} == {"sharding"}
