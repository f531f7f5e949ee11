import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import char_bigrams
from quarry.plans import cluster as K
from quarry.sources.readers import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_bigrams_match_duckdb(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    assert_same_rows(K.char_bigrams(spark, folder), folder, K.CHAR_BIGRAMS_SQL)


def test_bigram_edge_cases(spark):
    df = spark.createDataFrame([("",), ("x",), ("ab",), ("a😀b",), ("a b",)], "s string")
    got = [r.g for r in df.select(char_bigrams("s").alias("g")).collect()]
    assert got == [[], ["x"], ["ab"], ["a😀", "😀b"], ["a ", " b"]]


def test_hashed_counts_sum_to_gram_count(spark, sf001):
    out = K.hash_text_features(spark, sf001)
    bad = out.where(F.aggregate("buckets", F.lit(0.0), lambda a, b: a + b["count"]) != F.col("n_grams"))
    assert bad.count() == 0
    assert out.where(F.exists("buckets", lambda b: (b["bucket"] < 0) | (b["bucket"] >= 1000))).count() == 0


def test_equal_texts_give_equal_vectors(spark):
    df = spark.createDataFrame([(1, "hello there"), (2, "hello there"), (3, "other")], "post_id bigint, body string")
    rows = {r.post_id: r.features for r in K.hash_counts(df).collect()}
    assert rows[1] == rows[2] and rows[1] != rows[3]


def test_kmeans_assigns_nearest_centre_and_reloads(spark, sf001, scratch):
    features = K.hash_counts(K.distinct_bodies(read_table(spark, sf001, "posts")))
    model = K.fit_kmeans(features)
    centres = np.array(model.clusterCenters())
    assert 1 <= len(centres) <= 10
    for r in K.assign(model, features).limit(100).collect():
        d = ((centres - r.features.toArray()) ** 2).sum(axis=1)
        assert np.isclose(d[r.cluster], d.min())
    path = os.path.join(scratch, "kmeans-model")
    K.save_model(model, path)
    again = K.load_model(path)
    assert np.allclose(np.array(again.clusterCenters()), centres)
    a = [r.cluster for r in K.assign(model, features).orderBy("post_id").collect()]
    b = [r.cluster for r in K.assign(again, features).orderBy("post_id").collect()]
    assert a == b


def test_fewer_distinct_rows_than_k(spark):
    df = spark.createDataFrame([(i, "same text") for i in range(5)] + [(9, "other")], "post_id bigint, body string")
    model = K.fit_kmeans(K.hash_counts(df))
    assert 1 <= len(model.clusterCenters()) <= 2
    single = spark.createDataFrame([(i, "same") for i in range(3)], "post_id bigint, body string")
    assert len(K.fit_kmeans(K.hash_counts(single)).clusterCenters()) == 1


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_one_row_per_post_with_a_body(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    posts = K.read_table(spark, folder, "posts")
    expected = posts.where(F.col("body").isNotNull()).select("post_id").distinct().count()
    for job in (K.char_bigrams, K.hash_text_features, K.cluster_post_texts):
        out = job(spark, folder)
        assert out.count() == expected
        assert out.select("post_id").distinct().count() == expected


def test_texts_are_dealt_once_before_grams_are_built(spark, sf001):
    plan = K.char_bigrams(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange RoundRobin" not in plan
    assert "grams" not in plan[plan.index("Exchange hashpartitioning"):]


def test_many_small_groups_are_fitted_together(spark):
    # Made-up texts: in each group, copies of few texts, which are then the only good centres.
    texts = {0: ["aaaa", "bbbb", "aaaa"], 1: ["cccc"], 2: ["aaaa", "bbbb", "cccc", "cccc"]}
    features = K.hash_counts(spark.createDataFrame([(g, t) for g, ts in texts.items() for t in ts], "g int, body string"))
    centres = K.group_centres(features, "g", k=3).cache()
    for group, own in texts.items():
        model = K.model_of(centres.where(F.col("g") == group), k=3)
        found = {r.body: r.cluster for r in K.assign(model, features.where(F.col("g") == group)).collect()}
        assert len(model.clusterCenters()) == len(set(own)) == len(set(found.values()))
        assert all(sorted(c)[-2:] == [0, 3] for c in model.clusterCenters())
