"""Text clustering of post bodies: character bigrams, hashed counts and k-means.

Bigrams are built with array expressions in the JVM; ``HashingTF`` turns them into sparse
1,000-bucket count vectors without a vocabulary pass; Spark ML k-means (k-means|| start)
runs its iterations as distributed aggregations over those vectors. Sparse vectors are kept
through the pipeline; only the inspection output spells the non-empty buckets out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import char_bigrams as bigrams_of
from quarry.sources.readers import read_table

NUM_FEATURES = 1000
K = 10
MAX_ITER = 40
SEED = 11
#: Centres that move no further than this have settled; Spark's k-means has the same default.
TOLERANCE = 1e-4
_DRAWS = 10


def distinct_bodies(posts: DataFrame) -> DataFrame:
    """``(post_id, body)`` once per post with a body.

    The texts are dealt by post before anything is derived from them: repeats meet while they
    are still short, and the much longer gram arrays never cross the network.
    """
    bodies = posts.where(F.col("body").isNotNull()).select("post_id", "body")
    parts = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bodies.repartition(parts, "post_id").dropDuplicates(["post_id"])


def post_bigrams(posts: DataFrame) -> DataFrame:
    """``(post_id, grams)`` once per post with a body."""
    return distinct_bodies(posts).select("post_id", bigrams_of("body").alias("grams"))


def hash_counts(df: DataFrame, text: str = "body", out: str = "features", num_features: int = NUM_FEATURES) -> DataFrame:
    """Adds ``out``: raw counts of the text's character bigrams hashed into ``num_features``
    buckets (no weighting, no normalisation)."""
    return hash_grams(df.withColumn("_grams", bigrams_of(text)), "_grams", out, num_features).drop("_grams")


def hash_grams(df: DataFrame, grams: str = "grams", out: str = "features", num_features: int = NUM_FEATURES) -> DataFrame:
    """Adds ``out``: counts of the ``grams`` array hashed into ``num_features`` buckets."""
    return HashingTF(inputCol=grams, outputCol=out, numFeatures=num_features, binary=False).transform(df)


def nonzero_buckets(vector_col: str) -> F.Column:
    """The non-empty buckets of a count vector as ``array<struct<bucket int, count double>>``."""
    dense = vector_to_array(vector_col)
    pairs = F.transform(dense, lambda x, i: F.struct(i.alias("bucket"), x.alias("count")))
    return F.filter(pairs, lambda p: p["count"] != 0)


def fit_kmeans(features: DataFrame, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED) -> KMeansModel:
    """k-means over the ``features`` vectors with at most ``k`` centres.

    The row solver starts with as many centres as there are distinct vectors when those are
    fewer than ``k``, so small batches need no case of their own.
    """
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", solver="row").fit(features)


def _centres(points: np.ndarray, k: int, max_iter: int, seed: int) -> np.ndarray:
    """At most ``k`` k-means centres of the rows of ``points``, which are counts; fewer if fewer rows differ.

    Each start is the best of several rows drawn by their distance, so that odd rows rarely get a centre.
    """
    rng, squares = np.random.default_rng(seed), (points**2).sum(axis=1)
    starts, away = [], np.ones(len(points))
    while len(starts) < k and away.any():
        drawn = rng.choice(len(points), size=_DRAWS, p=away / away.sum())
        gaps = squares[:, None] + squares[drawn] - 2 * points @ points[drawn].T
        gaps = np.minimum(gaps, away[:, None]) if starts else gaps
        best = gaps.sum(axis=0).argmin()
        starts.append(drawn[best])
        away = gaps[:, best]
    centres = points[starts]
    for _ in range(max_iter):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        members = nearest == np.arange(len(centres))[:, None]
        sizes = members.sum(axis=1, keepdims=True)
        before, centres = centres, np.where(sizes > 0, members.astype(float) @ points / np.maximum(sizes, 1), centres)
        if ((centres - before) ** 2).sum(axis=1).max() <= TOLERANCE**2:
            break
    return centres


def group_centres(features: DataFrame, group: str, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED) -> DataFrame:
    """``(group, centre)``: k-means centres of the ``features`` of every group, each group in one task.

    For many groups that are small; :func:`fit_kmeans` spreads a large one over the cluster.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.vstack(rows["features"]).astype(float)
        return pd.DataFrame({group: rows[group].iloc[0], "centre": list(_centres(points, k, max_iter, seed))})

    kind = features.schema[group].dataType.simpleString()
    return features.select(group, vector_to_array("features", "float32").alias("features")).groupBy(group).applyInPandas(fit, f"{group} {kind}, centre array<double>")


def model_of(centres: DataFrame, k: int = K) -> KMeansModel:
    """The cluster model that has the ``centre`` rows, at most ``k``, as its centres.

    With every row as a start of its own, k-means returns the rows as they are.
    """
    points = centres.select(array_to_vector("centre").alias("features"))
    return KMeans(k=max(k, 2), initMode="random", maxIter=1, solver="row").fit(points)


def save_model(model: KMeansModel, path: str) -> None:
    """Write (or replace) a fitted cluster model."""
    model.write().overwrite().save(path)


def load_model(path: str) -> KMeansModel:
    """Load a model written by :func:`save_model`."""
    return KMeansModel.load(path)


def assign(model: KMeansModel, features: DataFrame, out: str = "cluster") -> DataFrame:
    """Adds ``out``: the index of each row's nearest centre."""
    return model.transform(features).withColumnRenamed("prediction", out)


# Jobs over a folder of tables -------------------------------------------------------------


def char_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """``(post_id, grams)`` once per post with a body."""
    return post_bigrams(read_table(spark, folder, "posts"))


def hash_text_features(spark: SparkSession, folder: str) -> DataFrame:
    """``(post_id, n_grams, buckets)``: bigram count and its non-empty hashed buckets."""
    return hash_grams(post_bigrams(read_table(spark, folder, "posts"))).select(
        "post_id",
        F.size("grams").alias("n_grams"),
        nonzero_buckets("features").alias("buckets"),
    )


def cluster_post_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``(post_id, cluster)``: k-means cluster of each post body."""
    features = hash_counts(distinct_bodies(read_table(spark, folder, "posts"))).select("post_id", "features")
    return assign(fit_kmeans(features), features).select("post_id", "cluster")


# DuckDB statements of the same results, used by the tests -------------------------------

CHAR_BIGRAMS_SQL = """
SELECT DISTINCT post_id,
       CASE WHEN length(body) = 0 THEN []::VARCHAR[]
            WHEN length(body) = 1 THEN [body]
            ELSE list_transform(range(1, length(body)), lambda i: substring(body, i, 2)) END AS grams
FROM posts WHERE body IS NOT NULL
"""
