"""Movie recommendations: similar movies by shared raters, and the best unseen movies of every user.

Similar movies need every pair of movies that one user rated. The movies are dealt into blocks of
about ``STRETCH``, and each pair of blocks is one task's work. It gets all users' ratings of both
blocks, so it can finish the sums of its pairs of movies. Ratings are shuffled, pairs aren't: there
are far more of them, and only each movie's best few leave a task.

Recommendations score users against movies in blocks of factor vectors. Only each user's best few
leave a task; the table of all users and all movies never exists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k_per_group
from quarry.plans.ratings import append_personal, fit_factors, usable
from quarry.session import stored, work_folder
from quarry.sources.readers import read_table

#: Movies of a block. Two blocks have 250,000 pairs of movies, whose sums a task keeps in memory.
STRETCH = 500
#: Blocks of a small and of a huge catalogue: 10 and 20,100 pairs of blocks.
FEWEST_BLOCKS, MOST_BLOCKS = 4, 200
#: Ratings that a pair of blocks has in one task; if it has more, several tasks share its users.
RATINGS_AT_ONCE = 5_000_000
#: Movies whose factors a task holds at a time; more movies take further passes over the users.
MOVIES_AT_ONCE = 100_000


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """``(u_id, m_id, rating)``: the latest rating of each user and movie. A missing time counts as
    the earliest; of ratings made at the same time, the highest counts."""
    last = F.max(F.struct("time", "rating"))["rating"]
    return usable(ratings).groupBy("u_id", "m_id").agg(last.alias("rating"))


def shared_products(ratings: DataFrame, blocks: int, shares: int = 1) -> DataFrame:
    """``(a, b, product, square_a, square_b)``: each pair of movies once, with the ratings' products
    summed over the users who rated both. ``ratings`` has each movie's ``square``.

    The users of each pair of ``blocks`` are dealt over ``shares`` tasks.
    """
    # Never NULL: else Spark filters by it before one of two equal shuffles and runs both.
    block = F.coalesce(F.pmod(F.hash("m_id"), F.lit(blocks)), F.lit(0))
    rated = F.struct("m_id", F.col("rating").cast("long").alias("r"), "square")
    lists = ratings.withColumn("block", block).repartition("u_id").groupBy("u_id", "block").agg(F.collect_list(rated).alias("list"))
    first, second = (lists.select("u_id", F.col("block").alias(i), F.col("list").alias(xs)) for i, xs in (("i", "xs"), ("j", "ys")))
    task = F.expr("j * (j + 1) div 2 + i") * shares + F.pmod(F.xxhash64("u_id"), F.lit(shares))
    lists = first.join(second, "u_id").where("i <= j").select(task.cast("int").alias("task"), "i", "j", "xs", "ys")
    dealt = lists.repartitionById(blocks * (blocks + 1) // 2 * shares, "task")
    both = dealt.select("task", "i", "j", F.explode("xs").alias("x"), "ys").select("task", "i", "j", "x", F.explode("ys").alias("y"))
    both = both.where("i < j OR x.m_id < y.m_id").select("task", F.col("x.m_id").alias("a"), F.col("y.m_id").alias("b"), (F.col("x.r") * F.col("y.r")).alias("product"), F.col("x.square").alias("square_a"), F.col("y.square").alias("square_b"))
    sums = [F.sum("product").alias("product"), F.max("square_a").alias("square_a"), F.max("square_b").alias("square_b")]
    pairs = both.groupBy("task", "a", "b").agg(*sums).drop("task")  # "task" keeps the rows where they are
    return pairs if shares == 1 else pairs.groupBy("a", "b").agg(*sums)


def most_similar(ratings: DataFrame, movies: DataFrame, n: int = 10, stretch: int = STRETCH, at_once: int = RATINGS_AT_ONCE) -> DataFrame:
    """``(m_id, rank, similar_id, similar_name, similarity)``: each movie's ``n`` most similar ones by
    the cosine of their ratings, rounded to 9 decimals; ties by id."""
    rated, count = ratings.agg(F.approx_count_distinct("m_id"), F.count("*")).first()
    blocks = min(max(FEWEST_BLOCKS, -(-rated // stretch)), MOST_BLOCKS)
    shares = max(1, -(-2 * count // (blocks * at_once)))
    last = latest_ratings(ratings)
    lengths = last.groupBy("m_id").agg(F.sum(F.col("rating").cast("double") * F.col("rating")).alias("square"))
    pairs = shared_products(last.join(lengths, "m_id"), blocks, shares)
    cosine = F.round(F.col("product") / F.sqrt(F.col("square_a") * F.col("square_b")), 9)
    pairs = pairs.where("product > 0").select("a", "b", cosine.alias("similarity")).where("similarity > 0")
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("m_id"), F.col("b").alias("similar_id")), F.struct(F.col("b").alias("m_id"), F.col("a").alias("similar_id")))).alias("pair"), "similarity")
    top = top_k_per_group(both.select("pair.*", "similarity"), ["m_id"], [F.col("similarity").desc(), F.col("similar_id")], n)
    names = movies.select(F.col("movie_id").alias("similar_id"), F.col("movie_name").alias("similar_name"))
    return top.join(names, "similar_id", "left").select("m_id", F.col("rank").cast("int"), "similar_id", "similar_name", "similarity")


def _best_unseen(movies: np.ndarray, factors: np.ndarray, n: int):
    """Each user's ``n`` best movies among ``movies`` (sorted ids) that aren't in ``seen``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                users = np.stack([np.array(f, np.float64) for f in batch.column("features").to_pylist()])
                scores = users @ factors.T
                seen = batch.column("seen")
                row = np.repeat(np.arange(len(users)), seen.value_lengths().to_numpy())
                movie = seen.flatten().to_numpy()
                at = np.minimum(np.searchsorted(movies, movie), len(movies) - 1)
                known = movies[at] == movie
                scores[row[known], at[known]] = -np.inf
                best = _top(scores, min(n, len(movies)))
                user = np.repeat(np.arange(len(users)), best.shape[1])
                values = scores[user, best.ravel()]
                fine = np.isfinite(values)
                columns = [batch.column("u_id").take(pa.array(user[fine])), pa.array(movies[best.ravel()[fine]]), pa.array(values[fine])]
                yield pa.RecordBatch.from_arrays(columns, names=["u_id", "m_id", "prediction"])

    return run


def _top(scores: np.ndarray, n: int) -> np.ndarray:
    some = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    order = np.argsort(-np.take_along_axis(scores, some, axis=1), axis=1, kind="stable")
    return np.take_along_axis(some, order, axis=1)


def recommend_movies(ratings: DataFrame, movies: DataFrame, folder: str, n: int = 10, at_once: int = MOVIES_AT_ONCE) -> DataFrame:
    """``(u_id, rank, m_id, movie_name, prediction)``: for every user, the ``n`` movies with the
    highest predicted rating that the user hasn't rated; fewer if fewer are left.

    ``folder`` is a new shared folder for intermediate tables.
    """
    kept = usable(ratings)
    if kept.isEmpty():
        return ratings.sparkSession.createDataFrame([], "u_id int, rank int, m_id int, movie_name string, prediction double")
    model = fit_factors(kept)
    seen = kept.groupBy("u_id").agg(F.collect_set("m_id").alias("seen"))
    users = stored(model.userFactors.withColumnRenamed("id", "u_id").join(seen, "u_id"), folder, "users")
    items = stored(model.itemFactors, folder, "items")
    blocks, best = -(-items.count() // at_once), []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        if len(part):
            factors = np.array(part["features"].to_pylist(), np.float64)
            best.append(users.mapInArrow(_best_unseen(part["id"].to_numpy(), factors, n), "u_id int, m_id int, prediction double"))
    top = top_k_per_group(reduce(DataFrame.union, best), ["u_id"], [F.col("prediction").desc(), F.col("m_id")], n)
    names = movies.select(F.col("movie_id").alias("m_id"), "movie_name")
    return top.join(names, "m_id", "left").select("u_id", F.col("rank").cast("int"), "m_id", "movie_name", "prediction")


# Jobs over a folder of tables -------------------------------------------------------------


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return append_personal(read_table(spark, folder, "ratings"), read_table(spark, folder, "my_ratings"))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 movies most similar to each movie, by how the same users rated them."""
    return most_similar(_ratings(spark, folder), read_table(spark, folder, "movies"))


def movie_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 movies that each user hasn't rated and would probably like best."""
    return recommend_movies(_ratings(spark, folder), read_table(spark, folder, "movies"), work_folder(spark, "recommendations"))


# DuckDB statements of the same results, used by the tests -------------------------------

SIMILAR_MOVIES_SQL = """
WITH r AS (
  SELECT u_id, m_id, rating FROM (SELECT u_id, m_id, rating, time FROM ratings UNION ALL SELECT u_id, m_id, rating, time FROM my_ratings)
  WHERE u_id IS NOT NULL AND m_id IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY u_id, m_id ORDER BY time DESC NULLS LAST, rating DESC) = 1
), n AS (
  SELECT m_id, sum(rating * rating)::DOUBLE AS square FROM r GROUP BY m_id
), p AS (
  SELECT a.m_id, b.m_id AS similar_id, sum(a.rating * b.rating)::DOUBLE AS product
  FROM r a JOIN r b ON a.u_id = b.u_id AND a.m_id <> b.m_id GROUP BY ALL
), s AS (
  SELECT p.m_id, similar_id, round(product / sqrt(x.square * y.square), 9) AS similarity
  FROM p JOIN n x ON x.m_id = p.m_id JOIN n y ON y.m_id = similar_id WHERE product > 0
)
SELECT m_id, (row_number() OVER (PARTITION BY m_id ORDER BY similarity DESC, similar_id))::INTEGER AS rank,
       similar_id, movie_name AS similar_name, similarity
FROM s LEFT JOIN movies ON movie_id = similar_id
QUALIFY rank <= 10
"""
