"""Rating prediction with an explicit-feedback factor model (alternating least squares).

The corpus and the personal ratings are combined as a bag union, incomplete rows are
dropped and a keyed hash of ``(user, movie, time)`` splits them in half, so identical rows
always land in the same half and the split survives retries and repartitioning. Spark ML's
block ALS partitions users and items and shuffles only factor blocks between iterations;
when the cluster names a shared checkpoint folder its lineage is cut there. Test rows whose
user or movie never occurs in training cannot be scored and are dropped, never scored NaN.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keyed import key_fraction
from quarry.operators.cleaning import drop_incomplete
from quarry.operators.joins import lookup_join
from quarry.session import enable_checkpoints
from quarry.sources.readers import read_dataset, read_table

RATING_COLUMNS = ["u_id", "m_id", "rating", "time"]
SEED = 11
RANK = 10
MAX_ITER = 3
REG_PARAM = 0.01
TRAIN_SHARE = 0.5


def append_personal(ratings: DataFrame, personal: DataFrame) -> DataFrame:
    """Bag union of corpus and personal ratings on the four rating columns."""
    return ratings.select(*RATING_COLUMNS).unionByName(personal.select(*RATING_COLUMNS))


def usable(ratings: DataFrame) -> DataFrame:
    """Rows that have a user, a movie and a rating (a missing time is allowed)."""
    return ratings.where(F.col("u_id").isNotNull() & F.col("m_id").isNotNull() & F.col("rating").isNotNull())


def with_part(ratings: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    """Adds ``part``: 'train' when the keyed hash of (user, movie, time) is below the share."""
    u = key_fraction(seed, "u_id", "m_id", "time")
    return ratings.withColumn("part", F.when(u < train_share, "train").otherwise("test"))


def factor_blocks(ratings: int) -> int:
    """Blocks for that many ratings: 8 up to 64 million, then with the square root, since every task
    keeps a buffer for each block of the other side (a trillion ratings: 1,000 blocks)."""
    return max(8, math.isqrt(ratings) // 1_000)


def fit_factors(
    train: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg: float = REG_PARAM,
    seed: int = SEED,
    blocks: int | None = None,
) -> ALSModel:
    """Explicit-feedback ALS over ``(u_id, m_id, rating)``; unscorable pairs are dropped.

    Users and movies are split into ``blocks`` each, one task a block. The fitted factors depend
    on the blocks, so their number follows from the ratings alone (see :func:`factor_blocks`) and
    the same ratings give the same model on any cluster.
    """
    enable_checkpoints(train.sparkSession)
    blocks = blocks or factor_blocks(train.count())
    als = ALS(
        userCol="u_id",
        itemCol="m_id",
        ratingCol="rating",
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        implicitPrefs=False,
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        seed=seed,
    )
    return als.fit(train.select("u_id", "m_id", F.col("rating").cast("float").alias("rating")))


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Adds a double ``prediction`` to the pairs whose user and movie the model knows."""
    out = model.transform(pairs).withColumn("prediction", F.col("prediction").cast("double"))
    return out.where(~F.isnan("prediction"))


# Metrics are reported to 12 decimal places: the order in which partitions are summed moves
# the last bits of a floating-point mean, and rounding keeps the reported value the same
# whatever the partitioning.
METRIC_DECIMALS = 12


def rmse(scored: DataFrame, prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """``(scored, rmse)``: row count and root mean squared error."""
    return scored.agg(
        F.count(F.lit(1)).alias("scored"),
        F.round(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))), METRIC_DECIMALS).alias("rmse"),
    )


def movie_mean_baseline(split: DataFrame) -> DataFrame:
    """Test rows scored by their movie's mean training rating (duplicates counted)."""
    means = (
        split.where(F.col("part") == "train")
        .groupBy("m_id")
        .agg(F.avg(F.col("rating").cast("double")).alias("prediction"))
    )
    return split.where(F.col("part") == "test").join(means, "m_id", "inner")


def factors(model: ALSModel) -> DataFrame:
    """``(kind, id, features)``: the learned user and item factor vectors."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")
    return users.unionByName(items)


def held_out_predictions(ratings: DataFrame, personal: DataFrame) -> DataFrame:
    """Train on the training half of the combined ratings and score the test half."""
    split = with_part(usable(append_personal(ratings, personal)))
    model = fit_factors(split.where(F.col("part") == "train"))
    test = split.where(F.col("part") == "test").select(*RATING_COLUMNS)
    return predict(model, test).select(*RATING_COLUMNS, "prediction")


def personal_scores(ratings: DataFrame, personal: DataFrame, movies: DataFrame) -> DataFrame:
    """Scores of the personal rows from a model trained on all usable ratings, with titles."""
    kept = usable(append_personal(ratings, personal))
    model = fit_factors(kept)
    scored = predict(model, personal.select("u_id", "m_id", "rating"))
    titles = movies.select(F.col("movie_id"), "movie_name")
    named = lookup_join(scored, titles, F.col("m_id") == F.col("movie_id"), how="left")
    return named.select("u_id", "m_id", "rating", "movie_name", "prediction")


def run_rating_job(spark: SparkSession, ratings_path: str, personal_path: str, movies_path: str) -> DataFrame:
    """The whole program over ';'-separated files: show the movies, print the held-out RMSE
    and return the held-out predictions."""
    ratings = read_dataset(spark, "ratings", ratings_path)
    personal = read_dataset(spark, "personalRatings", personal_path)
    movies = read_dataset(spark, "movies", movies_path)
    movies.show()
    predictions = held_out_predictions(ratings, personal)
    print(rmse(predictions).first())
    return predictions


# Jobs over a folder of tables -------------------------------------------------------------


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "ratings"), read_table(spark, folder, "my_ratings")


def append_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus and personal ratings as one bag of rows."""
    return append_personal(*_tables(spark, folder))


def drop_incomplete_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows with no missing value."""
    return drop_incomplete(read_table(spark, folder, "ratings"))


def ratings_split(spark: SparkSession, folder: str) -> DataFrame:
    """Usable combined ratings with their 'train' or 'test' part."""
    return with_part(usable(append_personal(*_tables(spark, folder))))


def fit_als(spark: SparkSession, folder: str) -> DataFrame:
    """``(kind, id, features)``: user and movie factors of the training-half model."""
    split = ratings_split(spark, folder)
    return factors(fit_factors(split.where(F.col("part") == "train")))


def movie_rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ratings scored by the factor model."""
    return held_out_predictions(*_tables(spark, folder))


def rating_rmse_als(spark: SparkSession, folder: str) -> DataFrame:
    """``(scored, rmse)`` of the factor model on the held-out half."""
    return rmse(movie_rating_prediction(spark, folder))


def rating_rmse_movie_mean(spark: SparkSession, folder: str) -> DataFrame:
    """``(scored, rmse)`` of the movie-mean baseline on the held-out half."""
    return rmse(movie_mean_baseline(ratings_split(spark, folder)))


def personal_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The personal ratings scored by a model trained on all ratings, with titles."""
    ratings, personal = _tables(spark, folder)
    return personal_scores(ratings, personal, read_table(spark, folder, "movies"))


# DuckDB statements of the same results, used by the tests -------------------------------

APPEND_RATINGS_SQL = """
SELECT u_id, m_id, rating, time FROM ratings
UNION ALL
SELECT u_id, m_id, rating, time FROM my_ratings
"""

DROP_INCOMPLETE_RATINGS_SQL = """
SELECT * FROM ratings WHERE u_id IS NOT NULL AND m_id IS NOT NULL AND rating IS NOT NULL AND time IS NOT NULL
"""

RATINGS_SPLIT_SQL = f"""
SELECT u_id, m_id, rating, time,
       CASE WHEN ('0x' || substr(md5('11:' || u_id::VARCHAR || ':' || m_id::VARCHAR || ':'
                                      || coalesce(time::VARCHAR, '')), 1, 8))::BIGINT / 4294967296.0 < 0.5
            THEN 'train' ELSE 'test' END AS part
FROM ({APPEND_RATINGS_SQL}) a
WHERE u_id IS NOT NULL AND m_id IS NOT NULL AND rating IS NOT NULL
"""

RATING_RMSE_MOVIE_MEAN_SQL = f"""
WITH s AS ({RATINGS_SPLIT_SQL}),
     m AS (SELECT m_id, avg(rating::DOUBLE) AS prediction FROM s WHERE part = 'train' GROUP BY m_id)
SELECT count(*)::BIGINT AS scored, round(sqrt(avg((m.prediction - s.rating) ^ 2)), 12) AS rmse
FROM s JOIN m USING (m_id) WHERE s.part = 'test'
"""

# The rows (not the values) that the held-out prediction must score.
HELD_OUT_ROWS_SQL = f"""
WITH s AS ({RATINGS_SPLIT_SQL})
SELECT u_id, m_id, rating, time FROM s t
WHERE part = 'test'
  AND EXISTS (SELECT 1 FROM s x WHERE x.part = 'train' AND x.u_id = t.u_id)
  AND EXISTS (SELECT 1 FROM s y WHERE y.part = 'train' AND y.m_id = t.m_id)
"""
