import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import ratings as R
from quarry.sources.readers import read_dataset, read_table
from tests.oracle import assert_same_rows

CASES = [
    (R.append_ratings, R.APPEND_RATINGS_SQL),
    (R.drop_incomplete_ratings, R.DROP_INCOMPLETE_RATINGS_SQL),
    (R.ratings_split, R.RATINGS_SPLIT_SQL),
    (R.rating_rmse_movie_mean, R.RATING_RMSE_MOVIE_MEAN_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rating_queries_match_duckdb(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    for job, sql in CASES:
        assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_held_out_rows_are_exact_and_finite(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    pred = R.movie_rating_prediction(spark, folder)
    assert_same_rows(pred.drop("prediction"), folder, R.HELD_OUT_ROWS_SQL)
    assert pred.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    r = R.rating_rmse_als(spark, folder).first()
    assert r.scored == pred.count() and r.rmse >= 0 and math.isfinite(r.rmse)


def test_prediction_is_factor_dot_product(spark, sf001):
    split = R.ratings_split(spark, sf001)
    model = R.fit_factors(split.where(F.col("part") == "train"))
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    test = split.where(F.col("part") == "test").select(*R.RATING_COLUMNS)
    for r in R.predict(model, test).limit(200).collect():
        assert abs(float(users[r.u_id] @ items[r.m_id]) - r.prediction) < 1e-4


def test_planted_ratings_beat_the_mean(spark):
    # Made-up ratings with a planted low-rank structure: user taste times movie kind.
    rows = [(u, m, 1 + 2 * ((u % 2) == (m % 2)) + (u % 3 == 0), 1000 + u * 100 + m) for u in range(60) for m in range(40)]
    df = spark.createDataFrame(rows, "u_id int, m_id int, rating int, time int")
    split = R.with_part(df)
    model = R.fit_factors(split.where(F.col("part") == "train"))
    scored = R.predict(model, split.where(F.col("part") == "test"))
    err = R.rmse(scored).first().rmse
    mean_err = R.rmse(R.movie_mean_baseline(split)).first().rmse
    assert err < mean_err


def test_personal_predictions_cover_every_personal_row(spark, sf001):
    titled = "SELECT u_id, m_id, rating, movie_name FROM my_ratings LEFT JOIN movies ON m_id = movie_id"
    assert_same_rows(R.personal_predictions(spark, sf001).drop("prediction"), sf001, titled)


def test_dataset_reader_by_name(spark, sf001, scratch):
    path = os.path.join(scratch, "personal-csv")
    read_table(spark, sf001, "my_ratings").write.mode("overwrite").option("sep", ";").csv(path)
    back = read_dataset(spark, "personalRatings", path)
    assert back.columns == ["u_id", "m_id", "rating", "time"]
    assert back.count() == read_table(spark, sf001, "my_ratings").count()
    with pytest.raises(ValueError):
        read_dataset(spark, "nonsense", path)
