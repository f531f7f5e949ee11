import math
import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.plans import classify as C
from tests.oracle import assert_same_rows

CASES = [
    (C.assemble_features, C.ASSEMBLE_FEATURES_SQL),
    (C.index_labels, C.INDEX_LABELS_SQL),
    (C.split_train_test, C.SPLIT_TRAIN_TEST_SQL),
    (C.binary_metrics_fixed_score, C.BINARY_METRICS_FIXED_SCORE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_classify_queries_match_duckdb(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    for job, sql in CASES:
        assert_same_rows(job(spark, folder), folder, sql)


@pytest.fixture(scope="module")
def run(spark, sf001):
    return C.run_classifier(C.read_table(spark, sf001, "patients"))


def test_probability_is_sigmoid_of_linear_score(spark, run):
    w = run.model.coefficients.toArray()
    b = run.model.intercept
    rows = run.predictions.select(vector_to_array("features").alias("x"), "p1", "prediction").collect()
    for r in rows:
        p = 1 / (1 + math.exp(-(np.dot(w, r.x) + b)))
        assert abs(p - r.p1) < 1e-9
        assert r.prediction == (1.0 if r.p1 > 0.5 else 0.0)


def test_fit_is_converged(spark, sf001, run):
    tight = C.LogisticRegression(
        maxIter=2000, regParam=C.REG_PARAM, elasticNetParam=C.ELASTIC_NET, tol=1e-14
    ).fit(run.train)
    a = np.concatenate([[run.model.intercept], run.model.coefficients.toArray()])
    b = np.concatenate([[tight.intercept], tight.coefficients.toArray()])
    assert np.all((np.abs(a - b) <= 1e-4) | (np.abs(a - b) <= 0.01 * np.abs(b)))


def test_metrics_and_mapping(spark, run):
    m = C.metrics(spark, run).first()
    assert 0.5 < m.area_under_roc <= 1.0 and 0 < m.area_under_pr <= 1.0 and 0 < m.accuracy <= 1.0
    mapping = {r.value: r.label for r in run.label_mapping(spark).collect()}
    assert set(mapping.values()) == {0.0, 1.0}
    counts = {r.part: r["count"] for r in run.predictions.groupBy("part").count().collect()}
    assert set(counts) == {"test"}


def test_split_is_partition_independent(spark, sf001):
    p = C.read_table(spark, sf001, "patients")
    a = {r.patient_id: r.part for r in C.split_parts(p).collect()}
    b = {r.patient_id: r.part for r in C.split_parts(p.repartition(7)).collect()}
    assert a == b


def test_label_index_prefers_majority(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "patient_id bigint, diabetes int")
    got = {r.diabetes: r.label for r in C.fit_label_index(df).transform(df).collect()}
    assert got == {1: 0.0, 0: 1.0}
    tie = spark.createDataFrame([(1, 1), (2, 0)], "patient_id bigint, diabetes int")
    got = {r.diabetes: r.label for r in C.fit_label_index(tie).transform(tie).collect()}
    assert got == {0: 0.0, 1: 1.0}


def test_tied_scores_form_one_point(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 1.0)], "s double, label double")
    roc, pr = C.curve_areas(df, "s")
    assert abs(roc - 0.5) < 1e-12


def test_clinical_file_round_trip(spark, sf001, scratch):
    p = C.read_table(spark, sf001, "patients").drop("patient_id")
    path = os.path.join(scratch, "clinical-csv")
    p.write.mode("overwrite").option("header", True).csv(path)
    back = C.read_clinical(spark, path)
    assert back.columns == p.columns
    assert back.exceptAll(p).count() == 0 and p.exceptAll(back).count() == 0
