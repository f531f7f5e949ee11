"""Binary classification of clinical rows with elastic-net logistic regression.

Rows with a missing measurement are dropped; the eight measurements are packed in a fixed
order into one vector; the diagnosis is indexed by frequency (the more frequent value
becomes label 0.0). Training and test rows come from a keyed hash of the patient id, so the
split is the same on every run, partitioning and retry. The fit is Spark ML's distributed
L-BFGS/OWL-QN; the curve areas come from ``BinaryClassificationEvaluator`` with no binning,
which accumulates counts per partition instead of sorting all scores in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keyed import key_fraction
from quarry.sources.readers import read_csv_typed, read_table
from quarry.sources.schemas import CLINICAL_FEATURES, CLINICAL_SCHEMA

SEED = 11
TRAIN_SHARE = 0.7
MAX_ITER = 100
REG_PARAM = 0.3
ELASTIC_NET = 0.5
# Convergence tolerance of the optimiser; the iteration cap still applies.
TOLERANCE = 1e-10


def read_clinical(spark: SparkSession, path: str) -> DataFrame:
    """The comma-separated clinical file read with the declared column names."""
    return read_csv_typed(spark, path, CLINICAL_SCHEMA, sep=",", header=True)


def complete_rows(patients: DataFrame, features: list[str] = CLINICAL_FEATURES) -> DataFrame:
    """Rows with every measurement present (zeros are values, not gaps)."""
    return patients.dropna(subset=features)


def assemble(patients: DataFrame, features: list[str] = CLINICAL_FEATURES, out: str = "features") -> DataFrame:
    """Adds ``out``: the measurements as doubles in the given order, unscaled."""
    return VectorAssembler(inputCols=features, outputCol=out).transform(complete_rows(patients, features))


def fit_label_index(df: DataFrame, col: str = "diabetes", out: str = "label") -> StringIndexerModel:
    """Frequency-ordered index of the class values; ties go to the smaller value's text."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc").fit(df)


def split_parts(df: DataFrame, key: str = "patient_id", train_share: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    """Adds ``part``: 'train' when the keyed hash fraction is below ``train_share``."""
    return df.withColumn("part", F.when(key_fraction(seed, key) < train_share, "train").otherwise("test"))


@dataclass
class ClassifierRun:
    """A fitted classifier with its label mapping and scored test rows."""

    model: LogisticRegressionModel
    indexer: StringIndexerModel
    train: DataFrame
    test: DataFrame
    predictions: DataFrame

    def label_mapping(self, spark: SparkSession) -> DataFrame:
        """``(value, label)``: which class value became which label index."""
        return spark.createDataFrame(
            [(v, float(i)) for i, v in enumerate(self.indexer.labels)], "value string, label double"
        )


def prepare_rows(patients: DataFrame, seed: int = SEED) -> tuple[DataFrame, StringIndexerModel]:
    """Complete rows with ``label``, ``features`` and the keyed split fraction ``_u``."""
    kept = complete_rows(patients)
    indexer = fit_label_index(kept)
    rows = assemble(indexer.transform(kept)).withColumn("_u", key_fraction(seed, "patient_id"))
    return rows, indexer


def fit_and_score(
    rows: DataFrame,
    indexer: StringIndexerModel,
    train_share: float = TRAIN_SHARE,
    max_iter: int = MAX_ITER,
    reg: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
) -> ClassifierRun:
    """Fit on the rows whose split fraction is below ``train_share`` and score the rest."""
    parted = rows.withColumn("part", F.when(F.col("_u") < train_share, "train").otherwise("test"))
    train = parted.where(F.col("part") == "train")
    test = parted.where(F.col("part") == "test")
    model = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=elastic_net,
        standardization=True,
        fitIntercept=True,
        tol=TOLERANCE,
    ).fit(train)
    scored = model.transform(test).withColumn("p1", vector_to_array("probability")[1])
    return ClassifierRun(model, indexer, train, test, scored)


def run_classifier(
    patients: DataFrame,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
    reg: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
) -> ClassifierRun:
    """Index, assemble, split, fit and score the held-out rows.

    The model minimises the mean logistic loss plus ``reg * (elastic_net * L1 +
    (1 - elastic_net) / 2 * L2^2)`` of the coefficients of standardised features, with an
    unpenalised intercept; coefficients are reported on the original scale.
    """
    rows, indexer = prepare_rows(patients, seed)
    return fit_and_score(rows, indexer, train_share, max_iter, reg, elastic_net)


def coefficients(spark: SparkSession, run: ClassifierRun, features: list[str] = CLINICAL_FEATURES) -> DataFrame:
    """``(term, coefficient)``: the intercept and one coefficient per feature."""
    rows = [("intercept", float(run.model.intercept))]
    rows += [(name, float(v)) for name, v in zip(features, run.model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def scored_rows(run: ClassifierRun) -> DataFrame:
    """``(patient_id, label, probability, prediction)`` of every test row."""
    return run.predictions.select(
        "patient_id", "label", F.col("p1").alias("probability"), F.col("prediction").cast("double")
    )


def accuracy_counts(predictions: DataFrame) -> DataFrame:
    """``(correct, total, accuracy)`` over scored rows."""
    return predictions.agg(
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        F.count(F.lit(1)).alias("total"),
    ).select("correct", "total", (F.col("correct") / F.col("total")).alias("accuracy"))


# Curve areas are reported to 12 decimal places, so that the order in which partitions'
# trapezoids are summed cannot change the reported value.
METRIC_DECIMALS = 12


def curve_areas(scored: DataFrame, score: str, label: str = "label") -> tuple[float, float]:
    """Areas under the ROC and precision-recall curves, one point per distinct score."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0)
    rows = scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    roc = ev.setMetricName("areaUnderROC").evaluate(rows)
    pr = ev.setMetricName("areaUnderPR").evaluate(rows)
    return round(float(roc), METRIC_DECIMALS), round(float(pr), METRIC_DECIMALS)


def evaluate(run: ClassifierRun) -> tuple[int, float | None, float, float]:
    """Row count, accuracy, ROC area and PR area of the test rows, which are scored once."""
    scored = run.predictions.select("label", "prediction", "p1").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        acc = accuracy_counts(scored).first()
        return int(acc.total), float(acc.accuracy) if acc.total else None, *curve_areas(scored, "p1")
    finally:
        scored.unpersist()


def metrics(spark: SparkSession, run: ClassifierRun) -> DataFrame:
    """One row: accuracy, area under ROC and area under PR on the test rows."""
    _, accuracy, roc, pr = evaluate(run)
    return spark.createDataFrame(
        [(accuracy, roc, pr)],
        "accuracy double, area_under_roc double, area_under_pr double",
    )


def split_sweep(spark: SparkSession, patients: DataFrame, shares=(0.6, 0.7, 0.8)) -> DataFrame:
    """One row per training share with the held-out row count and metrics.

    Rows are indexed and assembled once and kept cached for all the fits.
    """
    rows, indexer = prepare_rows(patients)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    try:
        for share in shares:
            run = fit_and_score(rows, indexer, train_share=share)
            out.append((float(share), *evaluate(run)))
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        out,
        "train_share double, test_rows bigint, accuracy double, area_under_roc double, area_under_pr double",
    )


def fixed_score_areas(spark: SparkSession, patients: DataFrame, score: str = "glucose") -> DataFrame:
    """Curve areas of a fixed score column against the diagnosis (1 is positive)."""
    rows = patients.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("score"), (F.col("diabetes") == 1).cast("double").alias("label")
    )
    roc, pr = curve_areas(rows, "score")
    return spark.createDataFrame([(roc, pr)], "area_under_roc double, area_under_pr double")


def with_content_key(rows: DataFrame, name: str = "patient_id") -> DataFrame:
    """Adds ``name``: an md5 of the row's values, a split key for files without row ids.

    Identical rows get the same key and so land in the same part."""
    return rows.withColumn(name, F.md5(F.to_json(F.struct(*[F.col(c) for c in rows.columns]))))


def classifier_program(spark: SparkSession, csv_path: str, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Read the comma-separated clinical file, train and evaluate the classifier, show which
    diagnosis value became label 1.0, and return accuracy, ROC area and PR area."""
    run = run_classifier(with_content_key(read_clinical(spark, csv_path)), train_share=train_share)
    run.label_mapping(spark).show()
    return metrics(spark, run)


# Jobs over a folder of tables -------------------------------------------------------------


def _patients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patients")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """``(patient_id, features)`` with the eight measurements as doubles."""
    return assemble(_patients(spark, folder)).select("patient_id", vector_to_array("features").alias("features"))


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``(patient_id, diabetes, label)``: the more frequent diagnosis is label 0.0."""
    p = _patients(spark, folder)
    return fit_label_index(p).transform(p).select("patient_id", "diabetes", "label")


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """``(patient_id, part)``: the keyed, seeded 70/30 split."""
    return split_parts(_patients(spark, folder)).select("patient_id", "part")


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, coefficient)`` of the elastic-net logistic model."""
    return coefficients(spark, run_classifier(_patients(spark, folder)))


def predict_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with their probability of label 1.0 and prediction."""
    return scored_rows(run_classifier(_patients(spark, folder)))


def classification_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """``(correct, total, accuracy)`` on the test rows."""
    return accuracy_counts(run_classifier(_patients(spark, folder)).predictions)


def diabetes_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, ROC area and PR area of the classifier on the test rows."""
    return metrics(spark, run_classifier(_patients(spark, folder)))


def logistic_split_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out metrics for training shares of 60, 70 and 80 percent."""
    return split_sweep(spark, _patients(spark, folder))


def binary_metrics_fixed_score(spark: SparkSession, folder: str) -> DataFrame:
    """ROC and PR areas of glucose as a fixed score for the diagnosis."""
    return fixed_score_areas(spark, _patients(spark, folder))


# DuckDB statements of the same results, used by the tests -------------------------------

_FEATURE_LIST = ", ".join(f"{c}::DOUBLE" for c in CLINICAL_FEATURES)
_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in CLINICAL_FEATURES)

ASSEMBLE_FEATURES_SQL = f"""
SELECT patient_id, [{_FEATURE_LIST}] AS features FROM patients WHERE {_ALL_PRESENT}
"""

INDEX_LABELS_SQL = """
WITH f AS (SELECT diabetes, count(*) AS n FROM patients GROUP BY diabetes),
     top AS (SELECT diabetes FROM f ORDER BY n DESC, CAST(diabetes AS VARCHAR) LIMIT 1)
SELECT patient_id, p.diabetes, CASE WHEN p.diabetes = (SELECT diabetes FROM top) THEN 0.0 ELSE 1.0 END AS label
FROM patients p
"""

SPLIT_TRAIN_TEST_SQL = """
SELECT patient_id,
       CASE WHEN ('0x' || substr(md5('11:' || patient_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS part
FROM patients
"""

BINARY_METRICS_FIXED_SCORE_SQL = """
WITH s AS (SELECT glucose::DOUBLE AS score, CASE WHEN diabetes = 1 THEN 1 ELSE 0 END AS pos
           FROM patients WHERE glucose IS NOT NULL),
     g AS (SELECT score, sum(pos)::DOUBLE AS p, (count(*) - sum(pos))::DOUBLE AS n FROM s GROUP BY score),
     t AS (SELECT sum(p) AS tot_p, sum(n) AS tot_n FROM g),
     c AS (SELECT score, sum(p) OVER (ORDER BY score DESC) AS tp, sum(n) OVER (ORDER BY score DESC) AS fp FROM g),
     pts AS (SELECT score, fp / tot_n AS fpr, tp / tot_p AS tpr, tp / (tp + fp) AS prec FROM c, t),
     lagged AS (
       SELECT fpr, tpr, prec,
              lag(fpr, 1, 0) OVER (ORDER BY score DESC) AS fpr0,
              lag(tpr, 1, 0) OVER (ORDER BY score DESC) AS tpr0,
              coalesce(lag(prec) OVER (ORDER BY score DESC), first_value(prec) OVER (ORDER BY score DESC)) AS prec0
       FROM pts)
SELECT round(sum((fpr - fpr0) * (tpr + tpr0) / 2), 12) AS area_under_roc,
       round(sum((tpr - tpr0) * (prec + prec0) / 2), 12) AS area_under_pr
FROM lagged
"""
