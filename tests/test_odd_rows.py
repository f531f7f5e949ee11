"""Every table job runs over the copy of the tables with NULLs, repeated rows and keys."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import baskets, classify, cluster, events, feed, numeric, posts, ratings, words
from tests.oracle import duckdb_rows

JOBS = [
    baskets.market_basket_rules, baskets.frequent_itemsets, baskets.association_rules,
    classify.diabetes_classifier, classify.fit_logistic, classify.predict_logistic,
    classify.classification_accuracy, classify.logistic_split_sweep,
    events.world_events_digest,
    numeric.numeric_lines_report,
    words.approx_distinct_words, posts.approx_distinct_authors, posts.post_language_report,
    ratings.movie_rating_prediction, ratings.fit_als, ratings.rating_rmse_als, ratings.personal_predictions,
    cluster.hash_text_features, cluster.cluster_post_texts,
    feed.extract_json_body, feed.feed_line_validation,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_runs_on_odd_rows(spark, odd, job):
    rows = job(spark, odd).collect()
    for r in rows:
        for v in r:
            if isinstance(v, float):
                assert not math.isnan(v)


def test_sweep_test_rows_are_exact(spark, sf001):
    got = {r.train_share: r for r in classify.logistic_split_sweep(spark, sf001).collect()}
    for share in (0.6, 0.7, 0.8):
        features = " AND ".join(f"{c} IS NOT NULL" for c in classify.CLINICAL_FEATURES)
        _, rows = duckdb_rows(sf001, f"""
            SELECT count(*) FROM patients WHERE {features}
              AND ('0x' || substr(md5('11:' || patient_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 >= {share}""")
        assert got[share].test_rows == rows[0][0]
    assert got[0.6].test_rows >= got[0.7].test_rows >= got[0.8].test_rows


def test_accuracy_is_correct_over_total(spark, sf001):
    r = classify.classification_accuracy(spark, sf001).first()
    assert r.accuracy == r.correct / r.total
    assert r.total == classify.predict_logistic(spark, sf001).count()


def test_language_report_sections(spark, sf001):
    report = posts.post_language_report(spark, sf001)
    per_section = {r.section: r["count"] for r in report.where(F.col("part") == 1).groupBy("section").count().collect()}
    assert per_section[0] == posts.posts_by_language(spark, sf001).count()
    assert per_section[1] == posts.top_languages_with_null(spark, sf001).count()
    assert per_section[2] == posts.top_devices(spark, sf001).count()
    assert per_section[3] == posts.top_posts_by_friends(spark, sf001).count()


def test_personal_predictions_carry_titles(spark, sf001):
    got = ratings.personal_predictions(spark, sf001)
    movies = ratings.read_table(spark, sf001, "movies")
    joined = got.join(movies, got.m_id == movies.movie_id, "left")
    assert joined.where(got.movie_name.eqNullSafe(movies.movie_name)).count() == joined.count()
