"""Whole programs over raw files written from the tables."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import baskets, classify, events, numeric, posts, words
from quarry.sources import read_table


def test_word_frequency_program(spark, sf001, scratch):
    src = os.path.join(scratch, "text-src")
    read_table(spark, sf001, "text_lines").select("value").write.mode("overwrite").text(src)
    freqs = words.word_frequency_program(spark, src, os.path.join(scratch, "text-report"))
    assert freqs.exceptAll(words.word_frequency_report(spark, sf001)).count() == 0


def test_numeric_program_keeps_file_order(spark, sf001, scratch):
    table = read_table(spark, sf001, "number_lines")
    src = os.path.join(scratch, "numbers-src")
    table.orderBy("line_no").coalesce(1).select("value").write.mode("overwrite").text(src)
    rows = numeric.numeric_program(spark, src, os.path.join(scratch, "numbers-report"))
    ranked = table.select(F.row_number().over(Window.orderBy("line_no")).cast("long").alias("line_no"), "value")
    expected = numeric.lines_report_rows(numeric.parse_lines(ranked))
    assert rows.exceptAll(expected).count() == 0 and expected.exceptAll(rows).count() == 0


def test_world_events_program(spark, sf001, scratch):
    ev, codes = os.path.join(scratch, "events-src"), os.path.join(scratch, "codes-src")
    read_table(spark, sf001, "world_events").write.mode("overwrite").options(sep="\t", quote="", emptyValue="").csv(ev)
    read_table(spark, sf001, "event_codes").write.mode("overwrite").options(sep="\t", quote="", emptyValue="", header=True, ignoreTrailingWhiteSpace=False).csv(codes)
    digest = events.world_events_program(spark, ev, codes)
    assert digest.exceptAll(events.world_events_digest(spark, sf001)).count() == 0


def test_market_basket_program(spark, sf001, scratch):
    src = os.path.join(scratch, "retail-src")
    read_table(spark, sf001, "retail_lines").write.mode("overwrite").option("sep", ";").option("header", True).csv(src)
    got = baskets.market_basket_program(spark, src)
    assert got.exceptAll(baskets.market_basket_rules(spark, sf001)).count() == 0


def test_classifier_program(spark, sf001, scratch):
    src = os.path.join(scratch, "clinical-src")
    read_table(spark, sf001, "patients").drop("patient_id").write.mode("overwrite").option("header", True).csv(src)
    m = classify.classifier_program(spark, src).first()
    assert 0.5 < m.area_under_roc <= 1 and 0 < m.accuracy <= 1


def test_post_programs(spark, sf001, scratch):
    src = os.path.join(scratch, "posts-src")
    read_table(spark, sf001, "posts").write.mode("overwrite").json(src)
    results = posts.post_sql_program(spark, src, os.path.join(scratch, "posts-export"))
    assert results["top_devices"].exceptAll(posts.top_devices(spark, sf001)).count() == 0
    report = posts.language_program(spark, src)
    assert report.count() > 0


def test_rating_program(spark, sf001, scratch):
    from quarry.plans import ratings

    paths = {}
    for name in ("ratings", "my_ratings", "movies"):
        paths[name] = os.path.join(scratch, f"{name}-src")
        read_table(spark, sf001, name).write.mode("overwrite").option("sep", ";").csv(paths[name])
    got = ratings.run_rating_job(spark, paths["ratings"], paths["my_ratings"], paths["movies"])
    assert got.columns == ["u_id", "m_id", "rating", "time", "prediction"]
    expected = ratings.movie_rating_prediction(spark, sf001).drop("prediction")
    assert got.drop("prediction").exceptAll(expected).count() == 0
    assert expected.exceptAll(got.drop("prediction")).count() == 0
