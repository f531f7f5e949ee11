import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import words
from tests.oracle import assert_same_rows


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no bigint, value string")


def test_tokens_follow_single_space_split(spark):
    df = lines_df(spark, ["a  b  ", " a", "", "  ", "Tab\there", "x"])
    got = [(r.line_no, r.pos, r.token) for r in words.tokenize(df).orderBy("line_no", "pos").collect()]
    assert got == [
        (0, 1, "a"), (0, 2, ""), (0, 3, "b"),
        (1, 1, ""), (1, 2, "a"),
        (2, 1, ""),
        (4, 1, "Tab\there"),
        (5, 1, "x"),
    ]


def test_frequencies_sum_to_one_and_keep_case(spark):
    df = lines_df(spark, ["Word word word", "", "a,  b"])
    freqs = {r.word: (r["count"], r.frequency) for r in words.word_frequencies(words.count_words(df)).collect()}
    assert freqs["word"] == (2, 2 / 7)
    assert freqs["Word"][0] == 1
    assert freqs[""][0] == 2
    assert abs(sum(f for _, f in freqs.values()) - 1.0) < 1e-12


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_word_queries_match_duckdb(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip("folder missing")
    assert_same_rows(words.tokenize_lines(spark, folder), folder, words.TOKENIZE_LINES_SQL)
    assert_same_rows(words.word_counts(spark, folder), folder, words.WORD_COUNTS_SQL)
    assert_same_rows(words.word_frequency_report(spark, folder), folder, words.WORD_FREQUENCIES_SQL)


def test_approx_distinct_words_within_five_percent(spark, sf001):
    exact = words.word_counts(spark, sf001).count()
    approx = words.approx_distinct_words(spark, sf001).collect()[0][0]
    assert abs(approx - exact) / exact < 0.05
    assert approx == words.approx_distinct_words(spark, sf001).collect()[0][0]


def test_frequency_report_file(spark, sf001, scratch):
    freqs = words.word_frequency_report(spark, sf001)
    path = os.path.join(scratch, "freq-report")
    words.write_frequency_report(spark, freqs, path)
    words.write_frequency_report(spark, freqs, path)  # a rerun replaces the folder
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        lines = fh.read().split("\n")
    assert lines[:3] == ["", "Word frequencies", ""]
    body = [l for l in lines[3:] if l]
    assert len(body) == freqs.count()
    top = freqs.orderBy(F.col("count").desc(), F.col("word")).first()
    assert body[0].startswith(f"({top.word},{top['count']},") and body[0].endswith(") ")


def test_format_lines_renders_report_lines(spark):
    from quarry.functions import float_text, format_lines

    df = spark.createDataFrame([("a", 3, 0.0017401847)], "word string, count bigint, frequency double")
    got = format_lines(df, "(%s,%d,%s) ", "word", "count", float_text("frequency")).first().line
    assert got == "(a,3,0.0017401847) "
