import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from quarry.plans import numeric
from tests.oracle import assert_same_rows

# Five small integer lines whose per-line and overall results are worked out by hand.
EXAMPLE = ["4 10 4 6", "15 2 9 9", "20 5 8", "31 7", "140 65"]


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no bigint, value string")


def test_worked_example(spark):
    parsed = numeric.parse_lines(lines_df(spark, EXAMPLE))
    stats = numeric.line_stats(parsed).orderBy("line_no").collect()
    assert [r.line_sum for r in stats] == [24, 35, 33, 38, 205]
    assert [r.sum_mult5 for r in stats] == [10, 15, 25, 0, 205]
    assert [r.line_max for r in stats] == [10, 15, 20, 31, 140]
    assert [r.line_min for r in stats] == [4, 2, 5, 7, 65]
    assert [r.distinct_nums for r in stats] == [[4, 10, 6], [15, 2, 9], [20, 5, 8], [31, 7], [140, 65]]
    t = numeric.totals(numeric.line_stats(parsed)).first()
    assert (t.total_sum, t.sum_mult5, t.max_value, t.min_value) == (335, 255, 140, 2)
    assert sorted(r.n for r in numeric.distinct_values(parsed).collect()) == [2, 4, 5, 6, 7, 8, 9, 10, 15, 20, 31, 65, 140]


def test_report_lists_each_distinct_integer_in_a_row_of_its_own(spark):
    rows = numeric.lines_report_rows(numeric.parse_lines(lines_df(spark, EXAMPLE))).collect()
    assert [tuple(r) for r in rows if r.section == "overall"] == [("overall", None, 335, 255, 140, 2, None)]
    distinct = [r for r in rows if r.section == "distinct"]
    assert sorted(int(r.distinct_values) for r in distinct) == [2, 4, 5, 6, 7, 8, 9, 10, 15, 20, 31, 65, 140]
    assert len(rows) == len(EXAMPLE) + 1 + len(distinct)


def test_sums_exceed_32_bits_and_negatives(spark):
    parsed = numeric.parse_lines(lines_df(spark, ["2000000000 2000000000 -15", "9", "100"]))
    t = numeric.totals(numeric.line_stats(parsed)).first()
    assert t.total_sum == 4000000094 and t.sum_mult5 == 4000000085
    ranks = [r.line_sum_text for r in numeric.smallest_sums_as_text(numeric.line_stats(parsed)).collect()]
    assert ranks == ["100", "3999999985", "9"]


def test_empty_input_totals(spark):
    parsed = numeric.parse_lines(lines_df(spark, []))
    t = numeric.totals(numeric.line_stats(parsed)).first()
    assert (t.total_sum, t.sum_mult5, t.max_value, t.min_value) == (0, 0, None, None)


def test_bad_token_fails(spark):
    parsed = numeric.parse_lines(lines_df(spark, ["1 x 3"]))
    with pytest.raises((PySparkException, Py4JJavaError)):
        parsed.collect()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_numeric_queries_match_duckdb(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    assert_same_rows(numeric.parse_number_lines(spark, folder), folder, numeric.PARSE_NUMBER_LINES_SQL)
    assert_same_rows(numeric.flatten_numbers(spark, folder), folder, numeric.FLATTEN_NUMBERS_SQL)
    assert_same_rows(numeric.number_totals(spark, folder), folder, numeric.NUMBER_TOTALS_SQL)
    assert_same_rows(numeric.distinct_numbers(spark, folder), folder, numeric.DISTINCT_NUMBERS_SQL)
    assert_same_rows(numeric.smallest_line_sums(spark, folder), folder, numeric.SMALLEST_LINE_SUMS_SQL)
    assert_same_rows(numeric.numeric_lines_report(spark, folder), folder, numeric.NUMERIC_LINES_REPORT_SQL)


def test_numeric_report_file(spark, scratch):
    path = os.path.join(scratch, "numeric-report")
    numeric.write_numeric_report(spark, lines_df(spark, EXAMPLE), path)
    numeric.write_numeric_report(spark, lines_df(spark, EXAMPLE), path)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(path, parts[0]), encoding="utf-8").read().split("\n")
    i = text.index("Sum of each line")
    assert text[i + 2: i + 7] == ["24", "35", "33", "38", "205"]
    assert "335" in text


def test_report_keeps_order_on_very_long_lines(spark, scratch):
    long_line = " ".join(str(i) for i in range(70_000))
    path = os.path.join(scratch, "numeric-report-long")
    numeric.write_numeric_report(spark, lines_df(spark, [long_line, "7 7"]), path)
    part = [p for p in os.listdir(path) if p.startswith("part-")][0]
    text = open(os.path.join(path, part), encoding="utf-8").read().split("\n")
    start = text.index("All numbers") + 2
    flat = text[start: start + 70_002]
    assert flat == [f"{i} " for i in range(70_000)] + ["7 ", "7 "]


@pytest.mark.parametrize("token", ["12\t", " 12", "1.0", "", "x", "12\n"])
def test_only_whole_integer_tokens_pass(spark, token):
    with pytest.raises((PySparkException, Py4JJavaError)):
        numeric.parse_lines(lines_df(spark, ["1 " + token])).collect()
