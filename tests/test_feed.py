import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.jsonlines import FEED_STATUSES, classify_line
from quarry.plans import feed as FD
from quarry.sources.readers import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_feed_queries_match_duckdb(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    assert_same_rows(FD.feed_line_validation(spark, folder), folder, FD.FEED_LINE_VALIDATION_SQL)
    assert_same_rows(FD.extract_json_body(spark, folder), folder, FD.EXTRACT_JSON_BODY_SQL)
    records = FD.valid_records(read_table(spark, folder, "feed_lines"))
    counts = FD.hashtag_counts_by_file(records)
    assert_same_rows(counts, folder, FD.HASHTAG_COUNTS_BY_FILE_SQL)
    assert_same_rows(FD.top_hashtags_by_file(counts), folder, FD.TOP_HASHTAGS_BY_FILE_SQL)
    assert_same_rows(FD.feed_hashtag_counts(spark, folder), folder, FD.HASHTAG_COUNTS_BY_FILE_SQL)
    assert_same_rows(FD.feed_top_hashtags(spark, folder), folder, FD.TOP_HASHTAGS_BY_FILE_SQL)
    assert_same_rows(FD.feed_status_counts(spark, folder), folder, FD.FEED_STATUS_COUNTS_SQL)


# Made-up raw lines covering every defect a feed line can have.
EDGE_LINES = {
    '{"info":1}': ("no_body", None),
    '{"body":null}': ("null_body", None),
    '{"body":1}': ("valid", "1"),
    '{"body":1.50}': ("valid", "1.50"),
    '{"body":-2e3}': ("valid", "-2e3"),
    '{"body":true}': ("valid", "true"),
    '{"body":"x"}': ("valid", "x"),
    '{"body":"\\u00e9\\n"}': ("valid", "é\n"),
    '{"body":{"a":1}}': ("nested_body", None),
    '{"body":[1]}': ("nested_body", None),
    "[1]": ("not_object", None),
    "42": ("not_object", None),
    "null": ("not_object", None),
    '"just text"': ("not_object", None),
    "bad": ("bad_json", None),
    '{"body":"a"} x': ("bad_json", None),
    '{"body":"a"}{"b":1}': ("bad_json", None),
    '{"body": NaN}': ("bad_json", None),
    '{"body": ': ("bad_json", None),
    "": ("blank", None),
    " \t ": ("blank", None),
    ' {"body":"padded"} ': ("valid", "padded"),
    '{"body":"a"},{"body":"b"}': ("bad_json", None),
    '{"body":"a"}],[1': ("bad_json", None),
    '{"body":"a"},"k":1': ("bad_json", None),
    '{"body":"a","body":"b"}': ("valid", "b"),
    '{"body":"tab\there"}': ("bad_json", None),
    '{"a":' + "[" * 20_000 + "]" * 20_000 + ',"body":"deep"}': ("valid", "deep"),
    '{"body":' + '{"a":' * 20_000 + "1" + "}" * 20_000 + "}": ("nested_body", None),
    '{"a":' + "[" * 20_000 + "]" * 19_999 + ',"body":"unclosed"}': ("bad_json", None),
    '{"a":' + "[" * 20_000 + "}" + "]" * 19_999 + ',"body":"mismatched"}': ("bad_json", None),
}


def test_classify_edge_lines_in_python():
    for line, expected in EDGE_LINES.items():
        assert classify_line(line) == expected, line


def test_classify_edge_lines_in_spark(spark):
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(EDGE_LINES)], "line_id bigint, file_name string, line string")
    got = {r.line: (r.status, r.body) for r in FD.line_status(df).collect()}
    assert got == EDGE_LINES


def test_quarantine_holds_every_bad_line(spark, sf001, scratch):
    statuses = FD.line_status(read_table(spark, sf001, "feed_lines"))
    path = os.path.join(scratch, "quarantine")
    FD.write_quarantine(statuses, path)
    FD.write_quarantine(statuses, path)
    back = spark.read.parquet(path)
    assert back.count() == statuses.where(F.col("status") != "valid").count()
    per_status = {r.status: r["count"] for r in statuses.groupBy("status").count().collect()}
    assert set(per_status) <= set(FEED_STATUSES)
    assert sum(per_status.values()) == statuses.count()
