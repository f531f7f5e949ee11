"""Raw feed lines: validation, quarantine of defective lines and body extraction.

These are the batch forms of what the streaming jobs do per arriving file: the same column
expressions serve both, so a stream batch equals this job run on that batch's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.jsonlines import classify_json_line, plain_text
from quarry.functions.text import body_hashtags
from quarry.operators.partitioning import spread
from quarry.operators.ranking import top_k_per_group
from quarry.sources.readers import read_table


def line_status(feed: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``status`` (see :data:`quarry.functions.jsonlines.FEED_STATUSES`) and ``body``.

    Python only gets the lines that Spark can't confirm as records with a plain text.
    """
    known = feed.withColumn("_text", plain_text(line))
    rest = known.withColumn("_c", classify_json_line(F.when(F.col("_text").isNull(), F.col(line))))
    status = F.when(F.col("_text").isNotNull(), "valid").otherwise(F.col("_c.status"))
    return rest.select(*feed.columns, status.alias("status"), F.coalesce("_text", "_c.body").alias("body"))


def valid_records(feed: DataFrame, line: str = "line") -> DataFrame:
    """Only the valid records, with their ``body`` text."""
    return line_status(feed, line).where(F.col("status") == "valid").drop("status")


def write_quarantine(statuses: DataFrame, path: str) -> None:
    """Write every line that is not a valid record, with its status, as a Parquet table
    partitioned by status; a rerun replaces the table."""
    bad = statuses.where(F.col("status") != "valid").drop("body")
    bad.write.mode("overwrite").partitionBy("status").parquet(path)


def hashtag_counts_by_file(records: DataFrame) -> DataFrame:
    """``(file_name, tag, count)``: body hashtags counted separately for each source file."""
    tags = records.select("file_name", F.explode(body_hashtags("body")).alias("tag"))
    return tags.groupBy("file_name", "tag").agg(F.count(F.lit(1)).alias("count"))


def top_hashtags_by_file(counts: DataFrame, n: int = 10) -> DataFrame:
    """``(file_name, rank, tag, count)``: each file's ``n`` most frequent tags, ties by tag."""
    ranked = top_k_per_group(counts, ["file_name"], [F.col("count").desc(), F.col("tag").asc()], n)
    return ranked.select("file_name", F.col("rank").cast("int"), "tag", "count")


def top_list_lines(top: DataFrame) -> DataFrame:
    """``tag<TAB>[count]`` text of a top list, with its file and rank for ordering."""
    return top.select(
        "file_name", "rank", F.format_string("%s\t[%d]", F.col("tag"), F.col("count")).alias("line")
    )


# Jobs over a folder of tables -------------------------------------------------------------


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "feed_lines"))


def extract_json_body(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, raw, body)`` of every valid record."""
    return valid_records(_feed(spark, folder)).select("line_id", F.col("line").alias("raw"), "body")


def feed_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, file_name, status)`` of every line."""
    return line_status(_feed(spark, folder)).select("line_id", "file_name", "status")


def feed_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, tag, count)`` over the whole feed table in one batch: the batch twin of
    the per-batch stream counts, for backfills and reconciliation."""
    return hashtag_counts_by_file(valid_records(_feed(spark, folder)))


def feed_top_hashtags(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """``(file_name, rank, tag, count)``: each feed file's ``n`` most frequent hashtags."""
    return top_hashtags_by_file(feed_hashtag_counts(spark, folder), n)


def feed_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, status, lines)``: how many lines of each feed file have each status."""
    statuses = line_status(_feed(spark, folder))
    return statuses.groupBy("file_name", "status").agg(F.count(F.lit(1)).alias("lines"))


# DuckDB statements of the same results, used by the tests -------------------------------

FEED_LINE_VALIDATION_SQL = r"""
SELECT line_id, file_name,
  CASE WHEN regexp_full_match(line, '[ \t\n\r\f\v]*') THEN 'blank'
       WHEN NOT json_valid(line) THEN 'bad_json'
       WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
       WHEN json_extract(line, '$.body') IS NULL THEN 'no_body'
       WHEN json_type(json_extract(line, '$.body')) = 'NULL' THEN 'null_body'
       WHEN json_type(json_extract(line, '$.body')) IN ('OBJECT', 'ARRAY') THEN 'nested_body'
       ELSE 'valid' END AS status
FROM feed_lines
"""

EXTRACT_JSON_BODY_SQL = f"""
SELECT f.line_id, f.line AS raw, json_extract_string(f.line, '$.body') AS body
FROM feed_lines f JOIN ({FEED_LINE_VALIDATION_SQL}) v USING (line_id)
WHERE v.status = 'valid'
"""

HASHTAG_COUNTS_BY_FILE_SQL = f"""
SELECT file_name, tag, count(*)::BIGINT AS count FROM (
  SELECT file_name, unnest(list_filter(string_split(body, ' '), lambda t: starts_with(t, '#'))) AS tag
  FROM ({EXTRACT_JSON_BODY_SQL}) b JOIN feed_lines USING (line_id)
) t GROUP BY file_name, tag
"""

TOP_HASHTAGS_BY_FILE_SQL = f"""
SELECT file_name, CAST(rank AS INTEGER) AS rank, tag, count FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY count DESC, tag) AS rank
  FROM ({HASHTAG_COUNTS_BY_FILE_SQL}) c
) r WHERE rank <= 10
"""

FEED_STATUS_COUNTS_SQL = f"""
SELECT file_name, status, count(*)::BIGINT AS lines FROM ({FEED_LINE_VALIDATION_SQL}) v GROUP BY file_name, status
"""
