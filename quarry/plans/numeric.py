"""Integer lines: parse, per-line sums and extremes, totals over everything, and the report.

Per-line results are array expressions evaluated where the line is read. Totals fold the
per-line results (``sum`` of line sums, ``max`` of line maxima) so the values are never
exploded just to be added up; one aggregate computes all four totals in a single pass with
a partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import (
    parse_int_array,
    row_distinct,
    row_max,
    row_min,
    row_sum,
    row_sum_multiples,
)
from quarry.operators.ranking import take_ordered
from quarry.operators.report import report_lines, sectioned_report, write_report
from quarry.sources.readers import read_numbered_lines, read_table


def parse_lines(lines: DataFrame, key: str = "line_no", col: str = "value") -> DataFrame:
    """``(key, nums)``: each line as an ordered array of 64-bit integers."""
    return lines.select(F.col(key), parse_int_array(col).alias("nums"))


def flatten(parsed: DataFrame, key: str = "line_no") -> DataFrame:
    """One row per integer occurrence: ``(key, pos, n)`` with a 1-based position."""
    return parsed.select(F.col(key), F.posexplode("nums")).select(
        F.col(key), (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("n")
    )


def line_stats(parsed: DataFrame, key: str = "line_no", k: int = 5) -> DataFrame:
    """Per line: sum, sum of multiples of ``k``, maximum, minimum and first-seen distinct values."""
    return parsed.select(
        F.col(key),
        row_sum("nums").alias("line_sum"),
        row_sum_multiples("nums", k).alias("sum_mult5"),
        row_max("nums").alias("line_max"),
        row_min("nums").alias("line_min"),
        row_distinct("nums").alias("distinct_nums"),
    )


def totals(stats: DataFrame) -> DataFrame:
    """Sum, sum of multiples, maximum and minimum over every integer, folded from line stats.

    No rows give sums of 0 and NULL extremes.
    """
    return stats.agg(
        F.coalesce(F.sum("line_sum"), F.lit(0).cast("bigint")).alias("total_sum"),
        F.coalesce(F.sum("sum_mult5"), F.lit(0).cast("bigint")).alias("sum_mult5"),
        F.max("line_max").alias("max_value"),
        F.min("line_min").alias("min_value"),
    )


def distinct_values(parsed: DataFrame) -> DataFrame:
    """``(n)``: every distinct integer; de-duplicated per task before the shuffle."""
    return parsed.select(F.explode("nums").alias("n")).distinct()


def smallest_sums_as_text(stats: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` smallest line sums compared as text (so ``-5 < 100 < 9``), ranked 1..n."""
    as_text = stats.select(F.col("line_sum").cast("string").alias("line_sum_text"))
    top = take_ordered(as_text, ["line_sum_text"], n)
    return top.select(
        F.row_number().over(Window.orderBy("line_sum_text")).cast("int").alias("rank"),
        "line_sum_text",
    )


def lines_report_rows(parsed: DataFrame, key: str = "line_no") -> DataFrame:
    """Rows of three sections: ``line`` for each line, ``overall`` (one row) with the sums and
    extremes of all lines, and ``distinct`` for each distinct integer.

    Columns that a section has no value for are NULL. Distinct values are written as text.
    """
    stats = line_stats(parsed, key)
    per_line = stats.select(
        F.lit("line").alias("section"),
        F.col(key).alias("line_no"),
        "line_sum",
        "sum_mult5",
        "line_max",
        "line_min",
        F.array_join(F.col("distinct_nums").cast("array<string>"), " ").alias("distinct_values"),
    )
    overall = totals(stats).select(
        F.lit("overall").alias("section"),
        F.col("total_sum").alias("line_sum"),
        "sum_mult5",
        F.col("max_value").alias("line_max"),
        F.col("min_value").alias("line_min"),
    )
    distinct = distinct_values(parsed).select(F.lit("distinct").alias("section"), F.col("n").cast("string").alias("distinct_values"))
    return per_line.unionByName(overall, allowMissingColumns=True).unionByName(distinct, allowMissingColumns=True)


def numeric_report(spark: SparkSession, parsed: DataFrame, key: str = "line_no") -> DataFrame:
    """The titled text report: per-line sections in line order, then the overall sections."""
    stats = line_stats(parsed, key)
    tot = totals(stats)
    flat = flatten(parsed, key)
    distinct = distinct_values(parsed)

    def per_line(expr):
        return report_lines(stats, expr, key=F.col(key))

    def single(expr):
        return report_lines(tot, expr)

    # Section titles and blank spacer lines of the integer-lines report, in print order.
    return sectioned_report(
        spark,
        [
            (["", "Numbers of each line", ""],
             report_lines(parsed, F.array_join(F.col("nums").cast("array<string>"), " "), key=F.col(key))),
            (["", "Sum of each line", ""], per_line(F.col("line_sum"))),
            (["", "Sum of the multiples of 5 in each line", ""], per_line(F.col("sum_mult5"))),
            (["", "Largest number of each line", ""], per_line(F.col("line_max"))),
            (["", "Smallest number of each line", ""], per_line(F.col("line_min"))),
            (["", "Distinct numbers of each line", ""],
             per_line(F.array_join(F.col("distinct_nums").cast("array<string>"), " "))),
            (["", "All numbers", ""],
             report_lines(flat, F.concat(F.col("n").cast("string"), F.lit(" ")),
                          key=F.col(key), sub=F.col("pos"))),
            (["", "Total of all numbers"], single(F.col("total_sum"))),
            (["", "Total of all multiples of 5"], single(F.col("sum_mult5"))),
            (["", "Largest of all numbers"], single(F.col("max_value"))),
            (["", "Smallest of all numbers"], single(F.col("min_value"))),
            (["", "All distinct numbers", ""],
             report_lines(distinct, F.concat(F.col("n").cast("string"), F.lit(" ")), key=F.col("n"))),
        ],
    )


def write_numeric_report(spark: SparkSession, lines: DataFrame, path: str, key: str = "line_no") -> None:
    """Parse text lines and replace ``path`` with the numeric report as one text file.

    A token that is not an integer fails the job.
    """
    write_report(numeric_report(spark, parse_lines(lines, key), key), path)


def numeric_program(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Parse the integer lines of one text file, replace ``out_path`` with the titled report
    (lines in file order) and return the rows of ``lines_report_rows``.

    A token that is not an integer fails the job.
    """
    lines = read_numbered_lines(spark, text_path)
    write_numeric_report(spark, lines, out_path)
    return lines_report_rows(parse_lines(lines))


# Jobs over a folder of tables -------------------------------------------------------------


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(read_table(spark, folder, "number_lines"))


def parse_number_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each integer line as an ordered array."""
    return _parsed(spark, folder)


def flatten_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per integer occurrence with its line and position."""
    return flatten(_parsed(spark, folder))


def number_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, sum of multiples of 5, maximum and minimum over all integers, in one pass."""
    return totals(line_stats(_parsed(spark, folder)))


def distinct_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The set of distinct integers."""
    return distinct_values(_parsed(spark, folder))


def smallest_line_sums(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 smallest per-line sums, compared as text."""
    return smallest_sums_as_text(line_stats(_parsed(spark, folder)))


def numeric_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-line and overall sums, multiples of 5, extremes and distinct values."""
    return lines_report_rows(_parsed(spark, folder))


# DuckDB statements of the same results, used by the tests -------------------------------

_DUCKDB_PARSED = """
    SELECT line_no, list_transform(string_split(value, ' '), lambda t: t::BIGINT) AS nums
    FROM number_lines
"""

PARSE_NUMBER_LINES_SQL = _DUCKDB_PARSED

FLATTEN_NUMBERS_SQL = f"""
SELECT line_no, CAST(unnest(range(1, len(nums) + 1)) AS INTEGER) AS pos, unnest(nums) AS n
FROM ({_DUCKDB_PARSED}) p
"""

NUMBER_TOTALS_SQL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS total_sum,
       coalesce(sum(n) FILTER (WHERE n % 5 = 0), 0)::BIGINT AS sum_mult5,
       max(n) AS max_value, min(n) AS min_value
FROM ({FLATTEN_NUMBERS_SQL}) f
"""

DISTINCT_NUMBERS_SQL = f"SELECT DISTINCT n FROM ({FLATTEN_NUMBERS_SQL}) f"

SMALLEST_LINE_SUMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line_sum_text) AS INTEGER) AS rank, line_sum_text
FROM (
    SELECT CAST(list_sum(nums)::BIGINT AS VARCHAR) AS line_sum_text
    FROM ({_DUCKDB_PARSED}) p
    ORDER BY line_sum_text
    LIMIT 20
) s
"""

NUMERIC_LINES_REPORT_SQL = f"""
SELECT 'line' AS section, line_no,
       list_sum(nums)::BIGINT AS line_sum,
       coalesce(list_sum(list_filter(nums, lambda x: x % 5 = 0)), 0)::BIGINT AS sum_mult5,
       list_max(nums) AS line_max,
       list_min(nums) AS line_min,
       array_to_string(list_filter(nums, lambda x, i: list_position(nums, x) = i), ' ') AS distinct_values
FROM ({_DUCKDB_PARSED}) p
UNION ALL
SELECT 'overall', NULL::BIGINT, coalesce(sum(n), 0)::BIGINT,
       coalesce(sum(n) FILTER (WHERE n % 5 = 0), 0)::BIGINT,
       max(n), min(n), NULL
FROM ({FLATTEN_NUMBERS_SQL}) f
UNION ALL
SELECT DISTINCT 'distinct', NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, n::VARCHAR
FROM ({FLATTEN_NUMBERS_SQL}) f
"""
