"""Word statistics over text lines: tokens, counts, relative frequencies and the report.

Tokens come from splitting each line at every single space (see
:func:`quarry.functions.text.split_tokens`). Counting is one ``groupBy`` with map-side
partial aggregation, so frequent words never concentrate in one reducer. The token total is
the sum of the per-word counts, taken as a scalar subquery over the counting result, so the
total is one value and no join is needed to attach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import float_text
from quarry.functions.text import split_tokens
from quarry.operators.report import report_lines, sectioned_report, write_report
from quarry.operators.sketches import approx_distinct
from quarry.sources.readers import read_lines, read_table


def tokenize(lines: DataFrame, col: str = "value", key: str | None = "line_no") -> DataFrame:
    """One row per token: ``(key, pos, token)`` with a 1-based position, or ``(token)``."""
    exploded = F.posexplode(split_tokens(col))
    if key is None:
        return lines.select(exploded).select(F.col("col").alias("token"))
    return lines.select(F.col(key), exploded).select(
        F.col(key), (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("token")
    )


def count_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(word, count)``: occurrences of every distinct token, the empty token included."""
    tokens = lines.select(F.explode(split_tokens(col)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_frequencies(counts: DataFrame) -> DataFrame:
    """``(word, count, frequency)`` with frequency = count / total tokens, as a double.

    The total is a scalar subquery over the counts, evaluated once and inlined as a value.
    """
    total = counts.agg(F.sum("count")).scalar()
    return counts.select("word", "count", (F.col("count") / total).alias("frequency"))


def frequency_report(spark: SparkSession, freqs: DataFrame) -> DataFrame:
    """Report rows: a heading, then one ``(word,count,frequency) `` line per word, most
    frequent first; the frequency is printed as a 32-bit float."""
    line = F.format_string(
        "(%s,%d,%s) ", F.col("word"), F.col("count"), float_text("frequency")
    )
    body = report_lines(freqs, line, key=-F.col("count"))
    return sectioned_report(spark, [(["", "Word frequencies", ""], body)])


def write_frequency_report(spark: SparkSession, freqs: DataFrame, path: str) -> None:
    """Replace ``path`` with the frequency report as one text file."""
    write_report(frequency_report(spark, freqs), path)


def word_frequency_program(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Count the tokens of the text files under ``text_path``, replace ``out_path`` with the
    frequency report and return ``(word, count, frequency)``."""
    freqs = word_frequencies(count_words(read_lines(spark, text_path)))
    write_frequency_report(spark, freqs, out_path)
    return freqs


# Jobs over a folder of tables -------------------------------------------------------------


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every text line with its line number and 1-based position."""
    return tokenize(read_table(spark, folder, "text_lines"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct token over all text lines."""
    return count_words(read_table(spark, folder, "text_lines"))


def word_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct token with its count and its share of all tokens."""
    return word_frequencies(word_counts(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (typically within about 1%)."""
    tokens = read_table(spark, folder, "text_lines").select(F.explode(split_tokens("value")).alias("t"))
    return approx_distinct(tokens, "t", "approx_distinct")


# DuckDB statements of the same results, used by the tests -------------------------------

_DUCKDB_TOKENS = """
    SELECT line_no,
           CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS toks
    FROM text_lines
"""

TOKENIZE_LINES_SQL = f"""
SELECT line_no, CAST(unnest(range(1, len(toks) + 1)) AS INTEGER) AS pos, unnest(toks) AS token
FROM ({_DUCKDB_TOKENS}) t
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(toks) AS word FROM ({_DUCKDB_TOKENS}) t) w
GROUP BY word
"""

WORD_FREQUENCIES_SQL = f"""
WITH c AS ({WORD_COUNTS_SQL})
SELECT word, count, count / (SELECT sum(count) FROM c)::DOUBLE AS frequency FROM c
"""
