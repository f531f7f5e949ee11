"""Writers: CSV exports and single-file text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV options that keep text exactly: no trimming, quotes escaped by doubling, empty
# strings written as "" so that they read back as empty strings and not as NULL. Only a line
# feed ends a record, so carriage returns inside a text stay as they are.
_EXACT_CSV = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "lineSep": "\n",
}


# On reading, an unquoted empty field is NULL and a quoted empty field is an empty string.
# Spark maps a field equal to ``nullValue`` to NULL after unquoting, so reading uses a
# sentinel no real text field holds and lets the parser's own empty-field value mark NULL.
_NULL_SENTINEL = "\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a headerless CSV folder that reads back exactly with :func:`read_csv_export`.

    The default mode fails when the target folder already exists.
    """
    df.write.mode(mode).options(**_EXACT_CSV).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv`, embedded newlines included."""
    return (
        spark.read.options(**_EXACT_CSV)
        .option("multiLine", "true")
        .option("nullValue", _NULL_SENTINEL)
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )


def write_single_text(df: DataFrame, path: str, order_by: list[str], line_col: str = "line") -> None:
    """Replace ``path`` with one text part file holding ``line_col`` in ``order_by`` order.

    One partition takes the final, already aggregated lines and sorts them itself, spilling to
    disk if it must, so the file's order doesn't depend on where earlier partitions ran.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(line_col)
        .write.mode("overwrite")
        .text(path)
    )
