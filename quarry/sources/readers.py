"""Readers for the raw inputs.

Every reader returns a lazy DataFrame. Delimited files get a declared schema, so no job
pays for schema inference and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.schemas import DATASET_SCHEMAS, EVENT_LOG_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(value)`` per line of the text files under ``path``; a header is ordinary data."""
    return spark.read.text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, line_no, value)``: every line with its 1-based number in file order.

    A text scan carries no line numbers, so they are derived without sending the lines
    through one task: rows are counted per file split (one small row per split), a running
    sum over the splits in (file, start) order gives each split's first number, and each
    line adds its position inside the split, read from ``monotonically_increasing_id``,
    which grows by one per row within a split. Numbers restart at 1 in every file. The
    offsets hold one row per split; adaptive execution sees their size after the counting
    shuffle and broadcasts them, so the lines themselves are not shuffled.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    splits = lines.groupBy("file_path", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    in_file = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        F.col("file_path").alias("_path"),
        F.col("_start").alias("_split"),
        "_first",
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_offset"),
    )
    joined = lines.join(offsets, (F.col("file_path") == F.col("_path")) & (F.col("_start") == F.col("_split")))
    return joined.select(
        "file_path",
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"),
        "value",
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    quote: str = '"',
) -> DataFrame:
    """A delimited file read positionally with a declared schema.

    The header line, if any, is skipped and its names ignored. Empty fields become NULL,
    surplus fields are dropped and unparsable values become NULL (permissive mode). An empty
    ``quote`` turns quoting off: quotes are then ordinary text.
    """
    return (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("quote", quote)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .schema(schema)
        .csv(path)
    )


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The headerless, tab-separated 58-column world event log, which doesn't quote fields."""
    return read_csv_typed(spark, path, EVENT_LOG_SCHEMA, sep="\t", header=False, quote="")


def read_dataset(
    spark: SparkSession,
    name: str,
    path: str,
    sep: str = ";",
    header: bool = False,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a rating-job file with the schema chosen by its dataset name.

    Known names are ``ratings``, ``personalRatings`` and ``movies``; any other name fails.
    A file with more fields than the schema (the personal file carries a label) keeps only
    the declared columns.
    """
    if schema is None:
        if name not in DATASET_SCHEMAS:
            raise ValueError(f"unknown dataset {name!r}; expected one of {sorted(DATASET_SCHEMAS)}")
        schema = DATASET_SCHEMAS[name]
    return read_csv_typed(spark, path, schema, sep=sep, header=header)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines into nested structs and arrays; pass ``schema`` to skip inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def sql_over_views(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame under its keyword name and run ``text`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
