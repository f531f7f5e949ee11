"""Streaming sources: a watched folder of feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType


# Feed files holding table rows: one row per raw line with its id and source file.
FEED_FILE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("line", StringType(), True),
    ]
)


def watch_feed(
    spark: SparkSession,
    directory: str,
    file_format: str = "text",
    max_files_per_trigger: int | None = None,
    schema: StructType = FEED_FILE_SCHEMA,
) -> DataFrame:
    """Stream of ``(line_id, file_name, arrived_at, line)`` from the files arriving in ``directory``.

    ``text`` reads raw JSON-lines files: the file's path is its name, its time of change that of
    arrival, and there is no line id. Any other format (``parquet``, ``json``) reads files of feed rows with
    ``schema``; a ``file_arrived_at`` column there, for files whose lines have times of their own, is
    kept. Files already in the folder at the first start are read too; sub-folders
    are searched. ``max_files_per_trigger`` bounds the files per micro-batch.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "text":
        raw = reader.text(directory)
        return raw.select(
            F.lit(None).cast("bigint").alias("line_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("line"),
        )
    raw = reader.schema(schema).format(file_format).load(directory)
    return raw.select(*FEED_FILE_SCHEMA.names, *(c for c in raw.columns if c == "file_arrived_at"))
