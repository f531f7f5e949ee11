"""Keys for tables whose ids repeat: operators that compare documents need one key a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def ids_repeat(rows: DataFrame, id_col: str) -> bool:
    """Whether several rows share an id; NULL ids don't count. Only the ids are read."""
    return not rows.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").isEmpty()


def with_row_keys(rows: DataFrame, folder: str, id_col: str, content_col: str) -> DataFrame:
    """``(row_key, id, content)`` with a unique key that follows the order of id, then content; NULL
    where the id is NULL. The rows are stored, so that a row keeps its key."""
    ordered = rows.select(F.col(id_col).alias("id"), F.col(content_col).alias("content"), F.xxhash64(content_col).alias("hash"))
    ordered = ordered.repartitionByRange("id", "hash").sortWithinPartitions("id", "hash")
    key = F.when(F.col("id").isNotNull(), F.monotonically_increasing_id())
    return stored(ordered.select(key.alias("row_key"), "id", "content"), folder, "row-keys")


def named_by_id(found: DataFrame, keyed: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """``found`` with ids again in place of the row keys in ``row_key`` (renamed ``id_col``) and in ``columns``."""
    names = keyed.where("row_key IS NOT NULL").select(F.col("row_key").alias("known_key"), F.col("id").alias("known_id"))
    for column in ("row_key", *columns):
        found = found.join(names, F.col(column) == F.col("known_key"), "left").withColumn(column, F.col("known_id")).drop("known_key", "known_id")
    return found.withColumnRenamed("row_key", id_col)
