"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def enable_checkpoints(spark: SparkSession) -> str | None:
    """Point RDD checkpoints (used by iterative ML fits) at the cluster's shared folder.

    The folder is read from the session; nothing is set when the cluster names none, so
    a job never falls back to a machine-local temporary folder.
    """
    folder = checkpoint_dir(spark)
    if folder:
        try:
            spark.sparkContext.setCheckpointDir(folder)
        except Exception:
            # A remote (Spark Connect) session has no local context; the server's own
            # checkpoint setting applies there.
            return None
    return folder


_work_area: ContextVar[str | None] = ContextVar("work_area", default=None)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder that every executor can reach: in the open :func:`work_area`, else
    under ``spark.checkpoint.dir``, or under the session's warehouse when the cluster names no
    checkpoint folder."""
    base = _work_area.get() or checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def work_area(spark: SparkSession, purpose: str) -> Iterator[None]:
    """All work folders made inside the ``with`` block go into one new folder, which is deleted at
    its end. Store whatever is still needed elsewhere before."""
    area = work_folder(spark, purpose)
    outer = _work_area.set(area)
    try:
        yield
    finally:
        _work_area.reset(outer)
        discard(spark, area)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete ``folder``, which must be one that :func:`work_folder` has just named in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``folder`` and read back.

    This cuts the lineage and lets several later steps share the rows; a lost executor costs
    only a re-read, since the files are in shared storage.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
