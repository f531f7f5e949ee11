"""quarry: analytics jobs on Spark SQL, Structured Streaming and pyspark.ml.

The library is a set of plain functions from DataFrame to DataFrame (``operators``,
``functions``), readers and writers for the raw file formats (``sources``), whole jobs
that read named tables from a folder (``plans``) and Structured Streaming jobs over a
watched folder of feed files (``streaming``).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
