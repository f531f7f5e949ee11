"""Readers and writers for the raw inputs: text lines, delimited files, JSON and Parquet tables."""

from quarry.sources.readers import (
    read_csv_typed,
    read_dataset,
    read_event_log,
    read_json,
    read_lines,
    read_numbered_lines,
    read_table,
    sql_over_views,
)
from quarry.sources.sinks import read_csv_export, write_csv, write_single_text

__all__ = [
    "read_csv_typed",
    "read_dataset",
    "read_event_log",
    "read_json",
    "read_lines",
    "read_numbered_lines",
    "read_table",
    "sql_over_views",
    "read_csv_export",
    "write_csv",
    "write_single_text",
]
