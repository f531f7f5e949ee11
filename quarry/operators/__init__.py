"""Reusable DataFrame operators: ranking, size-checked lookup joins, reports, sketches."""

from quarry.operators.cleaning import drop_incomplete
from quarry.operators.joins import lookup_join
from quarry.operators.partitioning import spread
from quarry.operators.ranking import count_by, count_top, take_ordered, top_k_per_group
from quarry.operators.report import report_lines, sectioned_report, write_report
from quarry.operators.sketches import approx_distinct

__all__ = [
    "drop_incomplete",
    "lookup_join",
    "spread",
    "count_by",
    "count_top",
    "take_ordered",
    "top_k_per_group",
    "report_lines",
    "sectioned_report",
    "write_report",
    "approx_distinct",
]
