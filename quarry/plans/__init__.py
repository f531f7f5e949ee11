"""Whole jobs: each reads named tables from a folder and returns a lazy DataFrame.

Modules group the jobs by workload: word statistics (``words``), integer lines
(``numeric``), social posts (``posts``), world events (``events``), market baskets
(``baskets``), classification (``classify``), text clustering (``cluster``), rating
prediction (``ratings``) and raw feed lines (``feed``). Beside a job that SQL can state
exactly sits a DuckDB query constant used by the tests as an independent check.
"""
