"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds one Parquet dataset per table (``match_events.parquet``,
``matches.parquet``, ``players.parquet``, ``feed_lines.parquet``,
``event_kinds.parquet``, ``tag_kinds.parquet``).  Modules here compose the
operators into the reports a data team runs; many carry a DuckDB statement
(``*_SQL``) that states the same result independently, used by the tests.
"""
