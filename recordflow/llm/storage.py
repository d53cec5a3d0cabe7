"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read back.

    This cuts the lineage, keeps rows from being computed twice, and lets a join
    with them split a frequent key over tasks: Spark does so only where both sides
    come straight from a shuffle.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
