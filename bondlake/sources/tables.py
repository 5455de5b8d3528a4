"""Readers for the lake's raw input tables, stored as Parquet under one folder.

Each reader only names the table; column pruning and filters applied later
are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "instruments",
    "csv_files",
    "csv_lines",
    "source_quotes",
    "topic_messages",
    "bronze_quotes",
    "capture_marks",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, name))
