"""Reading tables by name from a folder of Parquet files, and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, one row per line, in a single ``value`` column."""
    return spark.read.text(path)
