"""Catalog-style tables kept as folders of Parquet (or any Spark format)."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Create or replace the table at ``path`` whole."""
    df.write.format(fmt).mode("overwrite").save(path)
    return path


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`table_overwrite`."""
    return spark.read.format(fmt).load(path)
