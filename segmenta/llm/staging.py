"""Intermediate tables in the shared folder that the cluster names."""
from __future__ import annotations

from pyspark.sql import DataFrame

from segmenta.session import work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back.

    The result has no lineage, so a lost executor costs no earlier work, and
    its size is known to the planner of the steps that follow.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
