"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.session import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    What follows reads the written rows, so a lost executor costs a reread and
    not the work before the write.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
