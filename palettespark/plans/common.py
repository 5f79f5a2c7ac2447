"""Shared helpers for jobs that read a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palettespark.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def latest(df: DataFrame, column: Column | str, scale: int = 1) -> int | None:
    """The greatest value of ``column`` (times ``scale``): the default "now" of a
    job, so that re-running it on the same tables gives the same answer."""
    col = F.col(column) if isinstance(column, str) else column
    v = df.agg(F.max(col)).first()[0]
    return None if v is None else int(v) * scale
