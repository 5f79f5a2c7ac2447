"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palettespark.session import checkpoint_dir, scratch_path
from palettespark.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; only the columns and rows used later are read."""
    return spark.read.parquet(table_path(tables_dir, name))


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's shared checkpoint folder and go on from there.

    A lost executor then costs no more than the tasks it was running.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as Parquet in the session's shared checkpoint folder and read it back.

    Like ``cut``, but later steps read only the columns they use, and Spark knows
    the table's size when it chooses between a broadcast and a shuffle.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unit_hash(*cols) -> F.Column:
    """A number in [0, 1) that depends on the values only, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def lower_ascii(col) -> F.Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
