"""Explicit-schema readers for the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from palettespark import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; column pruning and filters reach Parquet."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Open one table as a file stream with its declared schema.

    The file source watches folders; a glob on the table's name lets the same
    call follow a table stored as one file or as a folder of files.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(table_path(tables_dir, name) + "*")
