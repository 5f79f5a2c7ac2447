"""The stage store: append-only tables partitioned by UTC date, written idempotently.

Every write carries a batch id. A table is partitioned by ``day`` (the UTC date
of the row's time, null for unknown times) and ``batch_id``, and written with
dynamic partition overwrite, so writing the same batch again replaces exactly
its own partitions and leaves the table unchanged, while a new batch appends.
The folder is created on first write.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from palettespark.session import checkpoint_dir


def store_root(spark: SparkSession) -> str:
    """Default store folder: ``palettespark-store`` under the session's checkpoint folder,
    or the folder named by ``spark.palettespark.store.dir``."""
    configured = spark.conf.get("spark.palettespark.store.dir", None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/palettespark-store"


def batch_id_for(*parts) -> str:
    """A stable batch id derived from what defines the batch (inputs and parameters)."""
    return "b" + hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:16]


def write_stage(df: DataFrame, table_path: str, batch_id: str, time_col: str = "created_ms") -> DataFrame:
    """Append ``df`` to the stage table at ``table_path`` as batch ``batch_id``.

    Returns the rows of this batch as stored, with their ``day``.
    """
    out = (df.withColumn("day", F.to_date(F.timestamp_millis(F.col(time_col))))
           .withColumn("batch_id", F.lit(batch_id)))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(table_path))
    return read_stage_batch(df.sparkSession, table_path, batch_id, df.columns, out.schema)


def is_stored(spark: SparkSession, table_path: str) -> bool:
    try:
        spark.read.schema("day date").parquet(table_path)
        return True
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return False


def not_stored(df: DataFrame, table_path: str, keys: list[str]) -> DataFrame:
    """One row per value of ``keys`` that the table at ``table_path`` does not hold yet.

    Of the table only the key columns are read. Filter rows this way before their payloads are made.
    """
    rows = df.dropDuplicates(keys)
    if not is_stored(df.sparkSession, table_path):
        return rows
    stored = df.sparkSession.read.schema(df.select(*keys).schema).parquet(table_path)
    return rows.join(stored, keys, "left_anti").select(*df.columns)


def append(df: DataFrame, table_path: str, time_col: str = "created_ms") -> None:
    """Append ``df`` to the table at ``table_path``, by the UTC date of each row's time."""
    rows = df.withColumn("day", F.to_date(F.timestamp_millis(F.col(time_col))))
    if not is_stored(df.sparkSession, table_path):
        # An append without rows creates the table, so that it can be read before the first rows land.
        df.sparkSession.createDataFrame([], rows.schema).write.mode("append").partitionBy("day").parquet(table_path)
    rows.write.mode("append").partitionBy("day").parquet(table_path)


def append_new(df: DataFrame, table_path: str, keys: list[str], time_col: str = "created_ms") -> None:
    """Append the rows whose keys the table at ``table_path`` does not hold yet.

    Running a stage again, also on grown input or after a failure between two
    tables, adds only what is missing. One job at a time may write a table.
    """
    append(not_stored(df, table_path, keys), table_path, time_col)


def read_stage_batch(spark: SparkSession, table_path: str, batch_id: str | None,
                     columns: list[str], schema: StructType | None = None) -> DataFrame:
    """Rows of one batch (or all batches) of a stage table.

    An empty first batch leaves no file to read a schema from; give it as ``schema``.
    """
    reader = spark.read.option("basePath", table_path)
    t = (reader.schema(schema) if schema else reader).parquet(table_path)
    if batch_id is not None:
        t = t.where(F.col("batch_id") == F.lit(batch_id))
    return t.select(*columns, F.col("day").cast("date").alias("day"))


def table_in(root: str, name: str) -> str:
    return os.path.join(root, name) if "://" not in root else f"{root.rstrip('/')}/{name}"
