"""Micro-batch sinks that stay correct when a batch is replayed.

Structured Streaming delivers every micro-batch at least once: after a failure
the last uncommitted batch is recomputed with the same id over the same input.
Each sink here writes one batch into its own ``batch_id`` partition with
dynamic partition overwrite, so a replay replaces exactly what the failed
attempt wrote and never adds a second copy.

Reading such a log back:
* :func:`read_batches` - every row of every batch, for partial results that a
  later aggregation combines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])


def init_sink(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the sink folder (empty, with its layout) so it can be read before any batch lands."""
    (spark.createDataFrame([], _with_batch(schema)).write.mode("append")
     .partitionBy(BATCH_COL).parquet(path))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the sink, replacing an earlier attempt of that batch."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


def batch_writer(path: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (optionally prepared) micro-batch to ``path``."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = df if prepare is None else prepare(df, batch_id)
        write_batch(out, path, batch_id)

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 before_batch: int | None = None) -> DataFrame:
    """All rows of the sink (optionally only batches older than ``before_batch``)."""
    df = spark.read.schema(_with_batch(schema)).option("basePath", path).parquet(path)
    if before_batch is not None:
        df = df.where(F.col(BATCH_COL) < F.lit(before_batch))
    return df


def run_until_caught_up(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``: a later call with the same folder
    resumes after the last committed batch, and the sink's per-batch overwrite
    absorbs the replay of a batch that was cut short.
    """
    writer = (stream.writeStream.foreachBatch(write).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
