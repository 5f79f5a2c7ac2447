"""Session helpers: recommended settings and a reliable checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC wall clock, adaptive execution (runtime
# broadcast decisions, skew-join splitting, partition coalescing) and Arrow for
# the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Constraint inference walks every distance expression of a k-means step
    # and grows combinatorially; the jobs never rely on inferred filters.
    "spark.sql.constraintPropagation.enabled": "false",
}


class sql_conf:
    """Temporarily set SQL settings on a session, restoring them afterwards."""

    def __init__(self, spark: SparkSession, **settings: str):
        self.spark = spark
        self.settings = {k.replace("__", "."): v for k, v in settings.items()}
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for k, v in self.settings.items():
            self.saved[k] = self.spark.conf.get(k, None)
            self.spark.conf.set(k, v)
        return self

    def __exit__(self, *exc):
        for k, v in self.saved.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)
        return False


def build_session(master: str | None = None, app_name: str = "palettespark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only in local mode.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``
    (or set with ``SparkContext.setCheckpointDir``); a machine-local folder would
    not survive the loss of an executor, so we refuse to invent one there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "iterative jobs need a shared checkpoint folder: set spark.checkpoint.dir")
    local = tempfile.mkdtemp(prefix="palettespark-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for tables a job writes itself."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    sub = os.path.join(base, "palettespark-tables")
    if "://" not in base:
        os.makedirs(sub, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{name}-", dir=sub)
    import uuid
    return f"{sub}/{name}-{uuid.uuid4().hex}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, so that storing it and returning it do not compute it twice."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
