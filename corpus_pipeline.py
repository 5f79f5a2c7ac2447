"""Raw documents to training shards: filter by quality, remove near-duplicates and
benchmark passages, mix the sources, and deal the result out to shards.

Each stage takes (spark, docs, tables_dir), works on all rows that the stage
before it kept, and returns a DataFrame that is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palettespark.llm import fm_index, pivotal_mixing, queries, rule_ensemble, simhash_trie, vector_packing
from palettespark.llm.shared import read
from palettespark.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    scored = rule_ensemble.score(docs, queries.quality_model(spark, tables_dir), "__score")
    return scored.where(F.col("__score") >= queries.GOOD).drop("__score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints a chain of at most 3 differing bits links."""
    return simhash_trie.keep_one_each(docs, shingle=3, budget=3)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return fm_index.remove_passages(docs, read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of all words."""
    return pivotal_mixing.take(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add to each document the training shard that it belongs to."""
    return vector_packing.shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("source mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored as Parquet and read again."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
