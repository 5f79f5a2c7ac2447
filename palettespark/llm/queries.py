"""The corpus operators applied to the tables of a folder, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palettespark.llm import (credential_links, fill_in_middle, fm_index, fuzzy_lines, graph_search, page_layout, pivotal_mixing,
                              private_spans, rule_ensemble, simhash_trie, url_cascade, vector_packing, whitening)
from palettespark.llm.shared import read

GOOD = 0.7


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 16 training shards of nearly equal bytes, with a gapless slot in each."""
    packed = vector_packing.shard_slots(read(spark, tables_dir, "documents"))
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates by the smallest id in it."""
    found = simhash_trie.near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def held_out() -> F.Column:
    """Whether a document is kept out of training: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, tables_dir: str) -> rule_ensemble.RuleModel:
    labels = read(spark, tables_dir, "labels").where(~held_out())
    return rule_ensemble.train(read(spark, tables_dir, "documents"), labels)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with rules learnt from the labelled documents that are not held out."""
    scored = rule_ensemble.score(read(spark, tables_dir, "documents").select("doc_id", "text"), quality_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per document the words that lie in passages of the benchmark, and name the items found."""
    found = fm_index.find_passages(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    hits = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["word_end"] - s["word_start"])
    return found.select("doc_id", "passages.n_words", hits.alias("n_hit"), F.size("passages.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("passages.items"), ",").cast("binary"), 256).alias("items_sha256"),
                        (hits > 0).alias("contaminated"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide how many words of each document a mix by source weights takes."""
    mixed = pivotal_mixing.mix(read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


#: Verdict, host and start of the path.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's address by the longest rule that fits it."""
    judged = url_cascade.judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def find_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate e-mail and IP addresses, card and phone numbers in every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = private_spans.find_private(documents, private_spans.train(documents))
    exact = F.filter("private", lambda s: s["exact"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform(exact, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in private_spans.EXACT]
    return found.select("doc_id", *counts, F.sha2(written(exact).cast("binary"), 256).alias("base_sha256"), written("private").alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    asked = vectors.where("id % 100 = 0").withColumnRenamed("id", "query_id")
    return graph_search.nearest(vectors, asked).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page, laid out in lines, lists and aligned tables."""
    return page_layout.extract_text(read(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that another document, or an earlier line of its own, has nearly alike."""
    return fuzzy_lines.drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on its 16 main components, each scaled to variance 1."""
    vectors = read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whitening.whiten(vectors, most=16, scale=64, offset=1_000_000).withColumnRenamed("id", "vec_id")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate passwords, access keys and tokens in every document, weak ones only next to the parts that belong to them."""
    found = credential_links.find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    certain = F.filter("secrets", lambda s: s["kind"].isin(*credential_links.CERTAIN))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in credential_links.CERTAIN]
    return found.select("doc_id", *counts, F.sha2(written(certain).cast("binary"), 256).alias("base_sha256"), written("secrets").alias("spans"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document so that a model learns to fill in its middle, with digests of the output and of the restored text."""
    return fill_in_middle.fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
