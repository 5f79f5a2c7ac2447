"""Training shards by vector bin packing: bytes, tokens and rows are balanced together.

Equal texts form a group. Groups are measured where they lie; small ones join
one of a fixed number of bundles, so the packing handles a bounded list at any
corpus size. Each item of the list, largest first, goes to the shard whose
residual capacity has the highest dot product with the item's (bytes, tokens,
rows); swaps between the fullest and the emptiest shard then even out the bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palettespark.llm.shared import cut

MEASURES = ("size", "tokens", "rows")


def place(items: np.ndarray, shards: int, swaps: int = 400) -> np.ndarray:
    """Shard of each item; ``items`` has a row (bytes, tokens, rows) for each."""
    share = items / np.maximum(items.sum(0), 1) * shards
    room, shard = np.ones((shards, items.shape[1])), np.zeros(len(items), int)
    for k in np.argsort(-share.max(1), kind="stable"):
        shard[k] = np.argmax(room @ share[k])
        room[shard[k]] -= share[k]
    for _ in range(swaps if shards > 1 else 0):
        full, empty = np.argmin(room[:, 0]), np.argmax(room[:, 0])
        ours, theirs = np.append(np.flatnonzero(shard == full), -1), np.append(np.flatnonzero(shard == empty), -1)
        padded = np.vstack([share, np.zeros(share.shape[1])])
        moved = padded[ours][:, None, :] - padded[theirs][None, :, :]
        after = ((room[full] + moved) ** 2 + (room[empty] - moved) ** 2) @ np.array([1.0] + [0.01] * (share.shape[1] - 1))
        i, j = np.unravel_index(after.argmin(), after.shape)
        if after[i, j] >= (room[full] ** 2 + room[empty] ** 2) @ np.array([1.0] + [0.01] * (share.shape[1] - 1)) - 1e-12:
            break
        room[full], room[empty] = room[full] + moved[i, j], room[empty] - moved[i, j]
        if ours[i] >= 0:
            shard[ours[i]] = empty
        if theirs[j] >= 0:
            shard[theirs[j]] = full
    return shard


def measure(documents: DataFrame) -> DataFrame:
    """Add __group, size (UTF-8 bytes plus one), tokens (words) and text_crc32; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    return (documents.withColumn("size", F.octet_length(text).cast("long") + 1)
            .withColumn("tokens", F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
            .withColumn("text_crc32", F.crc32(text))
            .withColumn("__group", F.xxhash64(text, F.octet_length(text))))


def with_shards(measured: DataFrame, sizes: DataFrame, shards: int = 16, fine: int = 256) -> DataFrame:
    """Add ``shard`` to ``measured`` by a packing of ``sizes``, the same rows without their texts.

    ``shards * fine`` bundles take the small groups. A group with more than that
    share of the bytes, tokens or rows is an item of its own, and one with over a
    quarter of a shard is split by doc_id; both are few by their definition.
    """
    groups = sizes.groupBy("__group").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    total = groups.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]).first()
    share = F.greatest(*[F.col(m) / float(max(1, total[m])) for m in MEASURES])
    large = cut(groups.where(share > 1 / (shards * fine)).select(F.col("__group").alias("__large"), F.ceil(share * 4 * shards).alias("__pieces")))

    def with_item(df: DataFrame) -> DataFrame:
        piece = F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.col("__pieces"))
        item = F.when(F.col("__pieces").isNull(), F.pmod("__group", F.lit(shards * fine))).otherwise(
            shards * fine + F.shiftrightunsigned(F.xxhash64("__group", piece), 8))
        return df.join(F.broadcast(large), F.col("__group") == F.col("__large"), "left").withColumn("__item", item).drop("__large", "__pieces")

    items = (with_item(sizes).groupBy("__item").agg(F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("__item").collect())
    placed = place(np.array([r[1:] for r in items], float).reshape(-1, 3), shards)
    plan = measured.sparkSession.createDataFrame([(r[0], int(s)) for r, s in zip(items, placed)], "__item long, shard int")
    return with_item(measured).join(F.broadcast(plan), "__item").drop("__item")


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Add to every document its shard, 0 to ``shards`` - 1; the texts are not shuffled.

    Repeated rows stay together, an empty table stays empty, and a column
    already called ``shard`` is replaced.
    """
    documents = documents.drop("shard")
    renamed = documents.select(*[F.col(c).alias("__kept_" + c) for c in documents.columns], "doc_id", "text")
    sizes = cut(measure(documents.select("doc_id", "text")).drop("text"))
    placed = with_shards(measure(renamed), sizes, shards)
    return placed.select(*[F.col("__kept_" + c).alias(c) for c in documents.columns], "shard")


def shard_slots(documents: DataFrame, shards: int = 16, run: int = 2000) -> DataFrame:
    """Give every document its shard and a gapless slot in it, counted from 0.

    Returns (doc_id, size, tokens, text_crc32, shard, slot). Slots are numbered
    in runs of about ``run`` rows, which follow each other by their counts, so
    no shard is sorted in one task.
    """
    sizes = cut(measure(documents.select("doc_id", "text")).drop("text"))
    placed = with_shards(sizes, sizes, shards)
    runs = max(1, sizes.count() // (run * shards))
    placed = cut(placed.withColumn("__run", F.pmod(F.xxhash64("doc_id", "__group", F.lit("run")), F.lit(runs))))
    before = Window.partitionBy("shard").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "__run").count().select("shard", "__run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    inside = F.row_number().over(Window.partitionBy("shard", "__run").orderBy("doc_id", "text_crc32")) - 1
    return (placed.withColumn("__at", inside).join(starts, ["shard", "__run"])
            .select("doc_id", "size", "tokens", "text_crc32", "shard", (F.col("__start") + F.col("__at")).alias("slot")))
