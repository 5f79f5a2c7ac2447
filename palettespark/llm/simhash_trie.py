"""SimHash near-duplicates, linked by a self-join of binary tries.

Texts become 64-bit fingerprints; copies of a fingerprint collapse into one.
Two fingerprints that differ in few bits agree wholly on at least one of a few
blocks of bits, so each fingerprint goes to one bucket per block. In a bucket
the sorted fingerprints form a binary trie: pairs of nodes are walked down
together, a pair gathers an error wherever its branches part, and a pair over
the budget is pruned with everything below it. A bucket that is too large is
divided again by blocks of its remaining bits, which ends after a few rounds
because distinct fingerprints cannot agree on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from palettespark.llm.components import connected_components
from palettespark.llm.shared import cut

SEED = 42
WORDS_AT_ONCE = 1 << 16
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned SimHash of a whole text.

    A-Z count as lower case and words end at ASCII white space. A bit is set if
    more than half of the shingles' hashes have it. Fewer words than a shingle
    make one shingle; no words (or null) give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    counts, total = np.zeros(64, np.int64), 0
    for at in range(0, max(1, len(words) - shingle + 1), WORDS_AT_ONCE) if words else ():
        part = b" ".join(words[at: at + WORDS_AT_ONCE + shingle - 1])
        gaps = np.flatnonzero(np.frombuffer(part, np.uint8) == 32).tolist()
        starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(part)][shingle - 1:] or [len(part)]
        pieces = map(part.__getitem__, map(slice, starts, ends))
        hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), "<u8", len(ends))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(ends)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(text, shingle: int = 3) -> F.Column:
    """The SimHash of a text column as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64))
    return simhash(text)


def trie_pairs(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions with at most ``budget`` differing bits within each bucket [start, end).

    ``prints`` (uint64) are sorted and distinct in each bucket, so a trie node is
    a range of positions, and its branches meet where the next bit turns to 1.
    """
    a = b = np.stack([starts, ends], 1)
    errors, found = np.zeros(len(a), np.int64), []
    for bit in range(63, -1, -1):
        alone = (a[:, 1] - a[:, 0] == 1) & (b[:, 1] - b[:, 0] == 1)
        i, j = a[alone, 0], b[alone, 0]
        near = (i != j) & (np.bitwise_count(prints[i] ^ prints[j]) <= budget)
        found.append((i[near], j[near]))
        a, b, errors = a[~alone], b[~alone], errors[~alone]
        if not len(a):
            break
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        parts = lambda x: (x[:, 1] - (ones[x[:, 1]] - ones[x[:, 0]]))
        mid_a, mid_b, same = parts(a), parts(b), (a[:, 0] == b[:, 0]) & (a[:, 1] == b[:, 1])
        a0, a1 = np.stack([a[:, 0], mid_a], 1), np.stack([mid_a, a[:, 1]], 1)
        b0, b1 = np.stack([b[:, 0], mid_b], 1), np.stack([mid_b, b[:, 1]], 1)
        a, b = np.concatenate([a0, a1, a0, a1[~same]]), np.concatenate([b0, b1, b1, b0[~same]])
        errors = np.concatenate([errors, errors, errors + 1, errors[~same] + 1])
        live = (errors <= budget) & (a[:, 1] > a[:, 0]) & (b[:, 1] > b[:, 0])
        a, b, errors = a[live], b[live], errors[live]
    else:
        pairs = a[:, 0] != b[:, 0]
        found.append((a[pairs, 0], b[pairs, 0]))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def least_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n positions, the least position that the pairs (i, j) connect it to."""
    least = np.arange(n)
    while len(i):
        x, y = least[i], least[j]
        apart = x != y
        i, j, x, y = i[apart], j[apart], x[apart], y[apart]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(least, least[least]):
            least = least[least]
    return least


def _blocks(mask: int, n: int) -> list[int]:
    """``mask`` widened by each of n blocks of the bits that it leaves free."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [mask | sum(free[len(free) * k // n: len(free) * (k + 1) // n]) for k in range(n)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _bucket_links(budget: int, at_once: int = 1 << 16):
    """Turn rows sorted by bucket into links that hold each bucket's groups together."""
    def linked(pdf: pd.DataFrame) -> pd.DataFrame:
        key, prints = pdf[["mask", "part"]].to_numpy(), pdf["print"].to_numpy().view(np.uint64)
        order = np.lexsort((prints, key[:, 1], key[:, 0]))
        key, prints = key[order], prints[order]
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(1)]))
        i, j = trie_pairs(prints, first, np.append(first[1:], len(prints)), budget)
        least = least_reachable(len(prints), i, j)
        moved = np.flatnonzero(least != np.arange(len(prints)))
        return pd.DataFrame({"a": prints[moved].view(np.int64), "b": prints[least[moved]].view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for pdf in batches:
            held.append(pdf)
            if sum(map(len, held)) >= at_once:
                pdf = pd.concat(held, ignore_index=True)
                last = (pdf["mask"] == pdf["mask"].iloc[-1]) & (pdf["part"] == pdf["part"].iloc[-1])
                held = [pdf[last]]
                if not last.all():
                    yield linked(pdf[~last])
        if held:
            yield linked(pd.concat(held, ignore_index=True))
    return run


def fingerprint_links(prints: DataFrame, budget: int = 3, most: int = 4096) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints of ``prints`` (column print)
    which a chain of steps of at most ``budget`` differing bits connects.

    No bucket of more than ``most`` fingerprints reaches a task.
    """
    n, found = budget + 1, None
    masks, rows = {0: _blocks(0, n)}, prints.withColumn("mask", F.lit(0).cast("long"))
    while True:
        wider = F.create_map(*[x for m, bs in masks.items() for x in (
            F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(b)).cast("long") for b in bs]))])
        rows = (rows.select("print", F.explode(F.element_at(wider, F.col("mask"))).alias("mask"))
                .withColumn("part", F.col("print").bitwiseAND(F.col("mask"))))
        large = cut(rows.groupBy("mask", "part").count().where(F.col("count") > most).select("mask", "part"))
        done = large.isEmpty()
        small = rows if done else rows.join(large, ["mask", "part"], "left_anti")
        links = (small.repartition("mask", "part").sortWithinPartitions("mask", "part")
                 .mapInPandas(_bucket_links(budget), "a long, b long"))
        found = links if found is None else found.union(links)
        if done:
            return found
        rows = cut(rows.join(large, ["mask", "part"], "left_semi").select("print", "mask"))
        masks = {b: _blocks(b, n) for b in {b for bs in masks.values() for b in bs}}


def print_groups(prints: DataFrame, budget: int = 3) -> DataFrame:
    """The group of each fingerprint of ``prints`` (column print, distinct): print and root."""
    groups = connected_components(fingerprint_links(prints.select("print"), budget)).withColumnRenamed("node", "print")
    return prints.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicates(documents: DataFrame, shingle: int = 3, budget: int = 3) -> DataFrame:
    """Give each document its fingerprint and the id of its group of near-duplicates.

    Returns (doc_id, print, component_id) with one row per input row;
    component_id is the smallest doc_id that a chain of links reaches, the
    document itself included; null ids count only if the group has no other. Null and
    empty texts have fingerprint 0 and are linked like any other. Other columns are not read.
    """
    marked = cut(documents.select("doc_id", fingerprints("text", shingle).alias("print")))
    joined = print_groups(cut(marked.groupBy("print").agg(F.min("doc_id").alias("least"))), budget)
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = cut(joined.join(least, "root").select("print", "component_id"))
    return marked.join(of_print, "print").select("doc_id", "print", "component_id")


def keep_one_each(documents: DataFrame, shingle: int = 3, budget: int = 3) -> DataFrame:
    """Keep one document of every group of near-duplicates, all columns as they are.

    It is the one with the smallest doc_id; a null id comes last. Rows are told
    apart by id and text, so different texts under one id, or without an id, are
    judged each by its own group. Of rows that repeat id and text one stays.
    """
    text = F.xxhash64("text", F.char_length("text"))
    marked = cut(documents.select("doc_id", text.alias("__text"), fingerprints("text", shingle).alias("print")))
    row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__text")).alias("row")
    joined = print_groups(cut(marked.groupBy("print").agg(row)), budget)
    kept = joined.groupBy("root").agg(F.min("row").alias("row")).select(F.col("row.doc_id").alias("__id"), F.col("row.__text").alias("__kept"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__kept"))
    return documents.withColumn("__text", text).join(kept, same, "left_semi").dropDuplicates(["doc_id", "__text"]).drop("__text")
