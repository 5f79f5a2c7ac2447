"""Approximate nearest neighbours by a robust-pruned directed graph per shard.

Vectors are dealt to shards of bounded size by a hash. Each shard grows a graph:
a greedy search from the entry point proposes neighbours for a vector, and
relaxed pruning keeps those that no nearer neighbour stands in for, so edges are
few and point in all directions. A query walks each shard's graph with a beam of
the best vectors seen so far, and the shards' answers merge.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palettespark.llm.shared import cut


def beam_search(vectors: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that a greedy walk meets for each query, nearest first.

    ``edges`` holds the neighbours of each vector, padded with -1. Returns
    positions (-1 where the walk met fewer) and squared distances. All queries
    step together: each expands its nearest vector that is not yet expanded.
    """
    n, norms = len(queries), np.einsum("ij,ij->i", vectors, vectors)
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column takes the padding
    seen[:, -1] = seen[:, entry] = True
    at, near, done = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32), np.zeros((n, beam), bool)
    at[:, 0], near[:, 0] = entry, norms[entry] - 2 * queries @ vectors[entry]
    active = np.arange(n)
    while True:
        waiting = np.where(done[active], np.inf, near[active])
        best = waiting.argmin(1)
        going = np.isfinite(waiting[np.arange(len(active)), best])
        active, best = active[going], best[going]
        if not len(active):
            break
        done[active, best] = True
        met = edges[at[active, best]]
        fresh = ~seen[active[:, None], met]
        seen[active[:, None], met] = True
        away = norms[met] - 2 * np.einsum("ijk,ik->ij", vectors[met], queries[active])
        away[~fresh] = np.inf
        all_near = np.concatenate([near[active], away], 1)
        order = np.argsort(all_near, axis=1, kind="stable")[:, :beam]
        at[active] = np.take_along_axis(np.concatenate([at[active], np.where(fresh, met, -1)], 1), order, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], np.zeros_like(fresh)], 1), order, 1)
        near[active] = np.take_along_axis(all_near, order, 1)
    return at, near


def robust_prune(vectors: np.ndarray, centres: np.ndarray, proposed: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Of the neighbours proposed for each centre (padded with -1), at most ``degree`` diverse ones.

    The nearest is kept and stands in for every other that lies ``relax`` times
    nearer to it than to the centre; then the nearest of the rest, and so on.
    """
    if len(centres) > 512:  # bounds the table of distances between proposed neighbours
        return np.concatenate([robust_prune(vectors, centres[k: k + 512], proposed[k: k + 512], degree, relax) for k in range(0, len(centres), 512)])
    proposed = np.sort(proposed, 1)
    lost = (proposed < 0) | (proposed == centres[:, None])
    lost[:, 1:] |= proposed[:, 1:] == proposed[:, :-1]
    points = vectors[proposed] - vectors[centres][:, None]
    away = np.einsum("ijk,ijk->ij", points, points)
    apart = relax * relax * (away[:, :, None] + away[:, None] - 2 * points @ points.transpose(0, 2, 1))
    away[lost] = np.inf
    kept, rows = np.full((len(centres), degree), -1), np.arange(len(centres))
    for k in range(degree):
        best = away.argmin(1)
        found = np.isfinite(away[rows, best])
        if not found.any():
            break
        kept[found, k] = proposed[rows, best][found]
        away[(apart[rows, best] <= away) | ~found[:, None]] = np.inf
        away[rows, best] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = 32, beam: int = 48, relax: float = 1.2, most: int = 256) -> tuple[np.ndarray, int]:
    """Edges and entry point of a graph over distinct ``vectors``, inserted in growing batches."""
    n = len(vectors)
    edges = np.full((n, degree), -1)
    entry = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    order = np.random.default_rng(1).permutation(n)
    order = order[order != entry]
    start = 0
    while start < len(order):
        batch = order[start: start + min(most, max(1, start))]
        start += len(batch)
        proposed, _ = beam_search(vectors, edges, entry, vectors[batch], beam)
        edges[batch] = robust_prune(vectors, batch, proposed, degree, relax)
        source, target = np.repeat(batch, degree), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        for k in range(0, int(count.max(initial=0)), degree):  # a much wanted vector takes its new edges in turns
            now = (place >= k) & (place < k + degree)
            back = np.full((len(ends), degree), -1)
            back[np.searchsorted(ends, target[now]), place[now] - k] = source[now]
            some = (back >= 0).any(1)
            both = np.concatenate([edges[ends[some]], back[some]], 1)
            full = (both >= 0).sum(1) > degree
            both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)
            edges[ends[some][~full]] = both[~full, :degree]
            if full.any():
                edges[ends[some][full]] = robust_prune(vectors, ends[some][full], both[full], degree, relax)
    return edges, entry


def usable(vector) -> F.Column:
    """Whether a vector has a direction: not null, not all zero, every component a finite number."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, least_rows: int = 5000, most_rows: int = 20_000) -> DataFrame:
    """One row per shard of distinct ``vectors`` (id, mark, vector): dim, shard, ids, marks, vectors, edges, entry.

    The mark is a hash of the vector, which tells vectors under one id apart.

    Vectors of different lengths never share a shard. Every query walks every
    shard, so shards are as large as they can be while all tasks have one to
    build: between ``least_rows`` and ``most_rows``, which bounds a task's memory.
    """
    rows, tasks = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-rows // min(most_rows, max(least_rows, -(-rows // tasks)))))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["id", "mark"])
        points = np.stack(pdf["vector"].to_numpy()).astype(np.float64)
        edges, entry = build_graph(points.astype(np.float32))
        return pd.DataFrame([{"dim": pdf["dim"].iloc[0], "shard": pdf["shard"].iloc[0], "ids": pdf["id"].to_numpy(np.int64).tobytes(),
                              "marks": pdf["mark"].to_numpy(np.int64).tobytes(), "vectors": points.tobytes(), "edges": edges.astype(np.int32).tobytes(), "entry": entry}])

    dealt = vectors.select("id", "mark", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    return dealt.groupBy("dim", "shard").applyInPandas(build, "dim int, shard int, ids binary, marks binary, vectors binary, edges binary, entry int")


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = 128, block: int = 4096) -> DataFrame:
    """The k nearest vectors in every shard for each of ``queries`` (query_id, vector), as (query_id, id, mark, score).

    Queries go to the shards in blocks, so a task holds one shard and one block.
    The score is the Euclidean distance in double precision.
    """
    blocks = max(1, -(-queries.count() // block))
    asked = queries.select("query_id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
    asked = asked.join(F.broadcast(index.groupBy("dim").agg(F.collect_set("shard").alias("shards"))), "dim").withColumn("shard", F.explode("shards")).drop("shards")
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "mark": np.zeros(0, np.int64), "score": np.zeros(0)})
        if not len(shard) or not len(asked):
            return found
        held = shard.iloc[0]
        ids, marks = np.frombuffer(held["ids"], np.int64), np.frombuffer(held["marks"], np.int64)
        points = np.frombuffer(held["vectors"]).reshape(len(ids), -1)
        edges = np.frombuffer(held["edges"], np.int32).reshape(len(ids), -1)
        exact, parts = np.stack(asked["vector"].to_numpy()).astype(np.float64), [found]
        for at in range(0, len(asked), 512):
            part = exact[at: at + 512]
            met, _ = beam_search(points.astype(np.float32), edges, int(held["entry"]), part.astype(np.float32), max(beam, k))
            score = np.sqrt(((points[met] - part[:, None]) ** 2).sum(2))
            score[met < 0] = np.inf
            order = np.lexsort((ids[met], score))[:, :k]
            score, met = np.take_along_axis(score, order, 1), np.take_along_axis(met, order, 1)
            parts.append(pd.DataFrame({"query_id": np.repeat(asked["query_id"].to_numpy()[at: at + 512], score.shape[1]),
                                       "id": ids[met].ravel(), "mark": marks[met].ravel(), "score": score.ravel()})[np.isfinite(score.ravel())])
        return pd.concat(parts)

    keys = ["dim", "shard", "block"]
    return spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, mark long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``queries`` (query_id, vector) its k nearest rows of ``vectors`` (id, vector) other than itself.

    Returns (query_id, rank, id, score), rank from 1, nearest first, ties to the
    smaller id; fewer rows where fewer vectors exist. Unusable vectors take no
    part on either side. Copies of a vector are one point of the graph: its k + 1
    smallest ids are all that any answer can hold of it. Rows that repeat both id
    and vector count once, rows without an id not at all. An id with several
    vectors can be found by each of them, and asks with the smallest.
    """
    same, named = Window.partitionBy("vector").orderBy("id"), F.col("id").isNotNull()
    rows = vectors.where(usable("vector") & named).select("id", "vector").distinct()
    copies = cut(rows.withColumns({"copy": F.row_number().over(same), "first": F.first("id").over(same), "mark": F.first(F.xxhash64("vector")).over(same)})
                 .where(F.col("copy") <= k + 1))
    index = cut(build_index(copies.where("copy = 1").select("id", "mark", "vector")))
    asked = queries.where(usable("vector") & F.col("query_id").isNotNull()).groupBy("query_id").agg(F.min("vector").alias("vector"))
    best = Window.partitionBy("query_id").orderBy("score", "id")
    found = search_index(index, asked, k + 1).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
    points = found.select("query_id", F.col("id").alias("first"), "mark", "score")
    rows = points.join(copies.select("first", "mark", "id"), ["first", "mark"]).where("id != query_id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
