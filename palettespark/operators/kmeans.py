"""Grouped k-means: one independent model per group, all groups in one Spark job.

Data layout
-----------
* ``points``: one row per distinct point of a group, with ``gid`` (group key),
  ``salt``, ``idx``, the features as integers and the carried columns.
* ``blocks``: the same points packed into one row per ``(gid, salt)``, with an
  array per column. Points that follow each other in the input are packed before
  they are shuffled, so a shuffle moves arrays of numbers and no row per point.

The salt is the point's position divided by the block size, so a block holds a
bounded number of points whatever their colours are, copies of a point share a
block, and a group that holds a third of all rows spreads like any other. No
counting pass over the input is needed.

A step joins each block with the centroids of its group and searches it with
numpy; one Arrow batch carries the blocks of many small groups. Only integer
sums per cluster come back, and only those and the centroids are shuffled.

Exactness
---------
Features are integers in units of ``1 / scale``. Sums are exact, and a centroid
is ``sum / (n * scale)``: one correctly rounded division, i.e. the double nearest
the exact mean, whatever the partitioning. The search compares doubles first;
where another centroid comes as near as the rounding error, the candidates are
compared again as exact integers, and the lowest ``cluster_id`` wins a tie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palettespark.functions.coords import decimal_to_thousandths

GID = "gid"
PIXEL_FEATURES = ("X", "Y", "Z")
PIXEL_SCALE = 1000          # features are thousandths
GRID_DENOMINATOR = 256      # grid seeds are k / 256
BLOCK_ROWS = 2048           # points searched together; an Arrow batch holds up to 10,000 blocks
MAX_SALTS = 1 << 20         # bounds the blocks of a group whose positions are not dense


# --------------------------------------------------------------------------
# Grid seeds
# --------------------------------------------------------------------------

def grid_levels(num_colors: int) -> list[int]:
    """Seed levels (numerators over 256) for a requested number of colours.

    ``m`` is the least integer with ``m**3 >= num_colors`` (computed in integers,
    since a floating cube root of 27 is slightly above 3), the step is
    ``max(1, 256 // m)`` and the levels are its multiples below 256.
    """
    if num_colors < 1:
        raise ValueError("num_colors must be at least 1")
    m = 1
    while m * m * m < num_colors:
        m += 1
    step = max(1, 256 // m)
    return list(range(0, 256, step))


def grid_seed_numerators(num_colors: int) -> list[tuple[int, int, int]]:
    """All level triples, red varying slowest; the list position is the cluster id."""
    lv = grid_levels(num_colors)
    return [(a, b, c) for a in lv for b in lv for c in lv]


def grid_centroids(num_colors: int) -> Column:
    """The grid seeds as a centroid array."""
    return F.expr("array({})".format(", ".join(
        "array({})".format(", ".join(_dbl(k / GRID_DENOMINATOR) for k in seed))
        for seed in grid_seed_numerators(num_colors))))


# --------------------------------------------------------------------------
# Preparing points
# --------------------------------------------------------------------------

@dataclass
class PreparedPoints:
    points: DataFrame           # gid, salt, idx, features, carried columns
    blocks: DataFrame           # gid, salt and arrays: members (idx), each carried column, flat (features)
    dims: int
    scale: int                  # features are integers / scale
    carry: tuple[str, ...]


def _joined(rows: pa.RecordBatch, dims: int) -> pa.RecordBatch:
    """Packed rows with neighbours of one block joined: points by ``idx``, copies of a point once."""
    group = rows[GID].dictionary_encode("encode").indices.to_numpy()
    salt = pc.fill_null(rows["salt"], -1).to_numpy()
    new = np.append(True, (group[1:] != group[:-1]) | (salt[1:] != salt[:-1]))
    block = np.repeat(new.cumsum() - 1, pc.list_value_length(rows["members"]).to_numpy())
    arrays = {name: rows[name].flatten() for name in rows.schema.names[2:]}
    idx = pc.fill_null(arrays["members"], np.iinfo(np.int64).min).to_numpy()
    if not ((block[1:] > block[:-1]) | (idx[1:] > idx[:-1])).all():
        order = np.lexsort((idx, block))
        block, idx = block[order], idx[order]
        once = np.append(True, (block[1:] != block[:-1]) | (idx[1:] != idx[:-1]))
        order, block = order[once], block[once]
        places = {"flat": (order[:, None] * dims + np.arange(dims)).reshape(-1)}
        arrays = {name: a.take(pa.array(places.get(name, order))) for name, a in arrays.items()}
    ends = np.searchsorted(block, np.arange(new.sum() + 1)).astype(np.int32)
    first = rows.select([GID, "salt"]).filter(pa.array(new))
    return pa.RecordBatch.from_arrays([*first.columns, *[
        pa.ListArray.from_arrays(pa.array(ends * dims if name == "flat" else ends), a) for name, a in arrays.items()]], rows.schema.names)


def _pack_rows(dims: int) -> Callable:
    """One row per point -> one row per stretch of points of the same block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                each = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32))
                single = [c if name in (GID, "salt", "flat") else pa.ListArray.from_arrays(each, c) for name, c in zip(batch.schema.names, batch.columns)]
                yield _joined(pa.RecordBatch.from_arrays(single, batch.schema.names), dims)
    return pack


def _join_rows(dims: int) -> Callable:
    """Packed rows in the order of their blocks -> one row per block."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last block so far, which the next batch may go on with
        for batch in batches:
            if batch.num_rows:
                found = _joined(batch if held is None else pa.concat_batches([held, batch.cast(held.schema)]), dims)
                yield found.slice(0, found.num_rows - 1)
                held = found.slice(found.num_rows - 1)
        if held is not None:
            yield held
    return join


def _each_point(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed rows in the order of their blocks -> one row per point."""
    for blocks in _join_rows(0)(batches):
        for part in (blocks.slice(k, 64) for k in range(0, blocks.num_rows, 64)):
            at = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["members"]).to_numpy())
            names = [name for name in part.schema.names if name != "salt"]
            yield pa.RecordBatch.from_arrays([part[GID].take(pa.array(at)), *[part[name].flatten() for name in names[1:]]], names)


def _gathered(df: DataFrame, features: Column | None, dims: int, carry: tuple[str, ...]) -> DataFrame:
    """The points of ``df`` (gid, salt, idx and more) in packed rows, those of a block next to each other."""
    rows = df.select(GID, "salt", F.col("idx").alias("members"), *carry, *[] if features is None else [features.alias("flat")])
    schema = T.StructType([f if f.name in (GID, "salt", "flat") else T.StructField(f.name, T.ArrayType(f.dataType)) for f in rows.schema])
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.mapInArrow(_pack_rows(dims), schema).repartition(n_parts, GID, "salt").sortWithinPartitions(GID, "salt")


def pack_blocks(df: DataFrame, features: Column, dims: int, carry: tuple[str, ...]) -> DataFrame:
    """The points of ``df`` (gid, salt, idx and more) as one row per ``(gid, salt)``, each ``idx`` once."""
    rows = _gathered(df, features, dims, carry)
    return rows.mapInArrow(_join_rows(dims), rows.schema)


def salted(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` (idx and more) with the ``salt`` of each point."""
    return df.withColumn("salt", F.pmod(F.floor(F.col("idx") / F.lit(block_rows)), F.lit(MAX_SALTS)).cast("int"))


def each_once(points: DataFrame, block_rows: int = BLOCK_ROWS, **columns: Column) -> DataFrame:
    """Every point of ``points`` (coordinate_uuid, idx and more) once, with ``columns`` made from its row.

    Points are shuffled in blocks, so that a task holds arrays of numbers and no row per point.
    """
    rows = salted(points.select(F.col("coordinate_uuid").alias(GID), "idx", *[c.alias(name) for name, c in columns.items()]), block_rows)
    schema = T.StructType([T.StructField("members", f.dataType) if f.name == "idx" else f for f in rows.drop("salt").schema])
    each = _gathered(rows, None, 0, tuple(columns)).mapInArrow(_each_point, schema)
    return each.withColumnsRenamed({GID: "coordinate_uuid", "members": "idx"})


def prepare(df: DataFrame, features: Column, dims: int, scale: int, carry: tuple[str, ...] = (),
            block_rows: int = BLOCK_ROWS) -> PreparedPoints:
    """Partition ``df`` (gid, idx, feature and carried columns) for fitting.

    ``features`` is the array of a point's ``dims`` integer features. Rows
    repeating ``(gid, idx)`` are copies and count once.
    """
    df = salted(df, block_rows)
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = df.repartition(n_parts, GID, "salt").dropDuplicates([GID, "salt", "idx"])
    # Shuffled once more as whole blocks, so that all steps of a fit read the same ones instead of packing them anew.
    blocks = pack_blocks(df, features, dims, tuple(carry)).repartition(n_parts, "salt", GID)
    return PreparedPoints(points, blocks, dims, scale, tuple(carry))


def prepare_pixels(pixel_points: DataFrame, carry: tuple[str, ...] = (), **kw) -> PreparedPoints:
    """``pixel_points`` (coordinate_uuid, idx, x, y, z decimals) -> prepared thousandths."""
    df = pixel_points.select(
        F.col("coordinate_uuid").alias(GID), "idx",
        *[decimal_to_thousandths(F.col(c)).cast("int").alias(f) for c, f in zip("xyz", PIXEL_FEATURES)], *carry)
    return prepare(df, F.array(*PIXEL_FEATURES), 3, PIXEL_SCALE, carry, **kw)


# --------------------------------------------------------------------------
# Distances and nearest centroid
# --------------------------------------------------------------------------

def _dbl(v: float) -> str:
    """A double literal in Spark SQL (a bare ``1.5`` would be a decimal)."""
    return f"{float(v)!r}D"


def nearest_grid(df: DataFrame, num_colors: int) -> DataFrame:
    """Add ``cluster_id`` and ``dist2`` for the nearest grid seed of each point, compared exactly.

    With thousandths ``X`` and seed numerators ``k`` over 256, the squared
    distance times ``(256 * 1000)^2`` is the integer ``sum((256 X - 1000 k)^2)``.
    It is evaluated in doubles, which is exact while it stays below 2**53 (any
    channel value up to a few hundred), so ties are found exactly.

    The distances are SQL text in one array column: ``array_position`` finds the
    first index holding the minimum, and the row stays narrow enough for
    whole-stage code generation.
    """
    df = df.selectExpr("*", *[f"CAST({f} AS DOUBLE) * {_dbl(GRID_DENOMINATOR)} AS _s{f}" for f in PIXEL_FEATURES])
    dists = []
    for s in grid_seed_numerators(num_colors):
        terms = [f"(_s{f} - {_dbl(PIXEL_SCALE * k)})" for f, k in zip(PIXEL_FEATURES, s)]
        dists.append("(" + " + ".join(f"{t} * {t}" for t in terms) + ")")
    norm = float(GRID_DENOMINATOR * PIXEL_SCALE) ** 2
    df = df.selectExpr("*", f"array({', '.join(dists)}) AS _ds").selectExpr("*", "array_min(_ds) AS _least")
    return (df.selectExpr("*", "CAST(array_position(_ds, _least) - 1 AS INT) AS cluster_id", f"_least / {_dbl(norm)} AS dist2")
            .drop("_ds", "_least", *["_s" + f for f in PIXEL_FEATURES]))


def _nearest_exactly(point: list[int], scale: int, ids: np.ndarray, centroids: list[list[float]]) -> int:
    """The first of ``ids`` whose centroid is nearest, compared as integers: every double is one over a power of two."""
    ratios = [[q.as_integer_ratio() for q in centroid] for centroid in centroids]
    unit = max(below for ratio in ratios for _, below in ratio)
    apart = [sum((p * unit - scale * above * (unit // below)) ** 2 for p, (above, below) in zip(point, ratio)) for ratio in ratios]
    return ids[apart.index(min(apart))]


def nearest(points: np.ndarray, scale: int, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid of each point, compared exactly, and the distance to it.

    ``points`` are integers in units of ``1 / scale``; a centroid that was
    dropped is a row of NaN.
    """
    v = points / float(scale)
    alive = ~np.isnan(centroids[:, 0])
    c = np.where(alive[:, None], centroids, 0.0)
    length = (c * c).sum(1)
    # |v - c|^2 without |v|^2, which is the same for all centroids of a point, in one product.
    v1, c1 = np.column_stack([v, np.ones(len(v))]), np.vstack([-2 * c.T, np.where(alive, length, np.inf)])
    size = (v * v).sum(1) + length.max()
    best, unsure = np.zeros(len(v), int), np.arange(len(v))
    # Single precision is faster and settles nearly all points; the others, also those beyond its range, are compared again.
    for kind, error in ((np.float32, 2.5e-7 * (v.shape[1] + 6)), (np.float64, 1e-13)):
        d = v1[unsure].astype(kind) @ c1.astype(kind)
        best[unsure] = least = d.argmin(1)
        close = d <= (d[np.arange(len(d)), least] + error * size[unsure]).astype(kind)[:, None]
        n = np.count_nonzero(close, axis=1)
        again = (n > 1) | (n == 0) & (kind is np.float32)
        unsure, close = unsure[again], close[again]
        if not len(unsure):
            break
    else:
        _, first, same = np.unique(points[unsure], axis=0, return_index=True, return_inverse=True)
        exact = [_nearest_exactly(point.tolist(), scale, np.flatnonzero(near), c[near].tolist()) for point, near in zip(points[unsure[first]], close[first])]
        best[unsure] = np.array(exact)[same.reshape(-1)]
    return best, np.sqrt(((v - c[best]) ** 2).sum(1))


def _assign_blocks(dims: int, scale: int) -> Callable:
    @F.pandas_udf("array<int>")
    def assign(flat: pd.Series, centroids: pd.Series) -> pd.Series:
        return pd.Series([nearest(np.asarray(v).reshape(-1, dims), scale, np.asarray(c, float).reshape(-1, dims))[0]
                          .astype(np.int32) for v, c in zip(flat, centroids)])
    return assign


def _sum_blocks(dims: int, scale: int, palettes: tuple[int, ...]) -> Callable:
    starts = np.cumsum((0, *palettes[:-1]))

    @F.pandas_udf("sums array<bigint>, noise array<double>, signal array<double>")
    def sums(flat: pd.Series, centroids: pd.Series) -> pd.DataFrame:
        out = []
        for v, c in zip(flat, centroids):
            v = np.asarray(v).astype(np.int64).reshape(-1, dims)
            norm, rows = np.sqrt(((v / float(scale)) ** 2).sum(1)), []
            for first, palette in zip(starts, np.split(np.asarray(c, float).reshape(-1, dims), starts[1:])):
                best, dist = nearest(v, scale, palette)
                order = np.argsort(best.astype(np.min_scalar_type(len(palette))), kind="stable")  # small types sort faster
                count = np.bincount(best)
                ids = np.flatnonzero(count)
                n = count[ids]
                start = n.cumsum() - n
                rows.append((np.column_stack([ids + first, n, np.add.reduceat(v[order], start)]).reshape(-1),
                             np.add.reduceat(dist[order], start), np.add.reduceat(norm[order], start)))
            out.append([np.concatenate(part) for part in zip(*rows)])
        return pd.DataFrame(out, columns=["sums", "noise", "signal"])
    return sums


# --------------------------------------------------------------------------
# Steps and fits
# --------------------------------------------------------------------------

def with_centroids(pp: PreparedPoints, state: DataFrame | Column, of_group: tuple[str, ...] = ()) -> DataFrame:
    """Blocks with the flattened centroids of their group: the same seeds for all, or a state table.

    ``of_group`` names further columns of the state table that each block of the group gets.
    """
    if isinstance(state, Column):
        return pp.blocks.withColumn("cs", state).withColumn("centroids", F.flatten("cs"))
    copies = state.select(GID, F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt"), "cs", *of_group)
    gone = "array_repeat(CAST(NULL AS DOUBLE), {})".format(pp.dims)
    return (pp.blocks.join(copies, [GID, "salt"])
            .withColumn("centroids", F.expr(f"flatten(transform(cs, c -> coalesce(c, {gone})))")))


def step(pp: PreparedPoints, state: DataFrame | Column, palettes: tuple[int, ...] = ()) -> DataFrame:
    """Assign every point to its nearest centroid and average: one row per non-empty cluster.

    Columns: gid, n_salt (blocks of the group that the cluster reaches), cluster_id,
    c (the new centroid), n, and for the centroids that the points were assigned to,
    noise (summed distances) and signal (summed norms of the points).

    A group can have several palettes at once, in one list of centroids; ``palettes`` has the
    length of each (one palette needs none). Every palette gets all points, so one pass serves all.
    """
    width = pp.dims + 2
    found = with_centroids(pp, state).select(GID, "salt", _sum_blocks(pp.dims, pp.scale, palettes)("flat", "centroids").alias("r"))
    rows = found.select(GID, "salt", "r", F.expr("explode(sequence(0, size(r.noise) - 1))").alias("i"))
    rows = rows.select(GID, "salt", F.expr(f"slice(r.sums, i * {width} + 1, {width})").alias("s"),
                       F.expr("r.noise[i]").alias("noise"), F.expr("r.signal[i]").alias("signal"))
    # Decimal sums cannot overflow, however many blocks a cluster reaches.
    sums = [F.sum(F.col("s")[k + 2].cast("decimal(19,0)")).alias(f"s{k}") for k in range(pp.dims)]
    agg = rows.groupBy(GID, F.col("s")[0].cast("int").alias("cluster_id")).agg(
        (F.max("salt") + 1).alias("n_salt"), F.sum(F.col("s")[1]).alias("n"), *sums,
        F.sum("noise").alias("noise"), F.sum("signal").alias("signal"))
    centre = F.array(*[F.col(f"s{k}").cast("double") / (F.col("n") * F.lit(float(pp.scale))) for k in range(pp.dims)])
    return agg.select(GID, "n_salt", "cluster_id", centre.alias("c"), "n", "noise", "signal")


def to_state(long: DataFrame, k_count: int) -> DataFrame:
    """One row per group: ``cs``, its centroids by cluster id (null where dropped), ``ns``, their
    counts, and the group's summed noise and signal."""
    entries = F.map_from_entries(F.collect_list(F.struct("cluster_id", F.struct("c", "n")))).alias("m")
    grouped = long.groupBy(GID).agg(F.max("n_salt").alias("n_salt"), entries, F.sum("noise").alias("noise"),
                                    F.sum("signal").alias("signal"))
    ids = f"sequence(0, {k_count - 1})"
    return grouped.select(GID, "n_salt", F.expr(f"transform({ids}, k -> m[k].c)").alias("cs"),
                          F.expr(f"transform({ids}, k -> m[k].n)").alias("ns"), "noise", "signal")


def fit(pp: PreparedPoints, state: DataFrame | Column, k_count: int, steps: int = 3,
        palettes: tuple[int, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``steps`` steps from the given centroids: the last step's clusters and the final state.

    The plan is lazy: the steps form one query over the same shuffled blocks.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    for _ in range(steps):
        long = step(pp, state, palettes)
        state = to_state(long, k_count)
    return long, state


def fit_grid(pp: PreparedPoints, num_colors: int = 16, steps: int = 3) -> tuple[DataFrame, DataFrame]:
    """Fixed-step fit from the grid seeds."""
    return fit(pp, grid_centroids(num_colors), len(grid_seed_numerators(num_colors)), steps)


def remap(pp: PreparedPoints, state: DataFrame, colour: Callable[[Column], Column] = lambda c: c, of_group: tuple[str, ...] = ()) -> DataFrame:
    """Every point with its nearest centroid: gid, idx, carried columns, columns ``of_group``, cluster_id and c.

    ``colour`` makes something else of a centroid for ``c``, once per block and not once per point.
    """
    found = with_centroids(pp, state, of_group).withColumns({"ids": _assign_blocks(pp.dims, pp.scale)("flat", "centroids"), "cs": F.transform("cs", colour)})
    rows = found.select(GID, "cs", *of_group, F.inline(F.arrays_zip("members", *pp.carry, "ids")))
    return rows.select(GID, F.col("members").alias("idx"), *pp.carry, *of_group, F.col("ids").alias("cluster_id"), F.expr("cs[ids]").alias("c"))
