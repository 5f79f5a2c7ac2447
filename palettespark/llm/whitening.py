"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred distinct vectors are the rows of a tall matrix X that never leaves
the cluster. Each step multiplies it by one short vector (u = Xv) and its
transpose by the result (Xᵀu), both in one pass over packed blocks of rows, so
only one vector of sums comes back. A left vector u is as long as the table, so
it is not kept: the short vector that makes it from X is, which is all that
orthogonalising against it needs. After as many steps as there are dimensions,
the singular values and right vectors of the small bidiagonal matrix give all
components with their deviations, also where several are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palettespark.llm.shared import stored

#: Bytes of one packed block of rows.
BLOCK = 1 << 22
#: Bytes of rows that one task works through in each pass; a pass over few rows mostly waits for its tasks to start.
SHARE = 1 << 25
#: Singular values below this share of the largest count as zero.
NOTHING = 1e-9

WHITENED = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def on_grid(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """(id, x): the usable rows of ``vectors`` (id, vector), each entry c as the whole number floor(scale * c) + offset."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    x = F.transform("vector", lambda c: F.floor(F.lit(float(scale)) * c.cast("double")) + F.lit(offset).cast("long"))
    return vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite).select("id", x.alias("x"))


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        if len(pdf):
            rows = np.stack(pdf["x"].to_numpy()).astype(np.int64)
            step = max(1, BLOCK // (8 * rows.shape[1]))
            yield pd.DataFrame({"block": [rows[k:k + step].tobytes() for k in range(0, len(rows), step)]})


class Rows:
    """The distinct rows of a table of whole numbers as packed blocks, with their number, sums and centre."""

    def __init__(self, x: DataFrame, size: int, count: int):
        self.size = size
        # Every pass reads all files again, so there are only as many as the rows fill.
        tasks = -(-8 * size * count // SHARE)
        self.blocks = stored(x.distinct().repartition(tasks).mapInPandas(_packed, "block binary"), "whitening-rows").coalesce(tasks)
        sums = self.total(lambda rows: np.append(rows.sum(0), len(rows)), centred=False)
        self.n, self.sums = int(sums[-1]), sums[:-1]
        # A row less its centre is x - middle - rest, where rest is below 1, so nothing large is rounded.
        self.middle = self.sums // self.n
        self.left_over = self.sums - self.n * self.middle
        self.rest = self.left_over / self.n

    def total(self, of_block: Callable[[np.ndarray], np.ndarray], centred: bool = True) -> np.ndarray:
        """The sum of ``of_block`` over all blocks of (centred) rows, added up in a tree."""
        size, middle, rest = self.size, getattr(self, "middle", None), getattr(self, "rest", None)

        def summed(blocks) -> Iterator[np.ndarray]:
            found = None
            for row in blocks:
                rows = np.frombuffer(row.block, np.int64).reshape(-1, size)
                part = of_block((rows - middle) - rest if centred else rows)
                found = part if found is None else found + part
            if found is not None:
                yield found

        return self.blocks.rdd.mapPartitions(summed).treeReduce(add)

    def product(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """|u| and Xᵀu of u = X ``weights``."""
        def both(rows: np.ndarray) -> np.ndarray:
            u = rows @ weights
            return np.append(u @ rows, u @ u)
        sums = self.total(both)
        return float(np.sqrt(sums[-1])), sums[:-1]


def bidiagonalise(product: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, steps: int,
                  seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The bidiagonal matrix B and the right vectors V (as rows) with U B = X Vᵀ.

    Both sides are orthogonalised against all earlier vectors, twice. Where the
    vectors reached so far are closed under X, a new random one begins.
    """
    draw = np.random.default_rng(seed)
    right, left, back, small = np.zeros((steps, size)), np.zeros((steps, size)), np.zeros((steps, size)), np.zeros((steps, steps))

    def apart(v: np.ndarray, k: int) -> np.ndarray:
        for _ in range(2):
            v = v - (right[:k] @ v) @ right[:k]
        return v

    new, largest = draw.normal(size=size), 0.0
    for k in range(steps):
        right[k] = new / np.linalg.norm(new)
        weights, above = right[k], np.zeros(k)
        for _ in range(2):
            shared = back[:k] @ weights  # the part of X weights along each earlier left vector
            weights, above = weights - shared @ left[:k], above + shared
        length, returned = product(weights)
        largest = max(largest, length)
        if length > NOTHING * largest:
            left[k], back[k], small[k, k] = weights / length, returned / length, length
        if k:
            small[k - 1, k] = above[-1]
        new = apart(back[k], k + 1)
        if np.linalg.norm(new) <= NOTHING * largest:
            new = apart(draw.normal(size=size), k + 1)
    return small, right


def components(rows: Rows, most: int, steps: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` unit components (as rows) by falling variance, and their variances; none has variance 0."""
    small, right = bidiagonalise(rows.product, rows.size, min(steps or rows.size, rows.size))
    _, deviations, turned = np.linalg.svd(small)
    kept = deviations[:most] > NOTHING * deviations[0]
    found = (turned[:most] @ right)[kept]
    found *= np.where(found[np.arange(len(found)), np.abs(found).argmax(1)] < 0, -1, 1)[:, None]
    return found, deviations[:most][kept] ** 2 / rows.n


def whiten(vectors: DataFrame, most: int = 16, scale: int = 64, offset: int = 0, steps: int | None = None) -> DataFrame:
    """Project every vector on the ``most`` main components, each scaled to variance 1.

    ``vectors`` has the columns id and vector; others are not read. Entries are
    laid on a grid of 1/``scale``, as whole numbers plus ``offset``. The fit takes
    every distinct vector once, so copies do not weigh. Returns a row per vector
    and component (numbered from 1 by falling variance): n (vectors in the fit),
    deviation (the exact sum of (n * x - S)² over the dimensions with sums S; null
    if a long cannot hold it), whitened, explained (share of all variance) and
    identity_error (largest distance of the fit's whitened covariance from the identity).

    Vectors that are null, empty, or hold null or non-finite entries take no part;
    all others must have one length. Repeated rows are all returned. Without two
    distinct vectors there is no component and no row, and there are never more
    components than dimensions that vary. ``steps`` below the number of dimensions
    saves passes over long vectors whose variances fall fast.
    """
    spark = vectors.sparkSession
    x = on_grid(vectors, scale, offset)
    size, count = x.agg(F.first(F.size("x")), F.count("*")).first()
    if not count:
        return spark.createDataFrame([], WHITENED)
    rows = Rows(x.select("x"), size, count)
    found, variances = components(rows, most, steps)
    if not len(found):
        return spark.createDataFrame([], WHITENED)
    onto = (found / np.sqrt(variances)[:, None]).T

    def spread(block: np.ndarray) -> np.ndarray:
        w = block @ onto
        return np.append((w.T @ w).ravel(), (block * block).sum())

    sums = rows.total(spread) / rows.n
    error = float(np.abs(sums[:-1].reshape(len(found), -1) - np.eye(len(found))).max())
    explained = [float(v / sums[-1]) for v in variances]
    n, middle, left_over, rest = rows.n, rows.middle, rows.left_over, rows.rest

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = (np.stack(batch.to_numpy()).astype(np.int64) - middle) if len(batch) else np.zeros((0, len(middle)), np.int64)
            off = n * whole - left_over
            fits = (off.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pd.Series((off * off).sum(1), dtype="Int64").where(fits)
            yield pd.DataFrame({"deviation": deviation, "whitened": list((whole - rest) @ onto)})

    each = x.select("id", projected("x").alias("p")).select("id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
    return each.select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(F.array(*map(F.lit, explained)), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
