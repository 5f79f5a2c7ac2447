"""Whitening against the eigenvectors of a small covariance matrix."""

import numpy as np
import pytest

from palettespark.llm import whitening
from palettespark.session import sql_conf

VECTORS = "id long, vector array<float>, label int, component string"  # ``component`` also is a name in the result


def whitened(spark, vectors, **kw):
    rows = spark.createDataFrame([(k, v, 0, "x") for k, v in enumerate(vectors)], VECTORS)
    return whitening.whiten(rows, **kw).toPandas().sort_values(["id", "component"])


def expected(x, most):
    """Projections of all rows, shares of variance and exact deviations, from the distinct rows' covariance."""
    fit = np.unique(x, axis=0)
    off = fit - fit.mean(0)
    variances, vectors = np.linalg.eigh(off.T @ off / len(fit))
    variances, vectors = variances[::-1][:most], vectors[:, ::-1][:, :most]
    return (x - fit.mean(0)) @ vectors / np.sqrt(variances), variances / (off ** 2).sum() * len(fit), ((len(fit) * x - fit.sum(0)) ** 2).sum(1)


def test_matches_the_eigenvectors_of_the_covariance(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 12)) @ np.diag(np.arange(1, 13)) @ draw.normal(size=(12, 12))
    vectors = np.concatenate([vectors, vectors[:40], vectors[:1].repeat(50, 0)]).astype(np.float32)
    odd = [None, [], [float("nan")] * 12, [1.0] * 11 + [None], [float("inf")] * 12]
    got = whitened(spark, [*vectors.tolist(), *odd], most=5, scale=64, offset=1000)
    projected, shares, deviations = expected(np.floor(64 * vectors.astype(float)).astype(np.int64) + 1000, 5)
    assert len(got) == len(vectors) * 5 and set(got["n"]) == {300}
    found = got["whitened"].to_numpy().reshape(-1, 5)
    assert np.allclose(found * np.sign((found * projected).sum(0)), projected, atol=1e-8)
    assert np.allclose(got["explained"].to_numpy().reshape(-1, 5), shares, rtol=1e-9)
    assert got["deviation"].to_numpy().reshape(-1, 5)[:, 0].tolist() == deviations.tolist()
    assert got["identity_error"].max() < 1e-9


def test_equal_variances_give_all_their_components(spark):
    """Points on the axes: every direction has the same variance, and one dimension never varies."""
    vectors = np.concatenate([np.eye(6), -np.eye(6), np.zeros((1, 6))]) * 8
    got = whitened(spark, np.append(vectors, np.full((13, 1), 3.0), 1).tolist(), most=16, scale=1)
    assert sorted(set(got["component"])) == [1, 2, 3, 4, 5, 6]
    assert np.allclose(got["explained"], 1 / 6) and got["identity_error"].max() < 1e-9


def test_few_rows_take_one_task_a_pass(spark):
    rows = spark.createDataFrame([([k, 2 * k, 7],) for k in range(300)], "x array<long>").repartition(16)
    with sql_conf(spark, spark__sql__adaptive__coalescePartitions__enabled="false", spark__sql__files__openCostInBytes="128m"):
        packed = whitening.Rows(rows, 3, 300)
        assert packed.n == 300 and packed.blocks.rdd.getNumPartitions() == 1


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_no_variance_gives_no_rows(spark, vectors):
    assert len(whitened(spark, vectors)) == 0


def test_small_deviations_are_found_beside_large_ones():
    rows = np.random.default_rng(5).normal(size=(400, 8)) * 10.0 ** -np.arange(8)
    small, right = whitening.bidiagonalise(lambda w: (np.linalg.norm(rows @ w), rows.T @ (rows @ w)), 8, 8)
    assert np.allclose(np.linalg.svd(small)[1], np.linalg.svd(rows)[1], rtol=1e-6)
    assert np.allclose(right @ right.T, np.eye(8), atol=1e-12)
