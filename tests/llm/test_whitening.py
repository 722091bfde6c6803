"""Whitened vectors against a plain eigendecomposition."""

import numpy as np
from pyspark.sql import functions as F

from skycast.llm import whitening


def test_rank_one_updates_keep_the_spectrum():
    rng = np.random.default_rng(1)
    for _ in range(200):
        d = int(rng.integers(1, 12))
        roots, directions, matrix = np.zeros(d), np.eye(d), np.zeros((d, d))
        for _ in range(int(rng.integers(1, 25))):
            term = rng.normal(size=d) * 10.0 ** rng.integers(-4, 5)
            term = [term, np.round(term), np.ones(d), np.eye(d)[0]][rng.integers(4)]
            roots, directions = whitening.updated(roots, directions, term)
            matrix += np.outer(term, term)
        assert np.abs(directions * roots @ directions.T - matrix).max() <= 1e-9 * (np.abs(matrix).max() or 1)
        assert np.abs(directions.T @ directions - np.eye(d)).max() < 1e-9


def test_whitened_vectors_of_a_table(spark):
    """Far from the origin, with one direction that never varies."""
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(400, 6)) * [50, 40, 30, 20, 10, 0]).astype(int) @ np.triu(np.ones((6, 6), int)) + 1_000_000
    x[:, 5] = 7
    rows = [(i, [int(v) for v in r], "w") for i, r in enumerate(x)]
    bad = [(900, None, "w"), (901, [1, None, 3, 4, 5, 6], "w"), (902, [1, 2], "w")]
    table = spark.createDataFrame(rows + bad, "vec_id long, vector array<long>, whitened string").repartition(7)
    got = whitening.whitening_digest(table, k=6).toPandas().sort_values(["vec_id", "component"])
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ vectors)[:, :0:-1] / np.sqrt(values[:0:-1])
    found = got["whitened"].to_numpy(float).reshape(-1, 6)
    np.testing.assert_allclose(found[:, :5] * np.sign((found[:, :5] * want).sum(0)), want, atol=1e-7)
    assert np.isnan(found[:, 5]).all() and got["identity_error"].max() < 1e-9
    assert (got["deviation"].to_numpy().reshape(-1, 6)[:, 0] == ((400 * x - x.sum(0)) ** 2).sum(1)).all()


def test_vectors_that_are_not_finite_do_not_count(spark):
    rows = [(1, [1.0, float("nan")]), (2, [1.0, float("inf")]), (3, None), (4, [None, 1.0]), (5, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    assert [r.vec_id for r in table.where(whitening.finite(F.col("vector"))).collect()] == [5]
    assert whitening.fit(table.where("vec_id < 5"), "vector") is None
    assert whitening.whitening_digest(table.where("vec_id < 5")).isEmpty()
