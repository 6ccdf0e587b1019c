"""Whitened vectors against a plain eigenvalue decomposition."""

import math

import numpy as np

from labourlake.llm import whitening
from labourlake.llm.common import table

SCHEMA = "vec_id long, embedding array<float>, n long, x string"


def plain(vectors):
    """Grid vectors, count, sums, falling eigenvalues and components of the distinct vectors."""
    grid = [tuple(math.floor(float(c) * 256) for c in v) for v in vectors]
    distinct = np.array(sorted(set(grid)), float)
    sums = [sum(column) for column in zip(*set(grid))]
    centred = distinct - distinct.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(distinct))
    return grid, len(distinct), sums, values[::-1], components[:, ::-1].T


def check(rows, vectors, k):
    grid, n, sums, values, components = plain(vectors.values())
    by_id = dict(zip(vectors, grid))
    assert len(rows) == k * len(vectors)
    signs = {}
    for r in rows:
        x, i = by_id[r["vec_id"]], r["component"] - 1
        assert r["n"] == n
        assert r["deviation"] == sum((n * c - s) ** 2 for c, s in zip(x, sums))
        want = (np.array(x) - np.array(sums) / n) @ components[i] / math.sqrt(values[i])
        if abs(want) > 1e-6:
            assert signs.setdefault(i, np.sign(want * r["whitened"])) == np.sign(want * r["whitened"])
        assert abs(abs(want) - abs(r["whitened"])) < 1e-9
        assert abs(r["explained"] - values[i] / values.sum()) < 1e-9
        assert r["identity_error"] < 1e-9


def test_given_vectors(spark, small_root):
    given = table(spark, small_root, "embeddings")
    check(whitening.whiten(given).collect(), {r["vec_id"]: r["embedding"] for r in given.collect()}, 4)


def test_odd_rows_and_few_dimensions(spark):
    rng = np.random.default_rng(3)
    good = {i: [float(np.float32(c)) for c in rng.normal(size=3) * (1, 5, 0.2)] for i in range(40)}
    good |= {100 + i: good[i] for i in range(10)}
    bad = [None, [], [1.0, None, 2.0], [1.0, math.nan, 2.0], [math.inf, 0.0, 0.0]]
    rows = [(i, v, 7, "x") for i, v in good.items()] + [(1000 + i, v, 7, "x") for i, v in enumerate(bad)]
    check(whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect(), good, 3)


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, 1, "")], [(1, [0.5, 2.0], 1, ""), (2, [0.5, 2.0], 1, "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).isEmpty()
    flat = [(i, [float(i), 2.0 * i, 0.0], 1, "") for i in range(5)]  # all on one line
    assert whitening.whiten(spark.createDataFrame(flat, SCHEMA)).count() == 5


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(i, [1e12 * i, 1.0], 1, "") for i in (0, 1, 3)]
    assert {r["deviation"] for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}


def test_many_dimensions():
    rng = np.random.default_rng(4)
    data = rng.normal(size=(300, 65)) @ rng.normal(size=(65, 65))
    matrix = data.T @ data
    factor = whitening.pivoted_cholesky(matrix)
    assert np.allclose(factor @ factor.T, matrix)
    columns = whitening.orthogonal_columns(factor)
    assert np.allclose(sorted((columns**2).sum(axis=0)), np.linalg.eigvalsh(matrix))
