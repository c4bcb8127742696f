"""Whitening against plain integer sums and numpy's covariance, on small and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.rows import saved
from tradescope.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_integers(vectors):
    return [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6))
    return [*mixed.tolist(), *[[0.5, -0.5, 0.25, 1.0, 0.0, 3.0]] * 300, [900.0, -900.0, 0.0, 0.0, 0.0, 0.0]]


def test_whitened_embeddings(spark, vectors, tmp_path):
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    rows = [(i, v, None) for i, v in enumerate([*vectors, *odd])] + [(None, vectors[0], 1)]
    folder = saved(spark.createDataFrame(rows, SCHEMA).repartition(5), tmp_path, "embeddings")
    got = whitening.whitened_embeddings(spark, folder).collect()

    x = plain_integers([*vectors, vectors[0]])
    n = len(x)
    sums = [sum(column) for column in zip(*x, strict=True)]
    exact = [sum((n * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
    assert len(got) == n * 6
    assert {(r.vec_id, r.deviation, r.n) for r in got} == {(i if i < n - 1 else None, d, n) for i, d in enumerate(exact)}

    covariance = np.cov(np.array(x, float).T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    expected = (np.array(x, float) - np.mean(x, 0)) @ axes / np.sqrt(values)
    found = np.zeros((n, 6))
    for r in got:
        found[n - 1 if r.vec_id is None else r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-6)
        assert r.identity_error < 1e-6
    signs = np.sign((found * expected).sum(0))
    np.testing.assert_allclose(found * signs, expected, atol=1e-6)


def test_cross_products_are_exact(spark, vectors):
    docs = whitening.usable(spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)).select("embedding")
    x = np.array(plain_integers(vectors)) - 900_000
    low = np.full(6, 900_000)
    ones = np.column_stack([x, np.ones(len(x), int)]).tolist()
    expected = [[sum(r[a] * r[b] for r in ones) for b in range(7)] for a in range(7)]
    assert whitening.cross_products(docs, low, 18) == expected


def test_constant_dimensions_and_single_rows(spark, tmp_path):
    rows = [(i, [float(i % 3), 5.0], None) for i in range(9)]
    got = whitening.whitened_embeddings(spark, saved(spark.createDataFrame(rows, SCHEMA), tmp_path / "a", "embeddings"))
    assert {r.component for r in got.collect()} == {1}
    single = saved(spark.createDataFrame(rows[:1], SCHEMA), tmp_path / "b", "embeddings")
    assert whitening.whitened_embeddings(spark, single).count() == 0


def test_no_vectors(spark, tmp_path):
    empty = spark.createDataFrame([(1, None, 2)], SCHEMA)
    got = whitening.whitened_embeddings(spark, saved(empty, tmp_path, "embeddings"))
    assert got.count() == 0
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_numbers_beyond_a_long(spark):
    rows = [(0, [2.0**50], 0), (1, [-(2.0**50)], 0), (2, [1.0], 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = whitening.fit_whitening(docs)
    got = docs.select("vec_id", whitening.whitened(model)("embedding").alias("w")).orderBy("vec_id").collect()
    assert [r.w.deviation for r in got] == [None, None, (3 * 64 - 64) ** 2]
    assert got[0].w.whitened[0] == pytest.approx(-got[1].w.whitened[0])
