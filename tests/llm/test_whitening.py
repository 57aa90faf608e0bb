"""Whitened vectors against a full eigendecomposition. All vectors are made up."""

import numpy as np
import pytest

from curbside.llm.whitening import whiten_vectors

SCHEMA = "vec_id bigint, embedding array<double>, n string"


def as_rows(x):
    return [(i, [float(c) for c in v], "a") for i, v in enumerate(x)]


def check(spark, x, rows, components=32):
    found = whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), components).collect()
    n, centred = len(x), x - x.mean(0)
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    wanted = min(components, int((values > 1e-9).sum()))
    assert len(found) == n * wanted
    whole = x.astype(int) * n - x.astype(int).sum(0)
    got = np.zeros((n, wanted))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, int((whole[r.vec_id] ** 2).sum()))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    want = centred @ vectors[:, :wanted] / np.sqrt(values[:wanted])
    signs = np.sign((got * want).sum(0))
    np.testing.assert_allclose(got * signs, want, atol=1e-6)


@pytest.mark.parametrize("size", [3, 40, 90])
def test_components_match_a_full_decomposition(spark, size):
    rng = np.random.default_rng(size)
    x = np.floor(rng.normal(size=(400, size)) @ (rng.normal(size=(size, size)) * np.linspace(9, 1, size)[:, None])) + 1_000_000
    odd = [(900, None, "b"), (901, [], "b"), (902, [float("nan")] * size, "b"), (903, [None] * size, "b"), (904, [float("inf")] * size, "b")]
    check(spark, x, as_rows(x) + odd)


def test_a_steep_spectrum(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(500, 80)) * np.geomspace(1e6, 10, 80))
    check(spark, x, as_rows(x))


def test_vectors_without_spread(spark):
    x = np.outer(np.arange(50) % 5, np.arange(1, 61))
    check(spark, x, as_rows(x))
    assert whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0], "")] * 3, SCHEMA)).count() == 0
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
