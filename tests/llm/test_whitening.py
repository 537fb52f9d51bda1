"""Whitening against plain whole-number sums, and on odd vectors."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from carstar.llm.whitening import fit_whitening, identity_error, scatter, usable, whiten

SCHEMA = "vec_id long, embedding array<float>, vector string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("top", [1, 2, 90, 2**40])
def test_bit_planes_give_exact_products(top):
    rows = np.random.default_rng(3).integers(0, top, (131, 5))
    plain = rows.astype(object)
    assert (scatter(rows) == plain.T @ plain).all()


def test_whitening_equals_plain_sums(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [None] + [0.0] * 5]
    rows = usable(frame(spark, vectors + odd).repartition(3))
    fitted = fit_whitening(rows, 4)
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    n, dims = len(x), 6
    sums = [sum(v[j] for v in x) for j in range(dims)]
    exact = [[Fraction(sum((n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in x), n**3) for j in range(dims)] for i in range(dims)]
    covariance = np.array([[float(e) for e in row] for row in exact])
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert fitted.n == n
    assert np.allclose(fitted.variances, values[:4], rtol=1e-12)
    assert np.allclose(fitted.explained, values[:4] / values.sum(), rtol=1e-12)
    assert np.allclose(covariance @ fitted.components, fitted.components * fitted.variances, atol=1e-9 * values[0])
    found = {r["vec_id"]: r for r in whiten(rows, fitted).collect()}
    assert sorted(found) == list(range(n))
    for i, v in enumerate(x):
        assert int(found[i]["deviation"]) == sum((n * a - s) ** 2 for a, s in zip(v, sums, strict=True))
        centred = np.array([float(Fraction(n * a - s, n)) for a, s in zip(v, sums, strict=True)])
        assert np.allclose(found[i]["whitened"], centred @ fitted.components / np.sqrt(fitted.variances))
    white = np.array([r["whitened"] for r in found.values()])
    error = np.abs(np.cov(white.T, bias=True) - np.eye(4)).max()
    assert abs(identity_error(rows, fitted) - error) < 1e-9 and error < 1e-9


def test_vectors_without_variance(spark):
    rows = usable(frame(spark, [[0.5, 1.0, 2.0]] * 3))
    fitted = fit_whitening(rows)
    assert identity_error(rows, fitted) == 0
    assert [r["whitened"] for r in whiten(rows, fitted).collect()] == [[0.0] * 3] * 3


def test_huge_entries_and_repeated_rows(spark):
    rows = usable(frame(spark, [[1e30, 1.0], [0.0, 1.0], [0.0, 1.0], [-1e30, 3.0]]))
    fitted = fit_whitening(rows)
    assert fitted.n == 4 and identity_error(rows, fitted) < 1e-6
    assert len(whiten(rows, fitted).collect()) == 4


def test_no_vectors(spark):
    assert fit_whitening(usable(frame(spark, [None, [math.nan]]))) is None
