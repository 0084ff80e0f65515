"""Rank-one updates and whitened vectors against a plain eigendecomposition."""

import numpy as np
import pytest

from cohortlens.llm.spectrum import Spectrum, add_outer
from cohortlens.llm.whitening import fit_whitening, identity_error, whiten

COLUMNS = "vec_id long, embedding array<double>, whitened string, part int"


def scatter(rows):
    return np.cov(rows.T, bias=True) * len(rows)


@pytest.mark.parametrize("size, count", [(1, 9), (2, 40), (7, 5), (30, 400)])
def test_spectrum_follows_the_rows(size, count):
    draw = np.random.default_rng(size)
    rows = draw.normal(size=(count, size)) * np.geomspace(1, 1e-3, size) + 100
    rows[::3] = rows[0]
    halves = [Spectrum.empty(size), Spectrum.empty(size), Spectrum.empty(size)]
    for i, row in enumerate(rows):
        halves[i % 2].add(row)
    known = halves[2]
    known.merge(halves[0])
    known.merge(halves[1])
    want = np.atleast_2d(scatter(rows))
    assert known.count == count and np.allclose(known.mean, rows.mean(axis=0), rtol=1e-12)
    assert np.allclose((known.vectors * known.values) @ known.vectors.T, want, atol=1e-11 * want.max())
    assert np.allclose(known.vectors.T @ known.vectors, np.eye(size), atol=1e-10)


def test_equal_eigenvalues_and_untouched_directions():
    values, vectors = add_outer(np.array([1.0, 2, 2, 2, 5]), np.eye(5), np.array([0.0, 1, 2, 0, 3]))
    want = np.diag([1.0, 2, 2, 2, 5]) + np.outer([0, 1, 2, 0, 3], [0, 1, 2, 0, 3])
    assert np.allclose((vectors * values) @ vectors.T, want) and np.allclose(vectors.T @ vectors, np.eye(5))


def test_whitened_vectors(spark):
    draw = np.random.default_rng(6)
    rows = np.floor(1024 * draw.normal(size=(900, 12)) * np.linspace(0.2, 2, 12)) + 100_000
    rows[300:600] = rows[5]                                         # one vector that a third of the rows share
    odd = [(None, rows[0].tolist()), (1, rows[0].tolist()), (2000, None), (2001, [None] + [1.0] * 11), (2002, [float("nan")] * 12),
           (2003, [float("inf")] * 12), (2004, [1.0] * 3), (2005, [])]
    table = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(rows)] + [(*o, "x", 1) for o in odd], COLUMNS)
    model = fit_whitening(table.repartition(20), fan_in=3)
    rows = np.vstack([rows, rows[:1], rows[:1]])
    variances, directions = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert model.count == 902 and np.allclose(model.mean, rows.mean(axis=0), rtol=1e-14)
    assert np.allclose(model.variances, variances[::-1], rtol=1e-10)
    assert np.isclose(model.total, variances.sum(), rtol=1e-12)
    got = whiten(table, model, components=8)
    assert got.columns == ["vec_id", "embedding", "part", "whitened"] and got.count() == 902
    assert identity_error(got) < 1e-9
    want = (rows - rows.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    found = np.array([r["whitened"] for r in got.collect()])
    assert np.allclose(np.sort(np.abs(found), axis=0), np.sort(np.abs(want), axis=0), atol=1e-8)


def test_few_or_flat_vectors(spark):
    table = spark.createDataFrame([(i, [1.0, float(i), 2.0 * i], "", 0) for i in range(5)], COLUMNS)
    assert {len(r["whitened"]) for r in whiten(table, fit_whitening(table)).collect()} == {1}
    same = table.where("vec_id = 1")
    assert [r["whitened"] for r in whiten(same, fit_whitening(same)).collect()] == [[]]
    assert fit_whitening(table.where("false")) is None and whiten(table, None).collect() == []
