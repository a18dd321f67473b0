"""Near-duplicate vectors against a comparison of all pairs, and whitening against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from emporia.llm import vector_duplicates
from emporia.llm.vector_duplicates import near_duplicate_vectors
from emporia.llm.whitening import eigen, fit, polar_factor

SCHEMA = "vec_id long, embedding array<float>, label int, node long, x string"
ODD = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] + [1.0] * 15]


def table(spark, vectors):
    rows = [(i, None if v is None else [None if a is None else float(a) for a in v], i % 3, 1, "y") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(vectors: list, similarity: float) -> dict[int, tuple[int, int]]:
    ids = [i for i, v in enumerate(vectors) if v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and np.any(v)]
    x = np.array([np.float32(vectors[i]) for i in ids], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= similarity
    group = np.array(ids)
    for _ in ids:
        group = np.where(near, group[None, :], 10**9).min(axis=1)
    out = {i: (0, i) for i in range(len(vectors))}
    return out | {i: (int(near[k].sum()) - 1, int(group[k])) for k, i in enumerate(ids)}


@pytest.mark.parametrize("window", [2048, 64])
def test_duplicate_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch, window):
    monkeypatch.setattr(vector_duplicates, "WINDOW", window)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    near = base[rng.integers(0, 60, 200)] + 0.15 * rng.normal(size=(200, 16))
    crowd = base[0] + 0.02 * rng.normal(size=(150, 16))  # more than a small window holds
    copies = np.repeat(base[5:6], 120, axis=0)
    vectors = ODD + list(np.r_[base, near, crowd, copies, 1000 * base[7:8]]) + [[1.0, 2.0]] * 2
    found = {r.vec_id: r for r in near_duplicate_vectors(table(spark, vectors)).collect()}
    right = brute_force(vectors[:-2], 0.95) | {len(vectors) - 2: (1, len(vectors) - 2), len(vectors) - 1: (1, len(vectors) - 2)}
    assert len(found) == len(vectors)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all(r.n_links <= right[i][0] for i, r in found.items())
    if window > len(vectors):
        assert {i: (r.n_links, r.component_id) for i, r in found.items()} == right
    else:
        links = sum(n for n, _ in right.values())
        assert sum(r.n_links for r in found.values()) >= 0.99 * links
        assert sum(found[i].component_id == right[i][1] for i in found) >= 0.98 * len(found)


def test_no_vectors(spark):
    assert near_duplicate_vectors(table(spark, [])).count() == 0
    assert fit(table(spark, [])).n == 0
    assert fit(table(spark, ODD[:2])).apply(table(spark, ODD)).count() == 0


@pytest.mark.parametrize(
    "values",
    [[3.0], [2.0, 2.0, 2.0, 2.0], [5.0, 5.0, 1.0, 1.0, 1.0, 0.0], list(range(1, 65)), [10.0**-i for i in range(12)], [1 + 1e-9 * i for i in range(8)]],
)
def test_eigenvectors(values):
    d = len(values)
    turn = np.linalg.qr(np.random.default_rng(d).normal(size=(d, d)))[0]
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = eigen(a)
    assert np.allclose(np.sort(found), np.sort(values), atol=1e-13 * max(values) * d)
    assert np.allclose(vectors.T @ vectors, np.eye(d), atol=1e-13 * d)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * max(values) * d)


def test_polar_factor_holds_the_signs():
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    a = turn @ np.diag([4, 1e-8, 2, -1e-6, -3, -1]) @ turn.T
    assert np.allclose(polar_factor(a), turn @ np.diag([1, 1, 1, -1, -1, -1]) @ turn.T, atol=1e-7)


def test_whitened_vectors_have_no_correlation(spark):
    rng = np.random.default_rng(4)
    x = np.float32(rng.normal(size=(500, 16)) @ rng.normal(size=(16, 16)) + 50)
    x[:, 3] = x[:, 2]  # one direction without variance
    vectors = ODD[:2] + ODD[3:] + list(x)
    model = fit(table(spark, vectors), 20)
    values, axes = np.linalg.eigh(np.cov(x.astype(float).T, bias=True))
    assert model.n == 500 and len(model.variances) == 15
    assert np.allclose(model.variances, values[::-1][:15], rtol=1e-9)
    assert np.allclose(np.abs(np.sum(model.components * axes[:, ::-1][:, :15], axis=0)), 1, atol=1e-9)
    white = model.apply(table(spark, vectors))
    assert model.identity_error(white) < 1e-9
    rows = np.array([r.x for r in white.orderBy("vec_id").collect()])
    assert rows.shape == (500, 15) and np.allclose(np.cov(rows.T, bias=True), np.eye(15), atol=1e-9)


def test_equal_vectors_have_no_components(spark):
    model = fit(table(spark, [[1.0, 2.0]] * 5))
    assert (model.n, len(model.variances)) == (5, 0)
    assert [r.x for r in model.apply(table(spark, [[1.0, 2.0]])).collect()] == [[]]
