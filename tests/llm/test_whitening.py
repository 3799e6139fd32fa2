"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chartwright.llm import whitening as W


def _expected(vectors):
    x = np.array([[math.floor(256 * float(np.float32(c))) for c in v] for v in vectors])
    distinct = np.unique(x, axis=0)
    total, n = distinct.sum(axis=0), len(distinct)
    values, columns = np.linalg.eigh(np.cov(distinct.T, bias=True))
    order = np.argsort(-values)
    return x, total, n, values[order], columns[:, order]


def _report(spark, rows, kind="array<float>"):
    df = spark.createDataFrame(rows, f"vec_id bigint, embedding {kind}, key string, x int")
    return W.whitening_report(df).collect()


def test_components_match_a_direct_decomposition(spark):
    made = np.random.default_rng(3)
    vectors = (made.standard_normal((300, 7)) * [5, 4, 3, 2, 1, .5, .1]).astype(np.float32)
    vectors[100:180] = vectors[0]                      # a copied vector counts once
    rows = [(i, v.tolist(), "same", 1) for i, v in enumerate(vectors)]
    rows += [(900, None, "same", 1), (901, [1.0, None] + [0.0] * 5, None, 1), (902, [math.nan] * 7, None, None), (903, [math.inf] * 7, None, None)]
    x, total, n, values, columns = _expected(vectors)
    found = _report(spark, rows)
    assert len(found) == 4 * len(vectors) and {r.vec_id for r in found} == set(range(300))
    signs = {}
    for r in found:
        assert r.n == n == 220 and r.identity_error < 1e-9
        assert r.deviation == int(((n * x[r.vec_id] - total) ** 2).sum())
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        want = (x[r.vec_id] - total / n) @ columns[:, r.component - 1] / math.sqrt(values[r.component - 1])
        if abs(want) > 1e-3:
            signs.setdefault(r.component, set()).add(math.copysign(1, want * r.whitened))
        assert abs(abs(want) - abs(r.whitened)) < 1e-8
    assert all(len(s) == 1 for s in signs.values())    # one sign for all rows


def test_tables_without_variance_have_no_components(spark):
    assert _report(spark, []) == []
    assert _report(spark, [(1, None, None, None)]) == []
    assert _report(spark, [(1, [], None, None)]) == []
    assert _report(spark, [(i, [0.5, -0.25], None, None) for i in range(3)]) == []


def test_short_vectors_are_filled_up_and_few_directions_stay_few(spark):
    found = _report(spark, [(1, [1.0], "a", 0), (2, [1.0, 0.0], "a", 0), (3, [3.0, 0.0], "a", 0)])
    assert sorted((r.vec_id, r.component, r.n) for r in found) == [(1, 1, 2), (2, 1, 2), (3, 1, 2)]
    assert [abs(r.whitened) for r in found] == pytest.approx([1.0] * 3)


def test_deviation_stays_exact_for_large_entries(spark):
    found = {r.vec_id: r for r in _report(spark, [(1, [1e6, 1.0], None, 0), (2, [-1e6, 0.0], None, 0), (3, [2e13, 0.0], None, 0)], "array<double>")}
    x = {1: [256_000_000, 256], 2: [-256_000_000, 0], 3: [int(2e13) * 256, 0]}
    total = [sum(v[i] for v in x.values()) for i in range(2)]
    for i, v in x.items():
        want = sum((3 * a - s) ** 2 for a, s in zip(v, total))
        assert found[i].deviation == (want if want < 2**63 else None)


def test_factor_and_rotation_on_a_matrix_of_low_rank():
    made = np.random.default_rng(5).standard_normal((9, 4))
    square = made @ made.T
    factor = W.pivoted_cholesky(square)
    assert factor.shape == (9, 4) and np.allclose(factor @ factor.T, square)
    turned = W.orthogonal_columns(factor)
    products = turned.T @ turned
    assert np.allclose(products, np.diag(np.diag(products)), atol=1e-12)
    assert np.allclose(np.sort(np.diag(products)), np.linalg.eigvalsh(square)[-4:])
