"""Whitening against numpy's eigenvectors on small made-up vectors."""

import numpy as np

from oddsbook.llm import whitening


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id bigint, vector array<bigint>, n int")


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(400, 7)) @ rng.normal(size=(7, 9)) * 40 + 1_000_000).astype(np.int64)
    data = frame(spark, rows.tolist()).repartition(5)
    model = whitening.fit(data, components=4)
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-10)
    assert np.allclose(np.abs((model.components * vectors[:, ::-1][:, :4]).sum(0)), 1, atol=1e-12)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    got = {r.vec_id: r for r in whitening.apply(data, model).collect()}
    exact = [sum((len(rows) * int(x) - int(s)) ** 2 for x, s in zip(row, rows.sum(0))) for row in rows]
    assert [got[i].deviation for i in range(len(rows))] == exact
    white = np.array([got[i].whitened for i in range(len(rows))])
    assert np.allclose(white.T @ white / len(rows), np.eye(4), atol=1e-9)
    assert whitening.identity_error(data, model) < 1e-9


def test_small_eigenvalues_stay_accurate():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    values = 10.0 ** -np.arange(12)
    found, vectors = whitening.principal_components(basis * values @ basis.T)
    assert np.allclose(found, values, rtol=1e-4)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)


def test_vectors_that_take_no_part(spark):
    vectors = [[1, 2], [3, 5], None, [1, None], [], [7, 7, 7], [3, 5]]
    model = whitening.fit(frame(spark, vectors))
    assert (model.n, model.sums, len(model.variances)) == (3, [7, 12], 1)
    got = whitening.apply(frame(spark, vectors), model).collect()
    assert sorted(r.vec_id for r in got) == [0, 1, 6]


def test_without_variance_there_are_no_components(spark):
    for vectors in ([], [[4, 4]], [[4, 4]] * 3):
        data = frame(spark, vectors)
        model = whitening.fit(data)
        assert len(model.variances) == 0 and whitening.identity_error(data, model) == 0
        assert [(r.deviation, r.whitened) for r in whitening.apply(data, model).collect()] == [(0, [])] * len(vectors)


def test_deviations_beyond_a_long(spark):
    data = frame(spark, [[0], [1 << 40], [0], [4 << 30]])
    model = whitening.fit(data)
    total = (1 << 40) + (4 << 30)
    expected = [(4 * x - total) ** 2 for x in (0, 1 << 40, 0, 4 << 30)]
    got = {r.vec_id: r.deviation for r in whitening.apply(data, model).collect()}
    assert got == {i: x if x < 1 << 63 else None for i, x in enumerate(expected)}
