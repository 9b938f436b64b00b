"""Whitening against numpy on the distinct vectors, with unusable and repeated rows."""

import numpy as np
import pytest

from storelens.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string"


def vectors(count=400, size=20, seed=3):
    draws = np.random.default_rng(seed)
    mixed = draws.normal(size=(count, size)) @ draws.normal(size=(size, size)) * 0.2 + draws.normal(size=size)
    return [(i, [float(v) for v in row], "") for i, row in enumerate(mixed.astype(np.float32))]


ODD = [(900, None, ""), (901, [], ""), (902, [1.0] * 19 + [None], ""), (903, [1.0] * 19 + [float("nan")], ""),
       (904, [float("inf")] * 20, ""), (905, [0.5] * 7, "")]


@pytest.mark.parametrize("stretch", [1, 1e9])
def test_components_match_numpy(spark, stretch):
    usable = [(i, [v * stretch for v in e], x) for i, e, x in vectors()]
    usable += [(None, usable[0][1], "")] + usable[:100]
    rows = whitening.whiten(spark.createDataFrame(usable + ODD, SCHEMA)).collect()
    grid = np.floor(64 * np.array([e for _, e, _ in usable], np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(grid, axis=0)
    n, total = len(fit), [sum(map(int, column)) for column in fit.T]
    centre = np.array([t / n for t in total])
    values, columns = np.linalg.eigh((fit - centre).T @ (fit - centre) / n)
    expected = (grid - centre) @ columns[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    exact = [sum((n * int(v) - t) ** 2 for v, t in zip(row, total)) for row in grid]
    assert len(rows) == 16 * len(usable) and {r.n for r in rows} == {n}
    assert max(r.identity_error for r in rows) < 1e-9
    np.testing.assert_allclose([r.explained for r in rows[:16]], values[::-1][:16] / values.sum(), rtol=1e-9)
    ids = [(i if i is not None else -1, d) for (i, _, _), d in zip(usable, exact)]
    assert sorted((r.vec_id if r.vec_id is not None else -1, int(r.deviation)) for r in rows if r.component == 1) == sorted(ids)
    for component in range(1, 17):
        got = {r.vec_id: r.whitened for r in rows if r.component == component}
        want = {i: v for (i, _, _), v in zip(usable, expected[:, component - 1])}
        sign = np.sign(sum(got[i] * want[i] for i in want))
        np.testing.assert_allclose([sign * got[i] for i in want], list(want.values()), atol=1e-6)


def test_a_dimension_without_variance_is_null(spark):
    rows = whitening.whiten(spark.createDataFrame([(1, [0.0, 1.0], ""), (2, [1.0, 1.0], "")], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, r.whitened is None) for r in rows) == [
        (1, 1, False), (1, 2, True), (2, 1, False), (2, 2, True)]


@pytest.mark.parametrize("rows", [[], ODD[:5], [(1, [2.0, 3.0], "")]])
def test_few_or_no_vectors(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in found] == ([(1, 0, None)] * 2 if len(rows) == 1 else [])
