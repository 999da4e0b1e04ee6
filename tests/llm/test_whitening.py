"""Whitening against a dense eigenvalue solver, over made-up vectors with odd ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from feedworks.llm import spectrum, whitening

SCHEMA = "vec_id long, x string, embedding array<double>, whitened int"


def test_axes_match_a_dense_solver():
    draw = np.random.default_rng(4)
    cases = [draw.standard_normal((40, 7)), np.eye(6) * 3, np.zeros((4, 4)), draw.standard_normal((9, 2)) @ draw.standard_normal((2, 6))]
    cases += [draw.integers(-2, 3, (draw.integers(1, 30), draw.integers(1, 12))).astype(float) for _ in range(60)]
    cases.append(draw.standard_normal((50, 12)) * np.logspace(0, -8, 12))
    for rows in cases:
        dim = rows.shape[1]
        values, axes = spectrum.principal_axes(np.linalg.qr(np.vstack([rows, np.zeros((dim, dim))]), mode="r"), 4)
        want = np.linalg.eigvalsh(rows.T @ rows)[::-1]
        size = max(want[0], 1)
        assert np.allclose(values, want, atol=1e-11 * size)
        assert np.allclose(axes.T @ axes, np.eye(axes.shape[1]), atol=1e-11)
        assert np.allclose(rows.T @ (rows @ axes), axes * values[:4], atol=1e-10 * size)


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(8)
    vectors = (draw.standard_normal((300, 5)) @ draw.standard_normal((5, 5))).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = [(i, "x", v, 1) for i, v in enumerate([*vectors, *vectors[:50], *odd])]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(40), k=5).orderBy("vec_id")
    assert found.columns == ["vec_id", "x", "embedding", "whitened"]
    got = [row["whitened"] for row in found.collect()]
    white = np.array(got[:300])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(5), atol=1e-9)  # the repeated rows count once
    assert got[300:350] == got[:50]
    assert [x and any(c is not None for c in x) for x in got[350:]] == [None, False, None, None, None, False]


def test_exact_sums_and_missing_variance(spark):
    big = 1 << 40
    rows = spark.createDataFrame([([big, 7],), ([-big, 7],), ([big, 7],), ([3, 7],)], "x array<long>")
    model, error = whitening.fit_whitening(rows, "x")
    assert (model.count, model.sums) == (3, (3, 21)) and error < 1e-9
    assert model.variances[1] == 0
    found = rows.select(whitening.whitened(model, F.col("x")).alias("w"), whitening.squared_distance(model, F.col("x")).alias("d")).collect()
    assert [row["w"][1] for row in found] == [None] * 4
    assert [row["d"] for row in found] == [None, None, None, 36]  # (3 * 2**40)**2 does not fit


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whitening.whiten(empty).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, "", None, 0)], SCHEMA)).first()["whitened"] is None
