"""Whitening against a full eigenvalue decomposition in numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from outreach.llm import jobs, whitening


def covariance(x: np.ndarray) -> np.ndarray:
    centred = x - x.mean(0)
    return centred.T @ centred / len(x)


@pytest.mark.parametrize("size, count", [(1, 3), (24, 8), (300, 12)])
def test_components_of_a_matrix(size, count):
    matrix = covariance(np.random.default_rng(size).standard_normal((900, size)))
    values, vectors = whitening.largest_components(lambda x: matrix @ x, size, count)
    want = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_repeated_eigenvalues_give_orthogonal_vectors():
    values, vectors = whitening.largest_components(lambda x: 2 * x, 30, 5)
    assert np.allclose(values, 2) and np.allclose(vectors.T @ vectors, np.eye(5))


def test_vectors_are_whitened(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_BYTES", 4_000)
    rng = np.random.default_rng(5)
    x = rng.integers(-900, 900, (700, 10)) * np.arange(1, 11) + 1_000_000
    x[30] = x[31]
    x[40, 8:] = 7
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows[40] = (40, x[40, :8].tolist(), "x")
    rows += [(900, None, "x"), (None, x[3].tolist(), None)]
    x = np.vstack([x, x[3]])
    df = spark.createDataFrame(rows, "vec_id long, v array<long>, n string").repartition(5)
    got = whitening.whiten(df, "vec_id", F.col("v"), components=4, missing=7).collect()
    assert len(got) == 4 * len(x)
    values, vectors = np.linalg.eigh(covariance(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - x.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
    n, sums = len(x), x.sum(0)
    for component in range(4):
        part = {r["vec_id"]: r for r in got if r["component"] == component + 1}
        here = np.array([part[k]["whitened"] for k in [*range(700), None]])
        assert np.allclose(here * np.sign(here @ want[:, component]), want[:, component], atol=1e-9)
        for k in (0, 30, 40, None):
            row = x[700 if k is None else k]
            assert int(part[k]["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums))
        assert part[0]["n"] == n and part[0]["identity_error"] < 1e-9
        assert np.isclose(part[0]["explained"], values[component] / values.sum())


def test_directions_without_variance_are_left_out(spark):
    df = spark.createDataFrame([(1, [5, 2, 2]), (2, [7, 2, 2]), (3, [6, 2, 2])], "id long, v array<long>")
    got = whitening.whiten(df, "id", F.col("v")).collect()
    assert [r["component"] for r in got] == [1, 1, 1]
    assert np.allclose(sorted(r["whitened"] for r in got), [-1.5 ** 0.5, 0, 1.5 ** 0.5])
    for few in (df.limit(0), df.limit(1), df.select("id", F.lit(None).cast("array<long>").alias("v"))):
        assert whitening.whiten(few, "id", F.col("v")).count() == 0


def test_large_entries_stay_exact(spark):
    x = [[0, 1 << 40], [3, 0], [1, 5]]
    df = spark.createDataFrame(list(enumerate(x)), "id long, v array<long>")
    got = {r["id"]: int(r["deviation"]) for r in whitening.whiten(df, "id", F.col("v"), components=1).collect()}
    sums = [4, (1 << 40) + 5]
    assert got == {i: sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}


def test_job_takes_only_whole_vectors(spark, tmp_path):
    # The vectors are made up for this test.
    rows = [(i, [float(i % 3), 0.25 * i, -1.0]) for i in range(20)]
    rows += [(30, None), (31, [1.0, None, 2.0]), (32, [1.0, float("nan"), 2.0]), (33, [float("inf"), 1.0, 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whitened_vectors(spark, str(tmp_path)).collect()
    assert {r["vec_id"] for r in got} == set(range(20)) and {r["component"] for r in got} == {1, 2}
    x = np.array([[np.floor(64 * c) for c in v] for _, v in rows[:20]])
    assert got[0]["n"] == 20
    assert {r["vec_id"]: r["deviation"] for r in got} == {i: int(((20 * v - x.sum(0)) ** 2).sum()) for i, v in enumerate(x)}
