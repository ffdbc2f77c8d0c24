"""Search in learned partitions: recall against brute force, exact scores and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from outreach.llm import jobs, learned_partitions as lp


def brute_force(ids: np.ndarray, x: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    score = (x * x[query]).sum(1) / np.sqrt((x * x).sum(1) * (x[query] * x[query]).sum())
    return [(int(ids[i]), score[i]) for i in np.lexsort((ids, -score)) if ids[i] != ids[query]][:k]


def search(df, k=5, **kwargs):
    got = {}
    for r in sorted(lp.nearest_by_cosine(df, "vec_id", F.col("v"), F.col("vec_id") % 50 == 0, k).collect()):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return got


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(lp, "TASK_BYTES", 40_000)
    rng = np.random.default_rng(1)
    for spread in (0.3, 100.0):  # clear clusters, and none at all
        x = rng.standard_normal((40, 16))[rng.integers(0, 40, 4_000)] + spread * rng.standard_normal((4_000, 16))
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, v array<double>")
        got, hits = search(df), 0
        assert sorted(got) == list(range(0, 4_000, 50))
        for query, rows in got.items():
            want = brute_force(np.arange(4_000), x, query, 5)
            hits += len({i for i, _ in rows} & {i for i, _ in want})
            assert len(rows) == 5
            for i, score in rows:
                assert abs(score - x[i] @ x[query] / np.linalg.norm(x[i]) / np.linalg.norm(x[query])) < 1e-14
        assert hits >= 0.9 * 5 * len(got)


def test_copies_ties_and_small_tables(spark):
    # Half of the rows are one vector; equal scores go to the smaller key.
    x = [[1.0, 2.0, 3.0]] * 300 + [[float(i), 1.0, -1.0] for i in range(300)]
    rows = [(i, v, "x") for i, v in enumerate(x)] + [(700, None, None), (701, [], "x"), (702, [0.0, 0.0, 0.0], "x"), (None, [1.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, part string")
    got = search(df)
    assert sorted(got) == list(range(0, 600, 50))
    assert [i for i, _ in got[100]] == [0, 1, 2, 3, 4] and [i for i, _ in got[0]] == [1, 2, 3, 4, 5]
    assert len({s for _, s in got[100]}) == 1
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1e300, 1e300]), (2, [-1.0, 0.0]), (3, [0.0, 1e-320]), (0, [1.0, 0.0])],
                                "vec_id long, v array<double>")
    assert [i for i, _ in search(few)[0]] == [1, 3, 2]
    assert search(few.where("vec_id = 0")) == {} and search(few.limit(0)) == {}
    assert [i for i, _ in search(few, k=1)[0]] == [1]


def test_parts_are_balanced_and_keep_neighbours(spark):
    rng = np.random.default_rng(4)
    unit = rng.standard_normal((8, 12))[np.arange(960) % 8] * 3 + rng.standard_normal((960, 12))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = lp.neighbour_graph(spark, unit)
    score = unit @ unit.T - 3 * np.eye(960)
    assert all(set(a) == set(np.argsort(-b)[:10]) for a, b in zip(near, score))
    part = lp.balanced_parts(unit, near, 8)
    assert set(np.bincount(part)) == {120}
    assert (part[near] == part[:, None]).mean() > 0.9


def test_job_ignores_unusable_vectors(spark, tmp_path):
    # The vectors are made up for this test.
    rows = [(i, [1.0 + i, 1.0]) for i in range(8)] + [(50, None), (100, [float("nan"), 1.0]), (101, [None, 1.0]), (150, [0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.probable_neighbours(spark, str(tmp_path)).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [(0, i, i) for i in range(1, 6)]
