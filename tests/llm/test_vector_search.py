"""Nearest neighbours against all inner products; the vectors are made up for these tests."""

import numpy as np

from namelink.llm import ann

SCHEMA = "vec_id bigint, embedding array<float>"


def test_few_long_vectors_do_not_hide_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 64))
    x[2000:] = 0.5 * x[:2000] + 0.75**0.5 * x[2000:]  # a neighbour at a cosine of about 0.5 for each
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[-3:] *= 10
    x = x.astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], SCHEMA).persist()
    found = ann.nearest(vectors, vectors.where("vec_id < 200"), k=10).collect()
    score = x[:200].astype(float) @ x.T.astype(float)
    score[np.arange(200), np.arange(200)] = -np.inf
    best = {(q, v) for q, row in enumerate(np.argsort(-score, axis=1)[:, :10].tolist()) for v in row}
    assert len(found) == 2000
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)


def test_tasks_hold_few_queries(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(i, [1.0, *rng.normal(0, 0.01, 3).tolist()]) for i in range(600)]
    vectors = spark.createDataFrame(rows, SCHEMA).persist()
    whole = ann.nearest(vectors, vectors, k=5).collect()
    search = ann.best_in_tile

    def bounded(queries, filed, k):
        assert len(queries) <= 150 and len(filed) <= 150
        return search(queries, filed, k)

    monkeypatch.setattr(ann, "TILE", 100)
    monkeypatch.setattr(ann, "best_in_tile", bounded)
    assert sorted(ann.nearest(vectors, vectors, k=5).collect()) == sorted(whole)


def test_repeated_rows_take_no_places(spark):
    x = np.array([1.0, 0.31, 0.57, 0.13])
    rows = [(i, (x * (1 - i / 10_000)).tolist()) for i in [0, *[1] * 50, 2, 3, 4]]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = ann.nearest(vectors, vectors.where("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 1), (2, 2), (3, 3)]


def test_enough_axes_are_probed_in_many_dimensions(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((1500, 200)).astype("f4")
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in ann.nearest(rows, rows.where("vec_id % 10 = 0")).collect()}
    score = x[::10].astype(float) @ x.T.astype(float)
    score[np.arange(150), np.arange(0, 1500, 10)] = -np.inf
    true = {(10 * q, int(v)) for q, row in enumerate(score) for v in np.argsort(-row)[:20]}
    assert len(found & true) >= 0.9 * len(true)
