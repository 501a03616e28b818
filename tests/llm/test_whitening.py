"""Whitened vectors against numpy; repeated vectors, constant dimensions and empty tables."""

import numpy as np

from cairn.llm import whitening


def _rows(spark, vectors):
    return spark.createDataFrame([(i, [int(x) for x in v], "clash") for i, v in enumerate(vectors)],
                                 "vec_id long, x array<long>, key string").repartition(5)


def _expected(vectors, weights, k):
    v = np.asarray(vectors, float)
    w = np.asarray(weights, float)
    centred = v - (w @ v) / w.sum()
    values, vectors = np.linalg.eigh((centred * w[:, None]).T @ centred / w.sum())
    return centred @ vectors[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])


def _check(spark, weigh_copies):
    rng = np.random.default_rng(5)
    base = (rng.normal(size=(60, 6)) @ np.diag([9, 7, 5, 3, 2, 1]) * 50).astype(int) + 1_000_000
    picks = np.concatenate([np.arange(60), np.full(70, 3), np.full(9, 8)])  # one vector has half of all rows
    groups, model = whitening.whiten(_rows(spark, base[picks]), "x", components=4, weigh_copies=weigh_copies)
    weights = np.bincount(picks) if weigh_copies else np.ones(60)
    expected = _expected(base, weights, 4)
    rows = whitening.join_copies(_rows(spark, base[picks]).drop("key"), groups, "x").collect()
    assert sorted(r.vec_id for r in rows) == list(range(len(picks)))
    got = np.array([r.whitened for r in sorted(rows, key=lambda r: r.vec_id)])
    signs = np.sign((got * expected[picks]).sum(0))
    assert np.allclose(got * signs, expected[picks], atol=1e-8)
    assert model.moments.weight == weights.sum()
    again = whitening.moments(groups, "whitened", "copies" if weigh_copies else None)
    assert np.allclose(again.covariance, np.eye(4), atol=1e-9)


def test_each_distinct_vector_weighs_one(spark):
    _check(spark, weigh_copies=False)


def test_vectors_weigh_as_often_as_they_occur(spark):
    _check(spark, weigh_copies=True)


def test_only_directions_with_variance(spark):
    groups, model = whitening.whiten(_rows(spark, [[1, 5, 0], [3, 5, 0], [8, 5, 0]]), "x")
    assert len(model.values) == 1 and abs(model.explained[0] - 1) < 1e-12
    assert all(len(r.whitened) == 1 for r in groups.collect())


def test_one_vector_and_no_vector(spark):
    groups, model = whitening.whiten(_rows(spark, [[4, 4], [4, 4]]), "x")
    assert [(r.copies, r.whitened) for r in groups.collect()] == [(2, [])]
    empty = _rows(spark, [[1]]).where("vec_id < 0")
    groups, model = whitening.whiten(empty, "x")
    assert groups.count() == 0 and model.moments.weight == 0
    assert whitening.join_copies(empty.drop("key"), groups, "x").count() == 0
