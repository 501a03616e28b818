"""Vector search and near-duplicate vectors, against brute force over all pairs."""

import numpy as np
from pyspark.sql import functions as F

from cairn.llm.vector_dedup import near_duplicates
from cairn.llm.vector_search import BLOCK, block_pairs, open_annuli, top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score string, links int"
ODD = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7]


def _rows():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 8))
    x = [centres[i % 6] + rng.standard_normal(8) * (0.02 if i % 3 else 0.8) for i in range(700)]
    x += [x[1]] * 30 + [-2 * x[2], 3 * x[2]]
    rows = [(i, [float(c) for c in np.float32(v)], None if i % 50 == 7 else i % 2, "own", 1) for i, v in enumerate(x)]
    return rows + [(1000 + i, v, 1, "own", 1) for i, v in enumerate(ODD)]


def _usable(v):
    return bool(v) and all(c is not None and np.isfinite(c) for c in v)


def test_top_k_equals_brute_force(spark):
    rows = _rows()
    got = {}
    for r in top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, pivots=6, rings=3).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.score, r.vec_id))
    valid = {r[0]: np.floor(256 * np.array(r[1], float)) for r in rows if _usable(r[1])}
    expected = {}
    for q, x in valid.items():
        if q % 50 == 0:
            best = sorted((-int(x @ v), i) for i, v in valid.items() if i != q)[:5]
            expected[q] = [(n, -s, i) for n, (s, i) in enumerate(best, 1)]
    assert {q: sorted(r) for q, r in got.items()} == expected


def test_clustered_vectors_leave_most_annuli_closed():
    rng = np.random.default_rng(8)
    centres, rings = np.round(rng.standard_normal((32, 16)) * 256), 4
    x = np.round(centres[rng.integers(0, 32, 4000)] + rng.standard_normal((4000, 16)) * 8)
    away = np.linalg.norm(x[:, None] - centres, axis=2)
    cell, distance = away.argmin(1), away.min(1)
    number = cell * rings + np.searchsorted(np.quantile(distance, [0.25, 0.5, 0.75]), distance)
    annuli = np.array([(a, distance[number == a].min(), distance[number == a].max(), (x[number == a] ** 2).sum(1).max())
                       for a in np.unique(number)])
    scores = x[:40] @ x.T
    opened = 0
    for q in range(40):
        scores[q, q] = -np.inf
        floor = np.sort(scores[q, cell == cell[q]])[-5:][:1]
        turns = [open_annuli(x[q:q + 1], floor, cell[q], annuli, centres, rings, first, last)[0] for first, last in ((0, 8), (8, None))]
        assert not (turns[0] & turns[1]).any()
        open_ = turns[0] | turns[1]
        opened += open_.sum()
        missed = ~np.isin(number, annuli[open_, 0]) & (cell != cell[q])
        assert scores[q, missed].max() <= floor[0]  # what stays closed holds nothing better
    assert opened < 0.5 * 40 * len(annuli)


def test_blocks_of_vectors_are_never_broadcast(spark):
    wanted = spark.createDataFrame([(1, [5], b"q")], "annulus int, queries array<long>, query_vectors binary")
    pairs = block_pairs(wanted, spark.createDataFrame([(1, [7], b"v"), (2, [8], b"w")], BLOCK))
    assert [(r.queries, r.ids) for r in pairs.collect()] == [([5], [7])]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan.split("Initial Plan")[0]


def test_top_k_of_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.5]), (1, [1.0]), (2, None)], "vec_id long, embedding array<double>")
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 65536)]
    assert top_k(few.limit(0), F.lit(True)).count() == 0


def test_links_and_components_equal_brute_force(spark):
    rows = _rows()
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    valid = [(r[0], r[2], np.array(r[1], float)) for r in rows if _usable(r[1]) and any(r[1]) and r[2] is not None]
    ids, labels = np.array([v[0] for v in valid]), np.array([v[1] for v in valid])
    x = np.array([v[2] / np.linalg.norm(v[2]) for v in valid])
    link = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(link, False)
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(link, root, ids.max()).min(axis=1))
    found = np.array([got[i][0] for i in ids])
    assert (found <= link.sum(axis=1)).all() and found.sum() >= 0.97 * link.sum()
    assert np.mean([got[i][1] == r for i, r in zip(ids, root)]) > 0.99
    for i in set(got) - set(ids.tolist()):
        assert got[i] == (0, i)


def test_large_buckets_are_tiled(spark):
    rng = np.random.default_rng(1)
    x = 1 + 0.001 * rng.standard_normal((1500, 4))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    got = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(1499, 0)}
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
