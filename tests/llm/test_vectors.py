"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import cover_tree, neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + 0.4 * rng.normal(size=24)).tolist()) for i in range(900)]
    rows += [(900 + i, rows[7][1]) for i in range(40)]  # copies, so that scores tie
    rows += [(2000, None), (2010, [0.0] * 24), (2020, [float("nan")] * 24), (2030, [None] + [1.0] * 23), (2040, [1.0] * 5), (2050, [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)


def padded(frame, drop_zero):
    rows = {}
    for r in frame.collect():
        v = r.embedding
        if v is not None and all(x is not None and np.isfinite(x) for x in v) and (any(v) or not drop_zero):
            rows[r.vec_id] = np.pad(np.array(v, float), (0, 24 - len(v)))
    return np.array(list(rows)), np.stack(list(rows.values()))


def test_highest_products_are_exact(vectors):
    ids, values = padded(vectors, False)
    whole = np.floor(1024 * values).astype(np.int64)
    rows = cover_tree.highest_products(vectors, F.col("vec_id") % 10 == 0, 10).collect()
    expected = []
    for at in np.flatnonzero(ids % 10 == 0):
        scores, other = whole @ whole[at], ids != ids[at]
        order = np.lexsort((ids[other], -scores[other]))[:10]
        expected += [(ids[at], n, ids[other][i], scores[other][i]) for n, i in enumerate(order, 1)]
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_cover_tree_levels_cover_their_vectors():
    values = np.random.default_rng(0).normal(size=(300, 6))
    for centres, radii, node in cover_tree.cover_levels(values):
        assert (np.linalg.norm(values - values[centres[node]], axis=1) <= radii[node] + 1e-6).all()


def test_products_beyond_double_precision(spark):
    big = spark.createDataFrame([(i, [1e5 * (i + 1), 3.0e5 + i]) for i in range(30)], "vec_id long, embedding array<double>")
    rows = cover_tree.highest_products(big, F.col("vec_id") == 0, 3).collect()
    whole = lambda i: [1024 * 100000 * (i + 1), 1024 * (300000 + i)]
    assert [(r.vec_id, r.score) for r in rows] == [(i, sum(a * b for a, b in zip(whole(0), whole(i)))) for i in (29, 28, 27)]


def test_nearest_neighbours_recall_and_scores(vectors):
    ids, values = padded(vectors, True)
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    place = {i: at for at, i in enumerate(ids)}
    found: dict[int, list] = {}
    for r in sorted(neighbours.nearest(vectors, F.col("vec_id") % 10 == 0, 5).collect()):
        assert np.isclose(r.score, units[place[r.query_id]] @ units[place[r.vec_id]]) and r.vec_id != r.query_id
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, got in found.items():
        scores, other = (units @ units[place[query]]).round(12), ids != query
        hits += len(set(got) & set(ids[other][np.lexsort((ids[other], -scores[other]))[:5]]))
    assert len(found) == (ids % 10 == 0).sum() and hits >= 0.9 * 5 * len(found)


def test_vectors_of_one_direction_tie(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=32).astype(np.float32).astype(float)
    rows = [(i, (base * scale).tolist()) for i, scale in enumerate([1.0, 3.0, 0.375, 7.0, 1000.0, 5.0, 11.0, 13.0])]
    rows += [(-1, (base + rng.normal(size=32)).astype(np.float32).astype(float).tolist())]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4), F.col("vec_id") == -1, 5)
    found = sorted(found.collect(), key=lambda r: r["rank"])
    assert [r.vec_id for r in found] == [0, 1, 2, 3, 4] and len({r.score for r in found}) == 1


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for search in (neighbours.nearest, cover_tree.highest_products):
        assert search(spark.createDataFrame([], schema), F.lit(True)).count() == 0
        assert search(spark.createDataFrame([(0, [1.0, 2.0])], schema), F.lit(True)).count() == 0
        assert search(spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], schema), F.lit(True)).count() == 2
