"""Centroid clusters against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import centroids, jobs


def brute_force(rows: list, clusters: int = 16, rounds: int = 3, width: int = 64) -> dict:
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    held, values = np.array([v for _, v in by_hash[:clusters]]), np.array([v for _, v in kept])
    for turn in range(rounds + 1):
        distance = ((values[:, None, :] - held[None]) ** 2).sum(2)
        number = distance.argmin(1)  # the first of equals
        if turn < rounds:
            held = np.array([values[number == n].sum(0) // (number == n).sum() if (number == n).any() else c for n, c in enumerate(held)])
    least = distance.min(1)
    return {i: (n, d, least[number == n].sum(), least.sum(), hashlib.sha256(",".join(map(str, held[n])).encode()).hexdigest())
            for (i, _), n, d in zip(kept, number.tolist(), least.tolist())}


@pytest.mark.parametrize("count", [1, 2, 5, 40])
def test_tree_search_finds_the_first_of_the_nearest(count):
    rng = np.random.default_rng(count)
    held = rng.integers(-3, 4, (count, 3))  # few values, so that many distances tie
    vectors = rng.integers(-4, 5, (500, 3))
    distance = ((vectors[:, None, :] - held[None]) ** 2).sum(2)
    number, best = centroids.nearest(vectors, held, centroids.vantage_tree(held))
    assert (number == distance.argmin(1)).all() and (best == distance.min(1)).all()


def test_tree_search_opens_few_nodes(monkeypatch):
    rng = np.random.default_rng(0)
    held = rng.integers(-1000, 1000, (256, 2))
    tree, measured = centroids.vantage_tree(held), []
    exact = centroids.squared
    monkeypatch.setattr(centroids, "squared", lambda v, c: measured.append(len(v)) or exact(v, c))
    centroids.nearest(held + 1, held, tree)
    assert sum(measured) < 256 * 256 / 4


def test_clusters(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 64))
    rows = [(i, (centres[i % 9] + 0.3 * rng.normal(size=64)).tolist()) for i in range(500)]
    rows += [(500 + i, rows[3][1]) for i in range(200)]
    bad = [(900, None), (901, [math.nan] * 64), (902, [None] + [1.0] * 63), (903, [1.0] * 63), (904, []), (905, [math.inf] * 64), (906, [1e300] * 64)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").repartition(5).withColumn("cluster", F.lit(0))
    found = centroids.cluster(frame).withColumn("sha", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid").collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == brute_force(rows)
    assert len(found) == len(rows)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.5] * 64)], schema)
    assert [tuple(r)[1:5] for r in centroids.cluster(same).collect()] == [(0, 0, 0, 0)] * 3


def test_job(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    assert {r.vec_id: tuple(r)[1:] for r in jobs.embedding_clusters(spark, small).collect()} == brute_force(rows)
