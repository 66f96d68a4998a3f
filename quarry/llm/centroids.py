"""Centroid clustering in whole numbers, with a vantage-point tree over the centroids.

Each round builds the tree anew on the driver and broadcasts it; it holds a stated number of centroids, never rows. A node keeps
one centroid, the vantage point, and splits the others into those within a radius of it and those beyond. A vector searches
the tree best-first: it always opens the node with the smallest possible distance, measures the vantage point there, and
stops when no open node can hold a centroid as near as the nearest so far. Nodes on the edge are still opened, so
that ties go to the smaller number. Whole batches of vectors search together, each in its own order.

Distances that decide are exact squared integers. Only the bounds of nodes are rounded, outwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package

CLUSTERS, ROUNDS, SCALE, WIDTH, SEED = 16, 3, 64, 64, 1
LARGEST = 1 << 27  # of a component: 64 squared differences then fit 64 bits
SLACK = 1e-9  # relative, for the rounding of bounds
BATCH = 4096  # vectors that search together


class Tree(NamedTuple):
    """Nodes in arrays: the centroid of each, its children (-1 for none), and the least and greatest distance of those below to its centroid."""

    centroid: np.ndarray
    child: np.ndarray  # (nodes, 2): within the radius, beyond it
    near: np.ndarray  # (nodes, 2): least distance of each child's centroids to this node's
    far: np.ndarray


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances in whole numbers."""
    gap = vectors - centroid
    return np.einsum("ij,ij->i", gap, gap)


def vantage_tree(centroids: np.ndarray) -> Tree:
    """The tree over ``centroids``; node 0 is the root."""
    centroid, child, near, far = [], [], [], []

    def grow(members: np.ndarray) -> int:
        node = len(centroid)
        centroid.append(members[0])
        for table, empty in ((child, -1), (near, np.inf), (far, -np.inf)):
            table.append([empty, empty])
        rest = members[1:]
        if len(rest):
            away = np.sqrt(squared(centroids[rest], centroids[members[0]]).astype(float))
            inner = away <= np.median(away)
            for side, part in enumerate((inner, ~inner)):
                if part.any():
                    near[node][side], far[node][side] = away[part].min(), away[part].max()
                    child[node][side] = grow(rest[part])
        return node

    grow(np.arange(len(centroids)))
    return Tree(np.array(centroid), np.array(child), np.array(near), np.array(far))


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the smaller number, and its squared distance."""
    count = len(vectors)
    bounds = np.full((count, len(tree.centroid)), np.inf)  # of nodes seen but not opened
    bounds[:, 0] = 0
    best, number = np.full(count, np.iinfo(np.int64).max), np.full(count, len(centroids))
    active = np.arange(count)
    while len(active):
        node = bounds[active].argmin(1)
        least = bounds[active, node]
        going = least <= np.sqrt(best[active].astype(float)) * (1 + SLACK)  # a bound equal to the best may hide a tie
        going &= np.isfinite(least)
        active, node, least = active[going], node[going], least[going]
        for n in np.unique(node):
            rows = active[node == n]
            bound = least[node == n]
            own = tree.centroid[n]
            distance = squared(vectors[rows], centroids[own])
            better = (distance < best[rows]) | ((distance == best[rows]) & (own < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], own
            bounds[rows, n] = np.inf
            away = np.sqrt(distance.astype(float))
            for side, below in enumerate(tree.child[n]):
                if below >= 0:
                    gap = np.maximum(away - tree.far[n][side], tree.near[n][side] - away)
                    bounds[rows, below] = np.maximum(bound, gap - SLACK * (away + tree.far[n][side]))
    return number, best


def usable(vector: Column, width: int, scale: int) -> Column:
    """Whether a vector takes part: ``width`` components, none null or non-finite, and none beyond ``LARGEST`` when scaled."""
    return F.coalesce((F.size(vector) == width) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))), F.lit(False))


def whole_numbers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors of one length as rows of ``floor(scale * x)``."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values.reshape(-1, width) * scale).astype(np.int64)


def first_centroids(vectors: DataFrame, count: int, scale: int, seed: int) -> np.ndarray:
    """The vectors whose id, after the seed, has the smallest SHA-256; equal ids in the order of their components, null ids last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(count).collect()
    return np.floor(np.array([r["vector"] for r in chosen], np.float64) * scale).astype(np.int64)


def move(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Replace each centroid by the mean of its vectors, rounded down; those without vectors stay.

    Each task returns one row a centroid; sums are exact.
    """
    width = centroids.shape[1]
    shared = vectors.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree = shared.value
        sums, counts = np.zeros_like(held), np.zeros(len(held), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                values = whole_numbers(batch.column(0).slice(at, BATCH), width, scale)
                number, _ = nearest(values, held, tree)
                np.add.at(sums, number, values)
                counts += np.bincount(number, minlength=len(held))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found]), pa.array(sums[found].tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "size", "sums"])

    parts = vectors.select("vector").mapInArrow(run, "cluster long, size long, sums array<long>")
    totals = (parts.select("cluster", "size", F.posexplode("sums").alias("at", "value")).groupBy("cluster", "at")
              .agg(F.sum("size").alias("size"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
    moved = centroids.copy()
    for r in totals.collect():  # one row for each component of a centroid
        moved[r["cluster"], r["at"]] = int(r["value"]) // r["size"]
    return moved


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, width: int = WIDTH, seed: int = SEED,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster the vectors: ``id_col``, ``cluster``, squared ``distance`` to its centroid, ``cluster_inertia`` and ``inertia`` (sums of
    distances in the cluster and overall) and the final ``centroid``.

    Components become ``floor(scale * x)``. Vectors that are null, of another ``width``, hold null or non-finite components, or have one
    beyond ``LARGEST`` take no part. Repeated rows count as often as they occur. With fewer vectors than ``clusters``, each
    starts a cluster; without any, the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(usable(F.col("vector"), width, scale))
    schema = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, cluster int, distance long"
    centroids = first_centroids(rows, clusters, scale, seed)
    if not len(centroids):
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        centroids = move(rows, centroids, scale)
    shared = spark.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                number, distance = nearest(whole_numbers(part.column(1), width, scale), held, tree)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(number, pa.int32()), pa.array(distance)], names=[id_col, "cluster", "distance"])

    assigned = cut_lineage(rows.mapInArrow(run, schema))
    sums = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    total = sum(sums.values())
    facts = spark.createDataFrame([(n, s, total, centroids[n].tolist()) for n, s in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(facts), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")

