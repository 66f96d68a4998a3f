"""Exact search for the highest inner products with two cover trees, one over queries and one over data.

A cover tree arranges vectors in levels. The nodes of a level are vectors at least a certain distance apart, every vector
below a node is within that distance of it, and the distance halves from level to level. For a node of
queries and a node of data, the inner product of their centres and the two covering radii bound the score of
every pair below them. Where that cannot reach the worst kth score in the group of queries, all those pairs
are skipped together. The trees are walked level by level, all node pairs of a level at once.

Blocks of data and of queries have a tree each; scores are whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from .vectors import best, blocks, meet, width_of

DATA_BLOCK = 4096
QUERY_BLOCK = 512
SCALE = 1024  # components are multiplied by this and rounded down
LEVELS = 6
EXACT = 2.0 ** 53  # whole numbers below it are exact in double precision


def cover_levels(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The levels of a cover tree, root first: positions of the centres, covering radii, and each vector's node."""
    count = len(vectors)
    nodes = np.zeros(count, np.int64)
    squares = (vectors ** 2).sum(1)

    def distance(centre: int, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, squares[rows] + squares[centre] - 2 * (vectors[rows] @ vectors[centre])))

    reach = distance(0, np.arange(count))
    levels = [(np.zeros(1, np.int64), np.array([reach.max()]), nodes)]
    apart = reach.max() / 2
    for _ in range(LEVELS - 1):
        centres, radii, below = [], [], np.empty(count, np.int64)
        order = np.argsort(nodes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(nodes[order])) + 1):
            while len(rows):
                far = distance(rows[0], rows)
                far[0] = 0
                inside = far <= apart
                below[rows[inside]] = len(centres)
                centres.append(rows[0])
                radii.append(far[inside].max())
                rows = rows[~inside]
        nodes = below
        levels.append((np.array(centres), np.array(radii), nodes))
        apart /= 2
        if len(centres) > count // 2:
            break
    return levels


def search_trees(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, count: int) -> Iterator[tuple]:
    """For each query the ids and scores of its ``count`` best in the data, its own id left out."""
    size = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * data.shape[1]
    exact = size < EXACT
    if not exact:  # beyond double precision: Python's whole numbers, cut to 64 bits
        whole = [np.array([[int(x) for x in row] for row in side], dtype=object).reshape(side.shape) for side in (queries, data)]
    slack = size * 1e-9 + 1e-3  # for rounding in radii and bounds
    trees = [cover_levels(queries), cover_levels(data)]
    steps = max(map(len, trees))
    level = lambda tree, i: tree[min(i, len(tree) - 1)]
    worst = np.full(len(queries), -np.inf)  # kth score so far of each query
    if len(data) > count:  # the data nearest to the start of each query's walk give a first kth score
        some = data[level(trees[1], steps - 1)[0][: max(256, 4 * count)]]
        if len(some) > count:
            worst = np.partition(queries @ some.T, -(count + 1), axis=1)[:, -(count + 1)] - slack
    alive = np.ones((1, 1), bool)
    above = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
    for i in range(steps):
        (q_at, q_reach, q_node), (d_at, d_reach, d_node) = (level(t, i) for t in trees)
        alive = alive[above[0][q_at]][:, above[1][d_at]]  # children of pairs that are left
        q_size, d_size = (np.sqrt((side[at] ** 2).sum(1)) for side, at in ((queries, q_at), (data, d_at)))
        highest = (queries[q_at] @ data[d_at].T + q_reach[:, None] * d_size + q_size[:, None] * d_reach + q_reach[:, None] * d_reach)
        group = np.full(len(q_at), np.inf)
        np.minimum.at(group, q_node, worst)
        alive &= highest + slack >= group[:, None]
        above = [q_node, d_node]
    order = np.argsort(above[0], kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(above[0][order])) + 1):
        near = np.flatnonzero(alive[above[0][members[0]]][above[1]])
        scores = queries[members] @ data[near].T if exact else whole[0][members] @ whole[1][near].T
        for query, row in zip(members, scores):
            other = ids[near] != query_ids[query]
            row, found = row[other], ids[near][other]
            if exact and len(row) > count:
                kept = row >= np.partition(row, -count)[-count]
                row, found = row[kept], found[kept]
            if not exact:
                row = np.array([min(max(int(x), -(1 << 63)), (1 << 63) - 1) for x in row], np.int64)
            row = row.astype(np.int64)
            top = np.lexsort((found, ~row))[:count]
            yield query_ids[query], found[top], row[top]


def highest_products(vectors: DataFrame, is_query: Column, count: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The other rows with the ``count`` highest inner products for each row that ``is_query`` selects.

    Components count as floor(1024 x). Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, a whole number; equal scores are in order of
    id, and a query with fewer candidates returns them all. Vectors that are null or hold null or non-finite
    components take no part; shorter ones count as filled up with zeros. An id that is there twice is two candidates.
    """
    width = width_of(vectors, vector_col)
    if width < 0:
        width = 0
    prepare = lambda ids, values: (ids, np.floor(SCALE * values))
    data = blocks(vectors, DATA_BLOCK, width, prepare, ["ids", "values"], id_col, vector_col)
    queries = blocks(vectors.filter(is_query), QUERY_BLOCK, width, prepare, ["ids", "values"], id_col, vector_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, ids = np.frombuffer(row[0], np.int64), np.frombuffer(row[2], np.int64)
                queries, values = (np.frombuffer(r, np.float64).reshape(len(i), width) for r, i in ((row[1], query_ids), (row[3], ids)))
                found = list(search_trees(queries, query_ids, values, ids, count))
                sizes = [len(f[1]) for f in found]
                columns = [np.repeat([f[0] for f in found], sizes), *(np.concatenate([f[i] for f in found]) for i in (1, 2))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query_id", "vec_id", "score"])

    pairs = meet(queries, data).select("q_ids", "q_values", "d_ids", "d_values")
    return best(pairs.mapInArrow(run, "query_id long, vec_id long, score long"), count)
