"""Approximate nearest neighbours by cosine, from one bit per component.

Every vector is scaled to length one and rotated at random; of the result only the signs are kept, packed into bits, and one
number: how well the signs match the vector. From these the inner product with a query is estimated without
bias, and its error stays within a known bound all but certainly. Only vectors whose estimate could reach
the best ones within the bounds are compared in double precision, and the best of these again in whole numbers, so that
equal cosines get equal scores whatever the lengths of their vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from .vectors import best, blocks, meet, top_of_block, width_of

DATA_BLOCK = 8192
QUERY_BLOCK = 1024
SPREAD = 3.0  # standard deviations that the error bound allows
ROUNDING = 1e-12  # more than what rounding can change in a cosine


def rotation(width: int, seed: int = 5) -> np.ndarray:
    """A random rotation, the same for everyone."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]


def unit(values: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; zero vectors stay."""
    top = np.abs(values).max(1, initial=0, keepdims=True)
    scaled = values / np.where(top > 0, top, 1)
    length = np.sqrt((scaled * scaled).sum(1, keepdims=True))
    return scaled / np.where(length > 0, length, 1)


def whole_numbers(vector: np.ndarray) -> list[int]:
    """The components times the power of two that makes them all whole, without rounding."""
    ratios = [x.as_integer_ratio() for x in vector.tolist()]
    common = max(below for _, below in ratios)
    return [above * (common // below) for above, below in ratios]


def exact_cosine(one: list[int], other: list[int]) -> float:
    """The cosine of two vectors of whole numbers, rounded once; it depends on their directions alone."""
    product = math.sumprod(one, other)
    root = math.isqrt((product * product << 240) // (math.sumprod(one, one) * math.sumprod(other, other)))
    return math.copysign(root / (1 << 120), product)


def encode(ids: np.ndarray, values: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids, vectors, packed signs after rotation, and the inner product of each vector's direction with its signs."""
    kept = (values != 0).any(1)
    turned = unit(values[kept]) @ turn
    return ids[kept], values[kept], np.packbits(turned >= 0, axis=1), np.abs(turned).sum(1) / np.sqrt(turn.shape[0])


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, bits: np.ndarray, match: np.ndarray,
                 turn: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its best ids in one block, with exact scores."""
    width = turn.shape[0]
    signs = np.unpackbits(bits, axis=1, count=width).astype(np.float32) * 2 - 1
    directions, of_data = unit(queries), unit(vectors)
    estimates = (directions @ turn).astype(np.float32) @ signs.T / (np.sqrt(width) * match).astype(np.float32)
    bound = (SPREAD * np.sqrt(np.maximum(0, 1 - match ** 2)) / match / np.sqrt(max(1, width - 1)) + 1e-5).astype(np.float32)
    for query_id, query, direction, estimate in zip(query_ids, queries, directions, estimates):
        low = estimate - bound
        low[ids == query_id] = -np.inf
        enough = np.partition(low, -count)[-count] if len(low) > count else -np.inf
        near = np.flatnonzero((estimate + bound >= enough) & (ids != query_id))
        if len(near) > count:
            rough = of_data[near] @ direction
            near = near[rough >= np.partition(rough, -count)[-count] - ROUNDING]
        whole, known = whole_numbers(query), {}
        for at in near:  # copies are compared once
            key = vectors[at].tobytes()
            if key not in known:
                known[key] = exact_cosine(whole, whole_numbers(vectors[at]))
        scores = np.array([known[vectors[at].tobytes()] for at in near], np.float64)
        top = top_of_block(scores, ids[near], count)
        yield query_id, ids[near][top], scores[top]


def nearest(vectors: DataFrame, is_query: Column, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest other rows of each row that ``is_query`` selects: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Equal scores are in order of id; a query with fewer candidates returns them all. Vectors that are null or zero, or hold
    null or non-finite components, take no part. An id that is there twice is two candidates. Memory is one block of each side.
    """
    width = width_of(vectors, vector_col)
    if width <= 0:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    turn = rotation(width)
    names = ["ids", "vectors", "bits", "match"]
    data = blocks(vectors, DATA_BLOCK, width, lambda i, v: encode(i, v, turn), names, id_col, vector_col)
    queries = blocks(vectors.filter(is_query), QUERY_BLOCK, width, lambda i, v: encode(i, v, turn), names, id_col, vector_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, ids = np.frombuffer(row[0], np.int64), np.frombuffer(row[2], np.int64)
                queries, values = (np.frombuffer(r, np.float64).reshape(-1, width) for r in (row[1], row[3]))
                found = list(search_block(query_ids, queries, ids, values, np.frombuffer(row[4], np.uint8).reshape(len(ids), -1),
                                          np.frombuffer(row[5], np.float64), turn, count))
                if found:
                    sizes = [len(f[1]) for f in found]
                    columns = [np.repeat([f[0] for f in found], sizes), *(np.concatenate([f[i] for f in found]) for i in (1, 2))]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query_id", "vec_id", "score"])

    pairs = meet(queries, data).select("q_ids", "q_vectors", "d_ids", "d_vectors", "d_bits", "d_match")
    return best(pairs.mapInArrow(run, "query_id long, vec_id long, score double"), count)
