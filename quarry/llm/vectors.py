"""Vectors in blocks: many rows of a table packed into one, and sets of query blocks met with all data blocks.

A search compares a stated set of queries with every row. Packing thousands of vectors into a row lets numpy
compare a block of queries with a block of data at once, and keeps memory at two blocks a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

Prepare = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def width_of(vectors: DataFrame, vector_col: str) -> int:
    """The components of the longest vector; shorter ones count as filled up with zeros."""
    return vectors.agg(F.max(F.size(vector_col))).first()[0] or 0


def usable(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors without null or non-finite components, as rows of doubles, and which rows those are."""
    rows, kept = [], []
    for i, value in enumerate(values):
        if value.is_valid and not value.values.null_count:
            row = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(row).all():
                rows.append(np.pad(row, (0, width - len(row))))
                kept.append(i)
    return np.array(rows).reshape(len(rows), width), np.array(kept, np.int64)


def blocks(vectors: DataFrame, size: int, width: int, prepare: Prepare, names: list[str], id_col: str, vector_col: str) -> DataFrame:
    """Pack up to ``size`` usable vectors into a row of binary columns ``names``, which ``prepare`` makes of ids and vectors."""
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def row() -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*held))
            made = prepare(ids, values)
            return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(m).tobytes()], pa.binary()) for m in made], names=names)

        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                values, kept = usable(part.column(1), width)
                if len(kept):
                    held.append((part.column(0).to_numpy()[kept], values))
                    count += len(kept)
                if count >= size:
                    yield row()
                    held, count = [], 0
        if held:
            yield row()

    return vectors.select(F.col(id_col).cast("long"), vector_col).mapInArrow(run, ", ".join(f"{n} binary" for n in names))


def meet(queries: DataFrame, data: DataFrame) -> DataFrame:
    """Each block of queries (columns ``q_...``) beside each block of data (``d_...``).

    Data blocks are dealt into as many groups as there are shuffle partitions, and the query blocks are sent to every group.
    """
    groups = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = data.select(*(F.col(c).alias(f"d_{c}") for c in data.columns)).withColumn("at", F.pmod(F.xxhash64("d_ids"), F.lit(groups)))
    sent = queries.select(*(F.col(c).alias(f"q_{c}") for c in queries.columns),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("at"))
    return dealt.join(sent, "at").drop("at")


def best(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` highest scores of each query over all blocks, ties to the smaller id, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def top_of_block(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:count]
