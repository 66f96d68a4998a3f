"""Best-fit decreasing packing of documents into token sequences.

Documents are cut into pieces no longer than a sequence. From the longest piece to the shortest, each goes into the
sequence with the smallest gap that holds it, or opens a new one if there is none. Pieces of one length are
interchangeable, and so are sequences with equal gaps. So the plan is made from the number of pieces of each length
alone, in runs: pieces with consecutive ranks among those of their length fill sequences with consecutive numbers.
A piece then finds its sequence, and its place in it, by its length and rank.

Each task numbers its pieces of each length as it makes them, so a rank is that number plus the count of the tasks before:
pieces are never sorted, and however many have one length, no task gets more of them. The driver holds counts per length and the runs, never rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_dir, ship_package
from .tokens import encode_documents

SEQUENCE = 2048  # tokens of a sequence
END_ID = 0  # id after each document
TURN = {"_task": T.IntegerType(), "_turn": T.LongType()}  # the task that made a piece, and how many of its length that task made before


def take_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the columns ``TURN`` to the pieces of a task."""
    seen = np.zeros(1, np.int64)
    for batch in batches:
        length = batch.column(batch.schema.get_field_index("length")).to_numpy()
        seen = np.pad(seen, (0, max(0, int(length.max(initial=0)) + 1 - len(seen))))
        order = np.argsort(length, kind="stable")
        counts = np.bincount(length, minlength=len(seen))
        turn = np.empty(len(length), np.int64)
        turn[order] = np.arange(len(length)) - (np.cumsum(counts) - counts - seen)[length[order]]
        seen += counts
        task = pa.array(np.full(len(length), TaskContext.get().partitionId(), np.int32))
        yield pa.RecordBatch.from_arrays([*batch.columns, task, pa.array(turn)], names=[*batch.schema.names, *TURN])


def cut_documents(docs: DataFrame, size: int = SEQUENCE, tokenizer: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encode the texts, add the end id and cut them: ``id_col``, ``piece``, ``start``, ``length`` and the ``ids`` themselves.

    A null or empty text is one piece with the end id alone. Without ``keep_ids``, ``ids_crc32`` stands for the ids: their checksum as little-endian
    unsigned 32-bit integers. Columns for :func:`pack` follow.
    """
    def describe(ids: np.ndarray) -> list[tuple]:
        pieces = [(i, at, ids[at:at + size]) for i, at in enumerate(range(0, len(ids), size))]
        return [(i, at, len(part), part.view(np.int32) if keep_ids else zlib.crc32(part)) for i, at, part in pieces]

    kept = {"ids": pa.list_(pa.int32())} if keep_ids else {"ids_crc32": pa.int64()}
    return encode_documents(docs, describe, {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64()} | kept, END_ID, tokenizer, id_col,
                            text_col, take_turns, TURN)


def best_fit(counts: np.ndarray, size: int) -> np.ndarray:
    """Plan sequences of ``size`` for ``counts[n]`` pieces of each length ``n``, by best-fit decreasing.

    Returns runs as rows, in order of length and rank: piece length, first piece rank, first sequence, pieces in each
    sequence, offset of the first of them.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # gap -> first number and count of sequences that have it
    gaps: list[int] = []  # the keys of ``free``, ascending
    runs, opened = [], 0

    def offer(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in free:
                insort(gaps, gap)
            free.setdefault(gap, []).append((first, count))

    for length in range(size, 0, -1):
        placed, wanted = 0, int(counts[length])
        while placed < wanted:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                count = -(-(wanted - placed) // (size // length))
                offer(size, opened, count)
                opened += count
            gap = gaps[at]
            first, count = free[gap].pop()
            if not free[gap]:
                del free[gap], gaps[at]
            each = min(gap // length, wanted - placed)
            filled = min(count, (wanted - placed) // each)
            runs.append((length, placed, first, each, size - gap))
            placed += filled * each
            offer(gap - each * length, first, filled)
            offer(gap, first + filled, count - filled)
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Assign pieces to sequences of at most ``size`` tokens: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs ``length`` (1 to ``size``); its other columns are kept, but for those with the names of the new ones. Pieces of equal
    length are interchangeable. Every piece is placed; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    if not set(TURN) <= set(pieces.columns):
        ship_package(spark)
        pieces = pieces.withColumn("length", F.col("length").cast("long"))
        pieces = pieces.mapInArrow(take_turns, T.StructType([*pieces.schema.fields, *(T.StructField(n, t) for n, t in TURN.items())]))
    path = f"{scratch_dir(spark, 'packing')}/pieces"
    pieces.write.parquet(path)
    table = spark.read.parquet(path)
    made = table.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_made"))
    counts = np.zeros(size + 1, np.int64)
    for r in made.groupBy("length").agg(F.sum("_made").alias("made")).collect():
        counts[r["length"]] = r["made"]
    runs: dict[int, list] = {}
    for length, *run in best_fit(counts, size).tolist():
        runs.setdefault(length, []).append(tuple(run))
    plan = spark.createDataFrame(list(runs.items()), "length long, _runs array<struct<first: long, sequence: long, each: long, offset: long>>")

    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = made.select("length", "_task", F.coalesce(F.sum("_made").over(before), F.lit(0)).alias("_shift"))
    rank = F.col("_shift") + F.col("_turn")
    found = (table.join(shifts, ["length", "_task"]).withColumn("_rank", rank).join(F.broadcast(plan), "length")
             .withColumn("_run", F.element_at(F.filter("_runs", lambda r: r["first"] <= F.col("_rank")), -1)))
    place = F.col("_rank") - F.col("_run.first")
    sequence = F.col("_run.sequence") + F.floor(place / F.col("_run.each"))
    return found.select(*(c for c in pieces.columns if c not in TURN), sequence.alias("sequence_id"),
                        (F.col("_run.offset") + place % F.col("_run.each") * F.col("length")).alias("offset"))
