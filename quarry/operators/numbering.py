"""Dense 1..n numbering of rows in a total order, without a single-partition window.

``row_number()`` over a window with no ``partitionBy`` moves every row into one task. Here the
rows are range-partitioned on the order keys and materialised (so that partition ids are
stable if a task is retried), each range counts its rows, a tiny table of per-range offsets is
built, and every row gets ``offset + row_number()`` within its range. Work and memory per task
stay bounded by the range size however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_PID = "_range_id"


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_number(df: DataFrame, order: Sequence[Column | str], name: str = "pos",
                 by: Sequence[str] = (), start: int = 1, ranges: int | None = None) -> DataFrame:
    """Add column ``name`` numbering rows ``start, start+1, ...`` in ``order`` within each ``by`` group.

    ``order`` must be a total order within a group (ties give an arbitrary but stable split).
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    by_cols = [F.col(c) for c in by]
    keys = by_cols + _sort_cols(order)
    ranged = cut_lineage(df.repartitionByRange(ranges, *keys).withColumn(_PID, F.spark_partition_id()))
    counts = ranged.groupBy(_PID, *by).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, *by, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(_PID, *by).orderBy(*_sort_cols(order))
    if by:
        o = offsets.select(F.col(_PID).alias("_o_pid"), *[F.col(c).alias(f"_o_{c}") for c in by], "_off")
        cond = [F.col(_PID) == F.col("_o_pid")] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in by]
        numbered = ranged.join(o, on=cond, how="inner").drop("_o_pid", *[f"_o_{c}" for c in by])
    else:
        # one row per range: a few hundred rows at most
        numbered = ranged.join(F.broadcast(offsets), on=[_PID], how="inner")
    return (numbered
            .withColumn(name, (F.col("_off") + F.row_number().over(within) + F.lit(start - 1)).cast("long"))
            .drop(_PID, "_off"))
