"""The first rows of a table in an order, without bringing them together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def first_rows(df: DataFrame, order_by: str, limit: int) -> DataFrame:
    """The ``limit`` rows with the smallest ``order_by``, nulls last; among rows equal in it at the limit, any.

    The values of the column are counted by sorted range until the one at the limit is found; then a filter keeps the rows.
    The driver sees one count a range, and only rows with exactly the value at the limit meet in one task.
    """
    if limit < 1:
        return df.limit(0)
    parts = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key = F.col(order_by)
    values, left = df.select(order_by).filter(key.isNotNull()), limit
    while True:
        # a value never spans two ranges
        ranged = cut_lineage(values.repartitionByRange(parts, order_by).withColumn("_range", F.spark_partition_id()))
        ranges = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.max(order_by).alias("high"))
        for r in ranges.orderBy("_range").collect():
            if r["n"] >= left:
                break
            left -= r["n"]
        else:  # all values fit
            return df.filter(key.isNotNull()).unionByName(df.filter(key.isNull()).limit(left)) if left else df.filter(key.isNotNull())
        high = F.lit(r["high"])
        if r["n"] == left:
            return df.filter(key <= high)
        values = ranged.filter(F.col("_range") == r["_range"]).select(order_by)
        # the highest value may be most of the range, which then could not be cut further
        lower = values.filter(key < high)
        below = lower.count()
        if below < left:
            return df.filter(key < high).unionByName(df.filter(key == high).limit(left - below))
        values = lower
