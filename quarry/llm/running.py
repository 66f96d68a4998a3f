"""Running totals over rows in order, with no group of rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def ranges(rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], sums: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Cut ``rows`` into sorted ranges: the rows with their ``range_no``, and what lies before each range.

    The second table has one row for each range and group in ``by`` (columns without nulls), with the total of each
    column in ``sums`` over the group's earlier ranges, under the name given there. A group of any size spreads
    over as many ranges as its share of the rows.
    """
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut_lineage(rows.repartitionByRange(count, *by, *order).withColumn("range_no", F.spark_partition_id()))
    totals = dealt.groupBy(*by, "range_no").agg(*(F.sum(c).alias(c) for c in sums))
    earlier = Window.partitionBy(*by).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    return dealt, totals.select(*by, "range_no", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(n) for c, n in sums.items()))


def add_before(dealt: DataFrame, starts: DataFrame, by: Sequence[str], order: Sequence[Column | str], sums: dict[str, str]) -> DataFrame:
    """Add to each row the totals over all rows before it in its group, from the two tables of :func:`ranges`.

    Other columns of ``starts`` come along.
    """
    earlier = Window.partitionBy(*by, "range_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = dealt.withColumns({f"{n}_within": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c, n in sums.items()})
    joined = within.join(starts, [*by, "range_no"])
    return joined.withColumns({n: F.col(n) + F.col(f"{n}_within") for n in sums.values()}).drop("range_no", *(f"{n}_within" for n in sums.values()))
