"""Looking up the value that held at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(lookups: DataFrame, changes: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """``(key, at, *values)``: for each row of ``lookups (key, at)``, the values of the key's last change at or before ``at``.

    Changes and lookups become one table, sorted by key and time, in which the last change is carried forward. So the work
    grows with the rows of both, not with their pairs. A lookup before the first change gets nulls.
    """
    held = F.struct(*values)
    table = (changes.select(key, at, F.lit(0).alias("_asked"), held.alias("_held"))
             .unionByName(lookups.select(key, at, F.lit(1).alias("_asked")), allowMissingColumns=True))
    so_far = Window.partitionBy(key).orderBy(at, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    carried = table.withColumn("_held", F.last("_held", ignorenulls=True).over(so_far))
    return carried.filter("_asked = 1").select(key, at, *(F.col("_held")[v].alias(v) for v in values))
