"""Column expressions that keep costly values from being worked out again."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, name: str) -> Column:
    """``value`` as column ``name``, generated as one row.

    Spark copies a plain column into every filter and expression that uses it, and works each copy out. Nothing is moved past a generated row.
    """
    return F.inline(F.array(F.struct(value.alias(name))))
