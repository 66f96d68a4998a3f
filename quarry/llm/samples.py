"""Bounded samples of labelled rows for fitting models, the same rows on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)).cast("int")


def bounded_sample(rows: DataFrame, texts: DataFrame, most: int, id_col: str = "doc_id") -> list:
    """Up to ``most`` of ``rows`` joined with ``texts`` on ``id_col``, collected, in the order of a hash of the id.

    Only ids and labels are sorted; the texts come through a join with at most ``most``
    broadcast rows. Repeated ids do not enlarge the sample.
    """
    order = F.xxhash64(F.col(id_col))
    chosen = rows.orderBy(order, id_col).limit(most)
    return texts.join(F.broadcast(chosen), id_col).orderBy(id_col).limit(most).collect()
