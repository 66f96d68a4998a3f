"""Document-collection jobs for the labelled question pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_dir
from ..sources.files import read_collection, write_collection
from ..sources.tables import read_pairs

SCAN_LIMIT = 100000


def load_pairs_collection(spark: SparkSession, pairs: DataFrame, target: str, format: str = "json",
                          **options: str) -> DataFrame:
    """Replace the collection at ``target`` with one document per pair (pair_id order) and read it back."""
    write_collection(pairs, target, format=format, order_by="pair_id", **options)
    return read_collection(spark, target, format=format, order_by=None, **options)


def collection_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The question pairs written to a JSON document collection and read back."""
    return load_pairs_collection(spark, read_pairs(spark, base_dir), target or scratch_dir(spark, "collection"))


def scan_pairs_collection(spark: SparkSession, source: str, limit: int = SCAN_LIMIT, format: str = "json",
                          **options: str) -> DataFrame:
    """The ``limit`` pairs with the smallest ``pair_id`` of a collection: the detection job's input."""
    return read_collection(spark, source, format=format, order_by="pair_id", limit=limit, **options)
