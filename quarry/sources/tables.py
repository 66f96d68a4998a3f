"""Reading the Parquet tables a job starts from, with the column types the library expects."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

PAIRS_SCHEMA = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("id1", T.LongType()),
    T.StructField("id2", T.LongType()),
    T.StructField("text1", T.StringType()),
    T.StructField("text2", T.StringType()),
    T.StructField("is_duplicate", T.IntegerType()),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("entities", T.StringType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The activity log ``(item_id, author, event, ts)`` from ``pr_events``."""
    return _typed(read_table(spark, base_dir, "pr_events"), ACTIVITY_SCHEMA)


def read_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled question pairs from ``question_pairs``."""
    return _typed(read_table(spark, base_dir, "question_pairs"), PAIRS_SCHEMA)


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw topic records from ``post_messages``."""
    return _typed(read_table(spark, base_dir, "post_messages"), MESSAGES_SCHEMA)


def read_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post archive from ``post_archive``."""
    return _typed(read_table(spark, base_dir, "post_archive"), ARCHIVE_SCHEMA)


def read_track_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "track_rules")


def read_tag_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tag_probes")


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single file as a one-file glob."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local) and not any(c in path for c in "*?["):
        return f"{path[:-1]}[{path[-1]}]"
    return path
