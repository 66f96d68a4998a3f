"""Hashtag and histogram jobs over the ``post_archive``, ``post_messages``, ``track_rules`` and
``tag_probes`` tables of a data folder.

Tags keep their case (``Rain``, ``rain`` and ``RAIN`` are three tags). The archive is ordered by
``(post_id, tag_pos)``; the message topic by ``(received_at, topic_partition, msg_offset, tag_pos)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import histogram as hg
from ..operators import tags as tg
from ..session import cut_lineage, scratch_dir
from ..sources.tables import read_archive, read_messages, read_table, read_tag_probes, read_track_rules
from ..streaming import topic

EXACT_BUCKETS = 10
APPROX_BUCKETS = 5
DELTA = 1.2


# ---------------------------------------------------------------- occurrences and vectors
def archive_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    return tg.hashtags_from_archive(read_archive(spark, base_dir))


def archive_vector(spark: SparkSession, base_dir: str, order: str = "first_seen") -> DataFrame:
    """The archive's frequency vector ``(pos, tag, freq)``, materialised for reuse."""
    freqs = tg.tag_frequencies(archive_occurrences(spark, base_dir))
    return cut_lineage(tg.frequency_vector(freqs, order=order))


def hashtags_from_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag occurrences of the message topic's post records."""
    return tg.hashtags_from_json(read_messages(spark, base_dir))


def hashtags_from_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag occurrences of the archive's Python-literal entities."""
    return archive_occurrences(spark, base_dir)


def tag_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive tag counts of the archive with their first occurrence."""
    return tg.tag_frequencies(archive_occurrences(spark, base_dir))


def tag_frequencies_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive tag counts of the archive per post language."""
    occ = tg.hashtags_from_archive(read_archive(spark, base_dir), keep=("lang",))
    return tg.tag_frequencies(occ, by=("lang",))


def frequency_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive tags numbered 1..n in first-seen order, with counts."""
    return archive_vector(spark, base_dir)


def frequency_vector_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive tags numbered by falling count, first-seen order among equal counts."""
    return archive_vector(spark, base_dir, order="count")


def prefix_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sums of counts and squared counts along the archive's vector."""
    return hg.prefix_moments(archive_vector(spark, base_dir)).withColumn("q", F.col("q").cast("long"))


def range_sse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared error of the ten equal-width position ranges of the archive's vector."""
    vec = archive_vector(spark, base_dir)
    ranges = hg.equal_width_ranges(vec, 10)
    return hg.range_stats(hg.prefix_moments(vec), ranges).select("range_no", "lo", "hi", "sse")


# ---------------------------------------------------------------- histograms
def message_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic's frequency vector, tags numbered by first occurrence in message order."""
    occ = tg.hashtags_from_json(read_messages(spark, base_dir), keep=tg.MESSAGE_ORDER)
    freqs = tg.tag_frequencies(occ, order=(*tg.MESSAGE_ORDER, "tag_pos"))
    first = [f"first_{c}" for c in (*tg.MESSAGE_ORDER, "tag_pos")]
    return cut_lineage(tg.frequency_vector(freqs, first_cols=first))


def voptimal_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 10-bucket V-optimal histogram of the whole message topic's tag counts."""
    return hg.voptimal(message_vector(spark, base_dir), EXACT_BUCKETS)


def voptimal_approx_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 5-bucket histogram of the archive's tag counts (delta 1.2)."""
    return hg.voptimal_approx(archive_vector(spark, base_dir), APPROX_BUCKETS, DELTA)


def archive_bucket_stats(spark: SparkSession, base_dir: str, vec: DataFrame | None = None) -> DataFrame:
    vec = vec if vec is not None else archive_vector(spark, base_dir)
    hist = cut_lineage(hg.voptimal(vec, EXACT_BUCKETS))
    return hg.bucket_stats(vec, hist)


def histogram_bucket_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounds, width, mean and squared error of each bucket of the archive's exact 10-bucket histogram."""
    return archive_bucket_stats(spark, base_dir)


def archive_tag_histogram(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact 10-bucket histogram of the archive with bucket statistics.

    Writes the bucket table to ``<out_dir>/buckets`` and the total error to ``<out_dir>/total_error``
    and returns the bucket table read back.
    """
    out = (out_dir or scratch_dir(spark, "archive-histogram")).rstrip("/")
    stats = archive_bucket_stats(spark, base_dir)
    stats.write.mode("overwrite").parquet(f"{out}/buckets")
    written = spark.read.parquet(f"{out}/buckets")
    _total(written).write.mode("overwrite").parquet(f"{out}/total_error")
    return written


def _total(stats: DataFrame) -> DataFrame:
    t = hg.total_error(stats)
    empty = stats.sparkSession.range(1).select(F.lit(0).alias("n_buckets"), F.lit(0.0).alias("sse"))
    return t.unionByName(empty).agg(F.max("n_buckets").cast("int").alias("n_buckets"),
                                    F.coalesce(F.sum("sse"), F.lit(0.0)).alias("sse"))


def histogram_total_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total squared error of the archive's exact 10-bucket histogram (0 buckets, 0 when empty)."""
    return _total(archive_bucket_stats(spark, base_dir))


def histogram_point_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probed tags' estimates from the archive histogram's bucket means, with absolute errors."""
    vec = archive_vector(spark, base_dir)
    stats = archive_bucket_stats(spark, base_dir, vec)
    return hg.point_error(read_tag_probes(spark, base_dir).select("probe_id", "tag"), vec, stats)


def voptimal_histogram_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 10-bucket histogram with bucket statistics for each post language."""
    occ = tg.hashtags_from_archive(read_archive(spark, base_dir), keep=("lang",))
    vec = cut_lineage(tg.frequency_vector(tg.tag_frequencies(occ, by=("lang",)), by=("lang",)))
    hist = hg.voptimal(vec, EXACT_BUCKETS, by=("lang",))
    return hg.bucket_stats(vec, hist, by=("lang",))


def histogram_approx_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate against exact 5-bucket histograms of the archive, by total squared error."""
    vec = archive_vector(spark, base_dir)
    exact = hg.total_error(hg.bucket_stats(vec, hg.voptimal(vec, APPROX_BUCKETS))).select(F.col("sse").alias("exact_sse"))
    approx = hg.total_error(hg.bucket_stats(vec, hg.voptimal_approx(vec, APPROX_BUCKETS, DELTA))).select(
        F.col("sse").alias("approx_sse"))
    n = vec.agg(F.count(F.lit(1)).alias("n_tags"))
    row = _one_row(n, exact, approx)
    return row.select(
        "n_tags", F.coalesce("exact_sse", F.lit(0.0)).alias("exact_sse"),
        F.coalesce("approx_sse", F.lit(0.0)).alias("approx_sse"),
        F.when(F.coalesce("exact_sse", F.lit(0.0)) != 0, F.col("approx_sse") / F.col("exact_sse")).alias("ratio"))


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row (or empty) aggregates into one row by a constant key."""
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    out = keyed[0]
    for f in keyed[1:]:
        out = out.join(f, "_one", "left")
    return out.drop("_one")


# ---------------------------------------------------------------- capture filter (batch form)
def archive_track_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived posts in a tracked language carrying a tracked tag (ignoring case)."""
    posts = tg.archive_tag_texts(read_archive(spark, base_dir), keep=("lang",)).select(
        "post_id", "lang", F.filter("_tags", lambda t: t.isNotNull()).alias("tags"))
    return topic.track_filter(posts, read_track_rules(spark, base_dir), key=("post_id",))


def tag_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags of the wide topic that occur in more than one case form, with the count of each form."""
    return tg.case_variants(tg.hashtags_from_json(read_table(spark, base_dir, "topic_records")))
