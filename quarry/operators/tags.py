"""Hashtag occurrences, case-sensitive tag frequencies and frequency vectors.

A frequency vector numbers the distinct tags ``pos = 1..n`` (in first-seen order, or by falling
count) with their counts; it is what the histograms summarise. Counting is a map-side combined
``groupBy(tag)``, so a tag shared by a third of all posts is one partial count per task, and the
numbering is the range-partitioned :func:`~quarry.operators.numbering.dense_number`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import posts
from ..functions.rows import once
from ..session import ship_package
from .numbering import dense_number

MESSAGE_ORDER = ("received_at", "topic_partition", "msg_offset")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Topic records with ``post_id`` (null for records that are not posts) and decoded fields.

    The fields come as one generated row each, past which filters are not pushed: they would parse the payload again.
    Sets the session to accept JSON objects that repeat a key.
    """
    messages.sparkSession.conf.set(*posts.REPEATED_KEYS)
    v = F.col("_v")
    fields = F.struct(posts.post_id(v).alias("post_id"), posts.created_at_ntz(v).alias("created_at"),
                      posts.lang(v).alias("lang"), posts.hashtag_texts(v).alias("_tags"))
    return messages.withColumn("_v", posts.payload_variant(F.col("payload"))).select(*messages.columns, F.inline(F.array(fields)))


def hashtags_from_json(messages: DataFrame, keep: Sequence[str] = ("topic_partition", "msg_offset")) -> DataFrame:
    """One row per hashtag occurrence of each post record: ``(*keep, post_id, tag_pos, tag)``."""
    decoded = decode_messages(messages).filter(F.col("post_id").isNotNull())
    return (decoded.select(*keep, "post_id", F.posexplode("_tags").alias("tag_pos", "tag"))
            .filter(F.col("tag").isNotNull())
            .select(*keep, "post_id", F.col("tag_pos").cast("int"), "tag"))


def archive_tag_texts(archive: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(post_id, *keep, _tags)``: every archive post's hashtag list (null where an element has no string
    text; empty for null or unreadable entities).

    Each literal is parsed once: those that read as JSON once respelled are decoded in the JVM, and the Python parser
    gets null in their place, so it works on a small share of the rows.
    """
    ship_package(archive.sparkSession)
    archive.sparkSession.conf.set(*posts.REPEATED_KEYS)
    v = posts.payload_variant(posts.literal_as_json(F.col("entities")))
    staged = archive.select("post_id", *keep, "entities", once(v, "_v"))
    fast = F.when(F.col("_v").isNotNull(), posts.hashtag_texts(F.col("_v"), "$.hashtags"))
    rest = posts.archive_hashtag_texts(F.when(F.col("_v").isNull(), F.col("entities")))
    return staged.select("post_id", *keep, once(F.coalesce(fast, rest), "_tags"))


def hashtags_from_archive(archive: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per hashtag occurrence in the archive's Python-literal ``entities``: ``(post_id, tag_pos, tag)``."""
    tags = archive_tag_texts(archive, keep)
    return (tags.select("post_id", *keep, F.posexplode("_tags").alias("tag_pos", "tag"))
            .filter(F.col("tag").isNotNull())
            .select("post_id", *keep, F.col("tag_pos").cast("int"), "tag"))


def tag_frequencies(occurrences: DataFrame, order: Sequence[str] = ("post_id", "tag_pos"),
                    by: Sequence[str] = (), first_names: Sequence[str] | None = None) -> DataFrame:
    """``(*by, tag, freq, first_<order>...)``: occurrences per exact tag and its earliest occurrence."""
    names = list(first_names) if first_names else [f"first_{c}" for c in order]
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    grouped = occurrences.groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("freq"), first)
    return grouped.select(*by, "tag", "freq", *[F.col(f"_first.{c}").alias(n) for c, n in zip(order, names)])


def frequency_vector(freqs: DataFrame, first_cols: Sequence[str] = ("first_post_id", "first_tag_pos"),
                     order: str = "first_seen", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, pos, tag, freq)``, ``pos`` dense from 1 in first-seen order or by falling count."""
    if order == "first_seen":
        keys = [F.col(c).asc() for c in first_cols]
    elif order == "count":
        keys = [F.col("freq").desc()] + [F.col(c).asc() for c in first_cols]
    else:
        raise ValueError("order must be 'first_seen' or 'count'")
    return dense_number(freqs, keys, name="pos", by=by).select(*by, "pos", "tag", "freq")


def case_variants(occurrences: DataFrame) -> DataFrame:
    """Tags whose word occurs in several case forms: ``(word, tag, freq, word_freq)``."""
    forms = occurrences.groupBy("tag").agg(F.count(F.lit(1)).alias("freq")).withColumn("word", F.lower("tag"))
    words = forms.groupBy("word").agg(F.sum("freq").alias("word_freq"), F.count(F.lit(1)).alias("_forms")).filter("_forms > 1")
    return forms.join(words, "word").select("word", "tag", "freq", "word_freq")
