"""Text preparation for duplicate detection over labelled question pairs.

Input is a pairs DataFrame ``(pair_id, id1, id2, text1, text2, is_duplicate)``. The two sides are
stacked from one scan (``inline`` of a two-element array), cleaned with JVM string functions and
counted with partial aggregation; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tf
from ..functions.rows import once
from .numbering import dense_number

MIN_DF = 2
MAX_TERMS = 1 << 18


def pairs_to_documents(pairs: DataFrame) -> DataFrame:
    """Two rows per pair: ``(pair_id, side, doc_id, text)`` for side 1 (id1, text1) and 2 (id2, text2)."""
    sides = F.array(
        F.struct(F.lit(1).alias("side"), F.col("id1").alias("doc_id"), F.col("text1").alias("text")),
        F.struct(F.lit(2).alias("side"), F.col("id2").alias("doc_id"), F.col("text2").alias("text")),
    )
    return pairs.select("pair_id", F.inline(sides))


def normalized_sides(pairs: DataFrame) -> DataFrame:
    """``(pair_id, side, normalized)`` for both sides of every pair."""
    return pairs_to_documents(pairs).select("pair_id", "side", tf.normalize(F.col("text")).alias("normalized"))


def tokenized_sides(pairs: DataFrame) -> DataFrame:
    """``(pair_id, side, tokens)``: normalised word tokens, order and repeats kept."""
    return pairs_to_documents(pairs).select(
        "pair_id", "side", tf.tokenize(tf.normalize(F.col("text"))).alias("tokens"))


def term_sides(pairs: DataFrame) -> DataFrame:
    """``(pair_id, side, terms)``: tokens with English stop words removed."""
    return pairs_to_documents(pairs).select("pair_id", "side", once(tf.terms(F.col("text")), "terms"))


def text_profile(pairs: DataFrame) -> DataFrame:
    """Per pair side: code points, code points other than U+0020, and the space-trimmed lower-case text."""
    docs = pairs_to_documents(pairs)
    t = F.col("text")
    return docs.select(
        "pair_id", "side",
        F.length(t).alias("n_chars"),
        F.length(F.replace(t, F.lit(" "), F.lit(""))).alias("n_nonspace"),
        F.trim(F.lower(t)).alias("cleaned"),
    )


def vocabulary(pairs: DataFrame, min_df: int = MIN_DF, max_terms: int = MAX_TERMS) -> DataFrame:
    """Terms found in at least ``min_df`` pair sides, indexed from 0 by falling total count then term.

    Every pair side is one row, so a question used in k sides counts k times. Returns
    ``(term, term_index, tf, df)`` with at most ``max_terms`` rows.
    """
    per_side = (term_sides(pairs)
                .select("pair_id", "side", F.explode("terms").alias("term"))
                .groupBy("pair_id", "side", "term").agg(F.count(F.lit(1)).alias("c")))
    per_term = (per_side.groupBy("term")
                .agg(F.sum("c").cast("long").alias("tf"), F.count(F.lit(1)).alias("df"))
                .filter(F.col("df") >= min_df))
    order = [F.col("tf").desc(), F.col("term").asc()]  # the cap is the vocabulary's own parameter
    numbered = dense_number(per_term, order, name="term_index", start=0).filter(F.col("term_index") < max_terms)
    return numbered.select("term", F.col("term_index").cast("int").alias("term_index"), "tf", "df")


def documents(pairs: DataFrame) -> DataFrame:
    """One row per distinct question id: ``(doc_id, text)``.

    The text is the id's non-null text, the largest in code-point order when an id carries several;
    an id seen only with null text has a null text.
    """
    return pairs_to_documents(pairs).groupBy("doc_id").agg(F.max("text").alias("text"))


def distinct_terms(pairs: DataFrame) -> DataFrame:
    """``(doc_id, term)``: each distinct question's distinct terms (vocabulary not applied)."""
    terms = once(F.array_distinct(tf.terms(F.col("text"))), "terms")
    return documents(pairs).select("doc_id", terms).select("doc_id", F.explode("terms").alias("term"))


def term_counts(pairs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(doc_id, term, term_index, tf)``: occurrences of vocabulary terms in each question's text.

    The vocabulary is at most ``max_terms`` rows, a fixed bound, so it is broadcast.
    """
    docs = documents(pairs).select("doc_id", once(tf.terms(F.col("text")), "terms")).select("doc_id", F.explode("terms").alias("term"))
    v = F.broadcast(vocab.select("term", "term_index"))
    return (docs.join(v, "term")
            .groupBy("doc_id", "term", "term_index").agg(F.count(F.lit(1)).alias("tf")))
