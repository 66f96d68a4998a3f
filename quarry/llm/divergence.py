"""How far the sources of a language differ in their use of words.

The share of a term in a group (the documents of one source in one language) is smoothed and held as a whole number. The difference
of two groups is the sum of ``(p - q)^2 / (p + q)`` over all terms of the language, rounded down term by term.

Summing that for all pairs of groups is a product of sparse matrices, worked out row by row (Gustavson): a group
goes through its terms and, through the index of all groups that have the term, adds to one accumulator for
each other group. No pair of postings becomes a row. Terms that a group lacks still have a smoothed
share, its baseline, so the accumulators start from differences with baselines, and terms which both have are corrected.

A language's terms are dealt into parts of limited size, so a task holds one part however large the language is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package

LEAST_DOCS = 10  # documents of a language that must have a term
TOP_TERMS = 10
UNIT = 1_000_000_000  # of shares
SMOOTHING = 2  # added to every count
PART, MOST_PART = 20_000, 2_000_000  # postings of one task: about as many as a language has pairs of groups, within these bounds
BREAK = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # what separates terms: ASCII other than letters
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def difference(p, q):
    """``(p - q)^2 / (p + q)``, rounded down; shares are at most ``UNIT + 1``, so squares fit 64 bits."""
    return (p - q) * (p - q) // (p + q)


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each ``term`` by ``lang`` and ``source``."""
    terms = F.array_remove(F.split(F.translate("text", UPPER, LOWER), BREAK), "")
    # every term of a document once for its occurrences (which = 0), then each different one once more (which = 1)
    lists = docs.select("lang", "source", terms.alias("terms")).select(
        "lang", "source", F.posexplode(F.array("terms", F.array_distinct("terms"))).alias("which", "terms"))
    return (lists.select("lang", "source", "which", F.explode("terms").alias("term")).groupBy("lang", "source", "term")
            .agg(F.sum(1 - F.col("which")).alias("n"), F.sum("which").alias("docs")))


def share(count: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """The smoothed share of a term with ``count`` of ``total`` occurrences, in ``UNIT``; exact for counts of any size."""
    def wide(c: Column) -> Column:
        return c.cast("decimal(20,0)")

    top = F.lit(UNIT).cast("decimal(10,0)") * wide((F.col(count) if isinstance(count, str) else count) + SMOOTHING)
    whole = wide(F.col(total) + 2 * F.col(terms))
    return 1 + F.call_function("div", top, whole)


def scatter(keys: tuple, peers: pa.Table, postings: pa.Table) -> pa.Table:
    """Differences of all pairs of groups over one part of a language's terms, less those of their baselines."""
    number, base = (peers.column(c).to_numpy() for c in ("number", "base"))
    base = base[np.argsort(number)]
    group, p = (postings.column(c).to_numpy() for c in ("number", "p"))
    term = postings.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    by_term = np.argsort(term, kind="stable")
    _, row, sizes = np.unique(term, return_inverse=True, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    index_group, index_p = group[by_term], p[by_term]
    by_group = np.argsort(group, kind="stable")
    found, firsts = np.unique(group[by_group], return_index=True)
    low, high, value = [], [], []
    for g, mine in zip(found.tolist(), np.split(by_group, firsts[1:])):
        sums = np.zeros(len(base), np.int64)
        for q, times in zip(*np.unique(p[mine], return_counts=True)):  # groups without the term
            sums += times * (difference(q, base) - difference(base[g], base))
        length = sizes[row[mine]]
        at = np.repeat(starts[row[mine]] - np.cumsum(length) + length, length) + np.arange(length.sum())
        own, other, q = np.repeat(p[mine], length), index_group[at], index_p[at]
        later = other > g  # each pair once
        own, other, q = own[later], other[later], q[later]
        np.add.at(sums, other, difference(own, q) - difference(own, base[other]) - difference(base[g], q) + difference(base[g], base[other]))
        peer = np.flatnonzero(np.arange(len(base)) != g)
        low.append(np.minimum(peer, g))
        high.append(np.maximum(peer, g))
        value.append(sums[peer])
    columns = [np.concatenate(c) if c else np.array([], np.int64) for c in (low, high, value)]
    langs = pa.array([keys[0].as_py()] * len(columns[0]), pa.string())
    return pa.Table.from_arrays([langs, *(pa.array(c, pa.int64()) for c in columns)], names=["lang", "low", "high", "value"])


def audit(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS, lang_col: str = "lang",
          source_col: str = "source", text_col: str = "text", part: int = PART) -> DataFrame:
    """Compare the sources of each language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has every other source of the language, the most different first. Part ``term`` has up to
    ``top_terms`` terms that the source uses more than the language as a whole. Null texts, languages and
    sources count as empty ones; a group without terms has only baselines. Terms count if they are in ``least_docs``
    documents of the language; repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    of_term = Window.partitionBy("lang", "term")  # at most one row for each source
    counts = term_counts(docs).withColumns({"lang_n": F.sum("n").over(of_term), "in_docs": F.sum("docs").over(of_term)})
    kept = cut_lineage(counts.filter(F.col("in_docs") >= least_docs).drop("docs", "in_docs"))
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("postings"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total", "postings"])
              .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
              .withColumn("base", F.when(F.col("terms") > 0, share(F.lit(0))).otherwise(1))
              .withColumn("square", F.pow(F.count(F.lit(1)).over(Window.partitionBy("lang")), 2))
              .withColumn("parts", F.floor(F.col("postings") / F.greatest(F.lit(part), F.least("square", F.lit(MOST_PART)))) + 1).drop("square"))
    groups = cut_lineage(groups)
    shares = kept.join(groups.drop("base", "postings"), ["lang", "source"]).withColumn("p", share("n"))

    postings = shares.select(F.col("lang").alias("of_lang"), F.pmod(F.hash("term"), "parts").alias("of_part"), F.col("number").alias("number"), "term", "p")
    peers = groups.filter("terms > 0").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("at"), "number", "base")
    sums = (peers.groupBy("lang", "at").cogroup(postings.groupBy("of_lang", "of_part"))
            .applyInArrow(scatter, "lang string, low long, high long, value long").groupBy("lang", "low", "high").agg(F.sum("value").alias("value")))

    def side(name: str) -> DataFrame:
        return groups.select("lang", F.col("number").alias(name), F.col("source").alias(f"{name}_source"), F.col("base").alias(f"{name}_base"), "terms")

    pairs = side("low").join(side("high").drop("terms"), "lang").filter("low < high").join(sums, ["lang", "low", "high"], "left")
    p, q = F.col("low_base"), F.col("high_base")
    value = F.coalesce("value", F.lit(0)) + F.col("terms") * F.call_function("div", (p - q) * (p - q), p + q)
    both = F.array(F.struct(F.col("low_source").alias("source"), F.col("high_source").alias("item")),
                   F.struct(F.col("high_source").alias("source"), F.col("low_source").alias("item")))
    paired = pairs.select("lang", value.alias("value"), F.inline(both)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    whole = share("lang_n", "lang_total")
    p, q = F.col("p"), F.col("q")
    typical = (shares.withColumn("q", whole).filter("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value")))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [paired.withColumn("rank", order), typical.withColumn("rank", order).filter(F.col("rank") <= top_terms)]
    return ranked[0].unionByName(ranked[1])
