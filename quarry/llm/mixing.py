"""Mixing sources to target weights: how often each document goes into a training mix.

Each source gets a share of all words by its weight, but at most ``MOST_REPEATS`` times its own words; what it
cannot use goes to the other sources by weight. A source whose target exceeds its size is taken whole as
often as it fits. The rest of its target is filled by weighted sampling without replacement (Efraimidis and
Spirakis): each document draws an exponential key, divided by its quality weight, and documents are taken in the order
of their keys until their words reach the target.

Everything runs in SQL expressions. Keys come from a hash of the row, so that reruns agree. Sorted
ranges share the documents of a large source among tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .running import add_before, ranges

SOURCE_WEIGHTS = (1, 2, 3)  # of the sources in order of name, over and over
MOST_REPEATS = 3
LEAST_QUALITY = 0.05
WORD = r"[^\x20\x09-\x0D]+"
SOURCE = ["unnamed", "name"]  # a source without a name comes last
RESULT = ["size", "source_size", "target", "taken"]


def text_quality(text: Column) -> Column:
    """A quality weight from ``LEAST_QUALITY`` to 1: the share of letters and blanks in the text, times the share of
    its lines that differ from each other. Empty and null texts get the least."""
    strange = F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", "")) / F.length(text)
    lines = F.split(text, "\n")
    weight = (1 - strange) * F.size(F.array_distinct(lines)) / F.size(lines)
    return F.when(F.length(text) > 0, F.greatest(weight, F.lit(LEAST_QUALITY))).otherwise(LEAST_QUALITY)


def source_targets(sizes: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add the ``target`` of each source to ``unnamed``, ``name`` and ``source_size``.

    Where the first sources in the order of their limit per weight are full, the others share what is left by weight.
    The level of that share is highest where exactly the sources that must be full are: it rises with each source that
    is filled rightly and falls with each one after.
    """
    number = {"one": "position"}
    numbered = add_before(*ranges(sizes.withColumn("one", F.lit(1).cast("long")), [], SOURCE, number), [], SOURCE, number)
    nth = F.array(*(F.lit(w).cast("long") for w in weights))
    weighed = numbered.select(*SOURCE, "source_size", F.get(nth, F.pmod("position", F.lit(len(weights))).cast("int")).alias("weight"),
                              (F.col("source_size").cast("decimal(38,0)") * most_repeats).cast("decimal(38,0)").alias("limit"))
    order = [F.col("limit") / F.col("weight"), *SOURCE]
    sums = {"limit": "full", "weight": "full_weight"}
    before = add_before(*ranges(weighed, [], order, sums), [], order, sums)
    words, shares = weighed.agg(F.sum("source_size").cast("decimal(38,0)"), F.sum("weight")).first()
    level = F.max((F.lit(words) - F.col("full")).cast("double") / (F.lit(shares) - F.col("full_weight"))) if shares else F.lit(0.0)
    highest = before.agg(level).first()[0] or 0.0
    return weighed.select(*SOURCE, "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(highest)).alias("target"))


def mix(docs: DataFrame, keep: Sequence[str] = ("doc_id",), quality: Column | None = None, weights: Sequence[int] = SOURCE_WEIGHTS,
        most_repeats: int = MOST_REPEATS, seed: int = 1, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Decide how many words of each document the mix takes: the columns in ``keep``, ``size``, ``source_size``, ``target``, ``taken``.

    A document is taken whole, ``taken / size`` times; the last one of a source where that brings the source
    nearer to its target. ``quality`` is a positive weight of each row (:func:`text_quality` of the text if not given). Null and empty texts
    have size 0 and are never taken. A kept column with the name of a result column is replaced by it. Rows that are
    equal throughout are drawn one by one. An empty table gives an empty result.
    """
    kept = [c for c in keep if c not in RESULT]
    text, source = F.col(text_col), F.col(source_col)
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), source, text, *kept), 11) + 0.5) / float(1 << 53)
    weight = text_quality(text) if quality is None else quality
    rows = docs.select(F.struct(*kept).alias("kept") if kept else F.lit(0).alias("kept"), source.isNull().alias("unnamed"),
                       F.coalesce(source, F.lit("")).alias("name"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       (-F.log(chance) / weight).alias("key"))
    order, sums = ["key", "kept"], {"size": "before"}
    dealt, starts = ranges(cut_lineage(rows), SOURCE, order, sums)  # cutting ranges reads the rows twice, but the texts once
    targets = source_targets(dealt.groupBy(*SOURCE).agg(F.sum("size").alias("source_size")), weights, most_repeats)
    placed = add_before(dealt, starts.join(targets, SOURCE), SOURCE, order, sums)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    last = (2 * F.col("before") + F.col("size") <= 2 * rest).cast("long")
    return placed.select(*(F.col("kept")[c].alias(c) for c in kept), "size", "source_size", "target",
                         (F.col("size") * F.least(epochs + last, F.lit(most_repeats))).cast("long").alias("taken"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as it is taken, with its ``copy`` number from 1."""
    copies = F.coalesce(F.try_divide("taken", "size"), F.lit(0)).cast("int")
    return mixed.filter("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
