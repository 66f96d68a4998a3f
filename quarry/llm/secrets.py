"""Secrets in texts: known forms by pattern, and random strings by character Markov models.

Assignments of passwords and keys, access key ids and long hexadecimal strings are found by their form. To find secrets of
no known form, two first-order Markov models are trained: one on strings that the patterns found,
the other on ordinary long words. Any long run of key characters is a secret if the first model explains it
better than the second, by the log-likelihood ratio of its character pairs.

Everything runs as DataFrame expressions. Positions count characters from 0, ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = [ASSIGN, ACCESS, HEX, RANDOM]  # in the order in which spans with one start are listed
SHORTEST_VALUE = 8  # characters of an assigned value
PATTERNS = {
    ASSIGN: r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"AKIA[A-Z0-9]{12,}",
    HEX: r"[0-9a-f]{32,}",
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"  # what the Markov models judge
WORD = r"[A-Za-z_-]{10,}"  # ordinary identifiers to learn from
SURE = 8.0  # log-likelihood ratio from which a string counts as random
FIRST, SIGNS = 32, 96  # printable ASCII
SPAN = "struct<start:int,kind:int,end:int>"
MASK = "[secret]"


def spans_of(text: Column, pattern: str, kind: str, keep=None, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of a pattern; ``keep`` decides by a match's ``group``.

    Splitting a text at its matches gives what lies between them, and so where they are.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    nothing = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")).cast(SPAN))
        good = part["found"].isNotNull() & (keep(part["value"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def known_secrets(text: Column) -> dict[str, Column]:
    """The spans of each known form in a text without null."""
    long_enough = lambda value: F.length(value) >= SHORTEST_VALUE
    return {ASSIGN: spans_of(text, PATTERNS[ASSIGN], ASSIGN, long_enough, 2),
            ACCESS: spans_of(text, PATTERNS[ACCESS], ACCESS), HEX: spans_of(text, PATTERNS[HEX], HEX)}


def fit_random_strings(docs: DataFrame, text_col: str = "text") -> list[float]:
    """Log-likelihood ratios, random against ordinary, of all pairs of printable characters.

    Learned from the strings of known form and the long words of all texts; the driver
    receives one row per character pair. Without either kind, unseen pairs weigh nothing.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    every = lambda pattern, group: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    secret = F.concat(F.filter(every(PATTERNS[ASSIGN], 2), lambda v: F.length(v) >= 16), every(PATTERNS[ACCESS], 0), every(PATTERNS[HEX], 0))
    # both kinds from one pass over the texts; equal strings are counted before they are taken apart
    samples = texts.select(F.posexplode(F.array(every(WORD, 0), secret)).alias("random", "strings")).select("random", F.explode("strings").alias("s"))
    distinct = samples.groupBy("random", "s").agg(F.count(F.lit(1)).alias("n")).withColumn("signs", F.split("s", ""))
    neighbours = F.zip_with("signs", F.slice("signs", F.lit(2), F.greatest(F.size("signs"), F.lit(1))), lambda a, b: F.concat(a, b))
    pairs = distinct.select("random", "n", F.explode(neighbours).alias("pair")).groupBy("random", "pair").agg(F.sum("n").alias("n"))
    counts = {(r["random"], r["pair"]): r["n"] for r in pairs.filter("length(pair) = 2").collect()}
    signs = [chr(FIRST + i) for i in range(SIGNS)]
    used = 66  # signs that a string may hold, for smoothing
    total = {(k, a): sum(counts.get((k, a + b), 0) for b in signs) for k in (0, 1) for a in signs}
    chance = lambda k, a, b: (counts.get((k, a + b), 0) + 0.1) / (total[k, a] + 0.1 * used)
    return [round(math.log(chance(1, a, b) / chance(0, a, b)), 4) if counts else 0.0 for a in signs for b in signs]


def looks_random(value: Column, ratios: list[float]) -> Column:
    """Whether a string has a letter and pairs of characters that are likelier in random strings than in words."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def add(state: Column, sign: Column) -> Column:
        code = F.ascii(sign) - FIRST
        return F.struct(code.alias("last"), (state["total"] + F.coalesce(F.get(table, state["last"] * SIGNS + code), F.lit(0.0))).alias("total"))

    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("total"))
    return value.rlike("[A-Za-z]") & (F.aggregate(F.split(value, ""), start, add, lambda state: state["total"]) >= SURE)


def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``assign``, ``access`` and ``hex`` (spans of known form) and ``random`` (other strings that look random).

    All columns of ``docs`` stay; one of the same name is replaced. A null text counts as empty and has
    no spans. Spans of known form may overlap each other; random ones overlap none of them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumns(known_secrets(text))
    known = F.concat(ASSIGN, ACCESS, HEX)
    candidates = spans_of(text, CANDIDATE, RANDOM, lambda value: looks_random(value, ratios))
    apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return found.withColumn(RANDOM, F.filter(candidates, apart))


def listed(*spans: str) -> Column:
    """Spans as ``kind:start:end``, in order of start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.sort_array(F.concat(*spans)), one), ",")


def redacted(text: Column) -> Column:
    """The text of a row of ``find_secrets`` with a mask in place of each secret; overlapping ones share it."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("gaps"))

    def gap(state: Column, s: Column) -> Column:
        between = F.array(F.struct(state["at"].alias("start"), s["start"].alias("end")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.concat(state["gaps"], between)).otherwise(state["gaps"]).alias("gaps"))

    spans = F.sort_array(F.concat(*KINDS))
    end = F.struct(F.length(text).alias("start"), F.length(text).alias("kind"), F.length(text).alias("end")).cast(SPAN)
    gaps = F.aggregate(F.concat(spans, F.array(end)), nothing, gap, lambda state: state["gaps"])
    # the text is taken apart once, as a list of one, and not again for each gap
    kept = F.transform(F.array(F.split(text, "")), lambda signs: F.array_join(
        F.transform(gaps, lambda g: F.array_join(F.slice(signs, g["start"] + 1, g["end"] - g["start"]), "")), MASK))
    return F.when(F.size(spans) > 0, F.get(kept, F.lit(0))).otherwise(text)


def mask_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The same rows and columns with a mask in place of each secret, and lengths brought up to date."""
    apart = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    found = find_secrets(apart, ratios, "row", "text").withColumn("masked", redacted(F.col("text")))
    changed = {text_col: F.col("masked"),
               length_col: F.when(F.col("masked") != F.col("text"), F.length("masked").cast(docs.schema[length_col].dataType))
               .otherwise(F.col("row")[length_col])}
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
