"""Decoding post records: JSON topic payloads (in the JVM) and Python-literal archive entities.

JSON payloads are parsed once into a ``variant`` value, which keeps every JSON type, so an ``id``
must really be an integer and a hashtag ``text`` really a string; nothing is coerced.

Archive ``entities`` are Python literals (single quotes, ``None``, ``True``, ``\\x`` escapes). A
literal without double quotes and backslashes has single-quoted strings with literal contents, so
swapping the quotes and spelling the three constants the JSON way outside the strings gives JSON
that means the same; those records are parsed in the JVM. The rest (and any that then fail to
parse) go to an Arrow-batched pandas UDF around the standard library's ``ast.literal_eval``, a
per-row helper that returns only the hashtag texts.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


# JSON allows a key to occur twice; the last one counts.
REPEATED_KEYS = ("spark.sql.variant.allowDuplicateKeys", "true")
FIRST_MILLIS, LAST_MILLIS = -62135596800000, 253402300799999  # years 1 to 9999


def payload_variant(payload: Column) -> Column:
    """The payload parsed as JSON into a variant; null when it is not valid JSON.

    The parser stops after the first value and ignores what follows. So the payload is parsed as the first element of a list
    that ends with the payload's own hash: only a payload that is exactly one value leaves that hash in second place.
    """
    end = F.xxhash64(payload)
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), end.cast("string"), F.lit("]")))
    alone = F.transform(F.array(listed), lambda v: F.when(F.try_variant_get(v, "$[1]", "bigint") == end, F.variant_get(v, "$[0]", "variant")))
    return F.get(alone, F.lit(0))  # as a list of one, so that the parsed value is used twice but made once


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def post_id(v: Column) -> Column:
    """The ``id`` of a JSON object when it is an integer, else null (so the record is not a post)."""
    return F.when(_type_of(v, "$.id") == F.lit("BIGINT"), F.variant_get(v, "$.id", "bigint"))


def hashtag_texts(v: Column, path: str = "$.entities.hashtags") -> Column:
    """The list at ``path`` as an array with each element's ``text`` where it is a string, else null.

    Positions are kept, so ``posexplode`` gives each tag its index in the original list. A missing
    or non-array list gives an empty array.
    """
    elements = F.try_variant_get(v, path, "array<variant>")
    texts = F.transform(elements, lambda e: F.when(_type_of(e, "$.text") == F.lit("STRING"),
                                                   F.variant_get(e, "$.text", "string")))
    return F.coalesce(texts, F.array().cast("array<string>"))


def created_at_ntz(v: Column) -> Column:
    """``created_at`` epoch milliseconds as a UTC wall-clock ``timestamp_ntz``; null unless a number in the years 1 to 9999."""
    t = _type_of(v, "$.created_at")
    is_number = F.startswith(t, F.lit("BIGINT")) | F.startswith(t, F.lit("DECIMAL")) | \
        F.startswith(t, F.lit("DOUBLE")) | F.startswith(t, F.lit("FLOAT"))
    millis = F.when(is_number, F.try_variant_get(v, "$.created_at", "bigint"))
    return F.timestamp_add("MILLISECOND", F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), millis), F.expr(EPOCH_NTZ))


def lang(v: Column) -> Column:
    return F.try_variant_get(v, "$.lang", "string")


# Python constants and their JSON spelling.
_CONSTANTS = (("None", "null"), ("True", "true"), ("False", "false"))


def literal_as_json(literal: Column) -> Column:
    """JSON text with the meaning of a Python literal free of double quotes and backslashes, else null.

    Splitting on single quotes alternates outside and inside string contents; only the outside
    parts get the constants respelled. JSON's own constants are no Python, so a literal with one is null.
    """
    def outside(part: Column) -> Column:
        for py, js in _CONSTANTS:
            part = F.replace(part, F.lit(py), F.lit(js))
        return part

    split = F.split(literal, "'")
    parts = F.transform(split, lambda part, i: F.when(i % 2 == 0, outside(part)).otherwise(part))
    foreign = F.exists(F.filter(split, lambda part, i: i % 2 == 0), lambda part: part.rlike(r"\b(null|true|false)\b"))
    simple = ~literal.contains('"') & ~literal.contains("\\") & ~foreign
    return F.when(simple, F.array_join(parts, '"'))


def _literal_tags(text: str | None) -> list[str | None]:
    if text is None:
        return []
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return []
    if not isinstance(value, dict):
        return []
    tags = value.get("hashtags")
    if not isinstance(tags, list):
        return []
    return [t["text"] if isinstance(t, dict) and isinstance(t.get("text"), str) else None for t in tags]


@F.pandas_udf(T.ArrayType(T.StringType()))
def archive_hashtag_texts(entities: pd.Series) -> pd.Series:
    """Hashtag texts of Python-literal ``entities``, null where an element has no string text."""
    return entities.map(_literal_tags)
