"""Toxic passages, tagged word by word with a conditional random field, and a score for each text.

Labels are given for texts, not for words. The words to learn from are labelled first: an
expression, which is a whole word or a word's first four or five letters, is offensive if it stands in many different places
of toxic texts and hardly anywhere else. Places are told apart by the word before, so a
passage that was copied many times counts once. The field then learns spelling and neighbourhood
from the words so labelled, and finds offensive words that it has not met.
"""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .chain import ChainModel, fit, text_words, worker_tagger
from .samples import bounded_sample

TRAINING_TEXTS = 4000  # labelled texts that the model learns from, at most
CHANCE = 1e-5  # an expression is offensive if chance explains its places with no more than this probability
PURITY = 0.7  # and at least this share of its places are in toxic texts
CLEAN_TEXTS = 2  # clean texts to learn from for each toxic one, besides 100
FLAGGED = 0.5  # a word at least this likely to be offensive is part of a span
LABELS = ["other", "toxic"]
_WORD = re.compile(r"[^ \t\n\r\x0b\f]+")


def expressions(word: bytes) -> set[str]:
    core = word.decode("utf-8", "replace")
    if not core.isalpha():
        core = re.sub(r"[\W\d_]+", "", core)
    return {core, core[:4] + "*", core[:5] + "*"} if len(core) > 4 else {core} if len(core) > 2 else set()


def offensive_expressions(texts: list[tuple[list[bytes], int]]) -> set[str]:
    """The expressions that mark toxic texts; ``texts`` holds words and whether the text is toxic."""
    share = min(0.5, sum(toxic for _, toxic in texts) / max(1, len(texts)))
    cached: dict[bytes, set[str]] = {}
    places: tuple[dict, dict] = (defaultdict(set), defaultdict(set))
    for toxic in (1, 0):  # first the toxic texts, whose expressions are then looked for in the others
        for words, label in texts:
            if label != toxic:
                continue
            for before, word in zip([b"", *words], words):
                found = cached.get(word)
                if found is None:
                    found = expressions(word)
                    found = cached[word] = found if toxic else {e for e in found if e in places[1]}
                if found:
                    for e in found:
                        places[toxic][e].add(before)
        if toxic:
            few = [e for e, at in places[1].items() if len(at) < 3]
            for e in few:
                del places[1][e]
            cached = {}
    out = set()
    for e, at in places[1].items():
        inside, outside = len(at), len(places[0].get(e, ()))
        part = inside / (inside + outside)
        if part >= PURITY and share > 0:
            surprise = part * math.log(part / share) + ((1 - part) * math.log((1 - part) / (1 - share)) if part < 1 else 0)
            if (inside + outside) * surprise >= -math.log(CHANCE):
                out.add(e)
    return out


def fit_toxicity_model(labels: DataFrame, texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", most: int = TRAINING_TEXTS) -> ChainModel:
    """Learn from up to ``most`` texts labelled 1 (toxic) or 0; rows without a label or a text are passed over."""
    rows = bounded_sample(labels.filter(F.col(label_col).isNotNull()).select(id_col, label_col),
                          texts.select(id_col, text_col), most, id_col)
    words = [(text_words(r[text_col]), int(r[label_col] == 1)) for r in rows]
    offensive = offensive_expressions(words)
    tagged, clean = [], []
    for text, toxic in words:
        if toxic:
            tags = np.fromiter((not offensive.isdisjoint(expressions(w)) for w in text), np.int64, len(text))
            if tags.any():
                tagged.append((text, tags))
        elif text:
            clean.append((text, np.zeros(len(text), np.int64)))
    clean.sort(key=lambda c: zlib.crc32(b" ".join(c[0])))  # any of them, whatever their ids
    return fit(tagged + clean[: CLEAN_TEXTS * len(tagged) + 100], LABELS, epochs=3)


def score_toxicity(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each whole text: ``id_col``, ``score`` and ``spans``.

    ``score`` (0 to 1) is the probability of the likeliest offensive word; 0 for a null or empty text. ``spans`` lists
    start and end (exclusive, in characters) of each run of offensive words. Repeated rows
    stay repeated; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, key = spark.sparkContext.broadcast(model), uuid.uuid4().hex

    def run(frames):
        for frame in frames:
            texts, scores, spans = frame["text"].tolist(), [], []
            for lengths, likely, letters in worker_tagger(key, shared.value).tag(texts):
                toxic = likely[:, 1] * letters
                ends = np.cumsum(lengths)
                for start, end in zip(ends - lengths, ends):
                    of_text = toxic[start:end]
                    top = float(of_text.max()) if len(of_text) else 0.0
                    spans.append(offending(texts[len(scores)], of_text >= FLAGGED) if top >= FLAGGED else [])
                    scores.append(min(top, 1.0))
            yield pd.DataFrame({"key": frame["key"], "score": scores, "spans": spans})

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInPandas(run, f"key {kind}, score double, spans array<struct<start:int,end:int>>")
            .withColumnRenamed("key", id_col))


def offending(text: str, flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of flagged words."""
    out: list[tuple[int, int]] = []
    joined = False
    for flag, word in zip(flags, _WORD.finditer(text)):
        if flag:
            out.append((out.pop()[0] if joined else word.start(), word.end()))
        joined = bool(flag)
    return out
