"""The language of each text, from a conditional random field that labels every word.

Words are labelled one by one, so a text that switches language gets both labels; the text's own
language is the one with the most expected words. Word beginnings and endings, letter trigrams
and whole words are the evidence, and learned transitions let neighbours decide what a word alone does not.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .chain import ChainModel, fit, text_words, worker_tagger
from .samples import bounded_sample
from .workers import in_parts

UNKNOWN = "und"  # language of texts without letters
TRAINING_TEXTS = 1500  # texts that the model learns from, at most
MAIN = 0.4  # share of its words that a text's main language has at least
SPLICED = 0.3  # share of training chains made to switch language half way


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       most: int = TRAINING_TEXTS) -> ChainModel:
    """Learn from up to ``most`` texts with a language; rows without either are passed over."""
    usable = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = bounded_sample(usable.select(id_col, lang_col), labelled.select(id_col, text_col), most, id_col)
    labels = sorted({r[lang_col] for r in rows})
    texts = []
    for row in rows:
        words = text_words(row[text_col])
        if words:
            texts.append((words, np.full(len(words), labels.index(row[lang_col]))))
    return fit(texts, labels, epochs=2, splice=SPLICED)


def language_shares(texts: list[str | None], model: ChainModel, key: str) -> tuple[np.ndarray, np.ndarray]:
    """Each language's expected share of the words of each text, and whether a text has words with letters."""
    sums = []
    if model.labels:
        for lengths, likely, letters in worker_tagger(key, model).tag(texts):
            owner = np.repeat(np.arange(len(lengths)), lengths)
            sums.append(np.stack([np.bincount(owner, p * letters, len(lengths)) for p in likely.T], 1))
    total = np.concatenate(sums) if sums else np.zeros((len(texts), 1))
    words = total.sum(1)
    return total / np.maximum(words, 1e-9)[:, None], words > 0


def identify(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each text: ``id_col``, ``lang_pred``, ``score``, ``shares``.

    ``shares`` maps each language to its expected share of the words with letters, and ``score`` is the
    largest. Equal shares go to the language that sorts first. A null text, one without a letter, and any
    text when the model has no language, is ``und`` with score 0. Repeated rows stay
    repeated; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, key = spark.sparkContext.broadcast(model), uuid.uuid4().hex

    def run(frames):
        labels = np.array([*shared.value.labels, UNKNOWN], dtype=object)
        for frame in frames:
            shares, known = language_shares(frame["text"].tolist(), shared.value, key)
            best = np.where(known, shares.argmax(1), len(labels) - 1)
            yield pd.DataFrame({
                "key": frame["key"], "lang_pred": labels[best], "score": np.where(known, np.minimum(shares.max(1), 1), 0.0),
                "shares": [dict(zip(labels, map(float, s))) if k else {} for s, k in zip(shares, known)]})

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInPandas(run, f"key {kind}, lang_pred string, score double, shares map<string,double>")
            .withColumnRenamed("key", id_col))


def keep_main_language(docs: DataFrame, model: ChainModel, least: float = MAIN, text_col: str = "text") -> DataFrame:
    """The rows whose texts have a main language: one that at least ``least`` of the words with letters belong to.

    Null texts and those without letters go. All columns stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, key, place = spark.sparkContext.broadcast(model), uuid.uuid4().hex, docs.columns.index(text_col)

    def run(batches):
        for batch in in_parts(batches):
            shares, known = language_shares(batch.column(place).to_pylist(), shared.value, key)
            yield batch.filter(pa.array(known & (shares.max(1) >= least)))

    return docs.mapInArrow(run, docs.schema)
