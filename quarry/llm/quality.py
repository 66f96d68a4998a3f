"""Text quality from a factorisation machine over words, structure and metadata.

A text is a sparse vector: its distinct words, hashed and scaled to length one; statistics of its structure
(shares of capitals, digits, symbols and accented letters, repeated words and lines, word and line
lengths), each sorted into a bin; and its recorded length. Every feature has a weight and a short vector, and
each pair of features adds the product of its vectors. The sum over all pairs is half the square of the
sum less the sum of the squares, so scoring a text takes time linear in its features.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .samples import bounded_sample
from .workers import in_parts, let_go

TRAINING_TEXTS = 4000  # labelled texts that the model learns from, at most
GOOD = 0.3  # texts with this score or more are good enough to keep
WORDS = 1 << 16  # hashed words
BINS = 24  # of each statistic
STATISTICS = 13
RANK = 8  # length of a feature's vector
SLICE = 2_000_000  # characters of text scored at once


@dataclass
class FactorisationMachine:
    """``bias``, and for each feature its weight (column 0) and its vector (the other columns)."""

    bias: float
    factors: np.ndarray

    def raw(self, index: np.ndarray, values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of each text, and the sum of its scaled vectors."""
        scaled = self.factors[index] * values[:, None]
        total = np.add.reduceat(scaled, begins)
        squares = np.add.reduceat(scaled[:, 1:] ** 2, begins).sum(1)
        return self.bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(1) - squares), total[:, 1:]


def text_statistics(text: str, words: list[bytes], distinct: int, recorded: float) -> list[float]:
    """Numbers between 0 and 1 that describe a text's structure, and its recorded length."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(raw, minlength=256)
    size, lines = max(1, len(raw)), text.split("\n")
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    accented, space = counts[128:].sum(), counts[9:14].sum() + counts[32]
    count = max(1, len(words))
    stops = counts[44] + counts[46]
    log = lambda x, top: min(1.0, math.log1p(x) / top)
    return [upper / size, digits / size, accented / size, stops / size,
            (size - upper - lower - digits - accented - space - stops) / size, counts[124] / count, counts[33] / count,
            distinct / count, sum(map(bytes.__eq__, words, words[1:])) / count, len(set(lines)) / len(lines),
            log(size / count, 5), log(count / len(lines), 9), log(recorded, 16)]


def features(texts: Sequence[str | None], lengths: Sequence[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of the texts, one text after the other, and where each text's begin."""
    index, values, sizes = [], [], []
    crc = zlib.crc32
    for text, recorded in zip(texts, lengths):
        text = text or ""
        words = text.lower().encode("utf-8", "replace").split()
        found = set(words)
        stats = text_statistics(text, words, len(found), recorded if recorded and recorded > 0 else len(text))
        hashed = np.fromiter(map(crc, found), np.int64, len(found)) % WORDS
        # square roots spread small shares over more bins
        bins = [WORDS + BINS * i + min(BINS - 1, int(BINS * math.sqrt(max(0.0, s)))) for i, s in enumerate(stats)]
        index += [hashed, np.array(bins)]
        values += [np.full(len(hashed), 1 / math.sqrt(max(1, len(hashed))), np.float32), np.ones(len(bins), np.float32)]
        sizes.append(len(hashed) + len(bins))
    ends = np.cumsum(sizes)
    return np.concatenate(index), np.concatenate(values), ends - sizes


def fit_machine(index: np.ndarray, values: np.ndarray, begins: np.ndarray, labels: np.ndarray, epochs: int = 12,
                rate: float = 0.05, decay: float = 1e-4, batch: int = 128, seed: int = 3) -> FactorisationMachine:
    """Logistic regression with pairwise interactions, by stochastic gradients (AdaGrad)."""
    rng = np.random.default_rng(seed)
    factors = np.zeros((WORDS + BINS * STATISTICS, 1 + RANK), np.float32)
    factors[:, 1:] = rng.normal(0, 0.02, (len(factors), RANK))
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = FactorisationMachine(math.log(share / (1 - share)), factors)
    grown = np.full_like(factors, 1e-3)
    sizes = np.diff(np.append(begins, len(index)))
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            size = sizes[part]
            ends = np.cumsum(size)
            rows = np.arange(ends[-1]) + np.repeat(begins[part] - (ends - size), size)
            used, value = index[rows], values[rows]
            odds, total = machine.raw(used, value, ends - size)
            error = np.repeat(labels[part] - 1 / (1 + np.exp(-odds)), size).astype(np.float32) / len(part)
            slope = np.empty((len(rows), 1 + RANK), np.float32)
            slope[:, 0] = error * value
            slope[:, 1:] = slope[:, :1] * (np.repeat(total, size, 0) - factors[used, 1:] * value[:, None])
            order_of = np.argsort(used, kind="stable")
            touched, first = np.unique(used[order_of], return_index=True)
            step = np.add.reduceat(slope[order_of], first) - decay / 10 * factors[touched]
            grown[touched] += step ** 2
            factors[touched] += rate * step / np.sqrt(grown[touched])
    return machine


def fit_quality_model(labels: DataFrame, texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", length_col: str = "n_chars", most: int = TRAINING_TEXTS) -> FactorisationMachine:
    """Learn from up to ``most`` texts labelled 1 (good) or 0; rows without a label are passed over."""
    rows = bounded_sample(labels.filter(F.col(label_col).isNotNull()).select(id_col, label_col),
                          texts.select(id_col, text_col, length_col), most, id_col)
    if not rows:
        return FactorisationMachine(0.0, np.zeros((WORDS + BINS * STATISTICS, 1 + RANK), np.float32))
    found = features([r[text_col] for r in rows], [r[length_col] for r in rows])
    return fit_machine(*found, np.array([float(r[label_col] == 1) for r in rows]))


def score_texts(machine: FactorisationMachine, texts: list[str | None], lengths: list[float]) -> np.ndarray:
    """The probability that each text is good."""
    scores, at = [np.zeros(0)], 0
    while at < len(texts):
        end, characters = at, 0
        while end < len(texts) and (end == at or characters < SLICE):
            characters += len(texts[end] or "")
            end += 1
        odds, _ = machine.raw(*features(texts[at:end], lengths[at:end]))
        scores.append(1 / (1 + np.exp(-np.clip(odds.astype(np.float64), -30, 30))))
        at = end
    return np.concatenate(scores)


def score_quality(docs: DataFrame, machine: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text",
                  length_col: str = "n_chars") -> DataFrame:
    """``id_col`` and ``score``, the probability (0 to 1) that each whole text is good.

    A null text counts as empty and is scored by its statistics; a missing length is taken from the text. A
    model without training rows gives every text 0.5. Repeated rows stay repeated; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(machine)

    def run(frames):
        let_go()
        for frame in frames:
            scores = score_texts(shared.value, frame["text"].tolist(), frame["length"].tolist())
            yield pd.DataFrame({"key": frame["key"], "score": scores})

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(length_col).cast("double"), F.lit(0.0)).alias("length"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, score double").withColumnRenamed("key", id_col)


def keep_good(docs: DataFrame, machine: FactorisationMachine, least: float = GOOD, text_col: str = "text",
              length_col: str = "n_chars") -> DataFrame:
    """The rows whose texts score ``least`` or more; all columns stay as they are."""
    spark = docs.sparkSession
    ship_package(spark)
    shared, places = spark.sparkContext.broadcast(machine), [docs.columns.index(c) for c in (text_col, length_col)]

    def run(batches):
        let_go()
        for batch in in_parts(batches):
            texts, lengths = (batch.column(p).to_pylist() for p in places)
            yield batch.filter(pa.array(score_texts(shared.value, texts, lengths) >= least))

    return docs.mapInArrow(run, docs.schema)
