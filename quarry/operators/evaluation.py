"""Scoring binary predictions against labels: confusion matrix, precision, recall, accuracy.

All scores are one aggregate pass with ``count_if``; empty denominators give null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cells(actual: Column, predicted: Column) -> list[Column]:
    return [
        F.count_if((predicted == 1) & (actual == 1)).alias("tp"),
        F.count_if((predicted == 1) & (actual == 0)).alias("fp"),
        F.count_if((predicted == 0) & (actual == 1)).alias("fn"),
        F.count_if((predicted == 0) & (actual == 0)).alias("tn"),
    ]


def _ratios(df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return df.select(
        "*",
        F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
        F.try_divide((tp + tn).cast("double"), (tp + fp + fn + tn).cast("double")).alias("accuracy"),
    )


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Exactly four rows ``(predicted, actual, n)``; empty cells have ``n = 0``."""
    counts = df.agg(*_cells(F.col(actual), F.col(predicted)))
    return counts.select(F.expr(
        "stack(4, 1, 1, tp, 1, 0, fp, 0, 1, fn, 0, 0, tn) AS (predicted, actual, n)"))


def classification_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row ``(tp, fp, fn, tn, precision, recall, accuracy)``."""
    return _ratios(df.agg(*_cells(F.col(actual), F.col(predicted))))


def metrics_by(df: DataFrame, keys: Sequence[str], actual: str = "actual",
               predicted: str = "predicted") -> DataFrame:
    """The metrics row for each value of ``keys`` (for sweeps over a parameter)."""
    return _ratios(df.groupBy(*keys).agg(*_cells(F.col(actual), F.col(predicted))))


def collision_curve(scored: DataFrame, bands: int = 5, rows: int = 6) -> DataFrame:
    """Per tenth of the Jaccard scale: pairs, pairs predicted, their share, and the share that ``bands`` of ``rows`` values expect.

    ``scored`` holds ``common``, ``together`` (sizes of intersection and union) and ``predicted``; pairs without any
    element have no similarity and are left out.
    """
    similarity = F.col("common") / F.col("together")
    decile = F.least(F.lit(9), F.floor(F.expr("10 * common div together"))).cast("int")
    return (scored.filter("together > 0").groupBy(decile.alias("decile"))
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("predicted").cast("long").alias("n_predicted"),
                 F.avg(1 - (1 - similarity ** rows) ** bands).alias("expected"))
            .select("decile", "n_pairs", "n_predicted", (F.col("n_predicted") / F.col("n_pairs")).alias("share"), "expected"))
