"""Confusion counts and the metrics derived from them, as Column expressions.

Class 1 is the positive class.  A pair whose label or prediction is NULL or
outside 0/1 counts in no cell.  Every ratio is NULL when its denominator is
zero (never NaN, and never an error under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four confusion cells as (label, prediction) pairs.
CELLS: dict[str, tuple[int, int]] = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}

METRIC_COLUMNS = ["tp", "tn", "fp", "fn", "precision", "recall", "f1", "accuracy"]


def in_cell(label: Column, prediction: Column, cell: str) -> Column:
    """True where (label, prediction) falls in the named cell; never NULL."""
    want_label, want_prediction = CELLS[cell]
    return F.coalesce((label == want_label) & (prediction == want_prediction), F.lit(False))


def confusion_aggregates(label: Column | str = "label", prediction: Column | str = "prediction",
                         weight: Column | None = None) -> list[Column]:
    """Aggregates ``tp, tn, fp, fn`` (bigint, 0 for an empty group).

    ``weight`` lets a pre-aggregated row stand for several pairs.
    """
    label = F.col(label) if isinstance(label, str) else label
    prediction = F.col(prediction) if isinstance(prediction, str) else prediction
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    return [
        F.coalesce(F.sum(F.when(in_cell(label, prediction, cell), w)), F.lit(0)).cast("long").alias(cell)
        for cell in CELLS
    ]


def with_rates(df: DataFrame) -> DataFrame:
    """Add precision, recall, f1 and accuracy to a frame holding tp, tn, fp, fn."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    precision = F.try_divide(tp.cast("double"), tp + fp)
    recall = F.try_divide(tp.cast("double"), tp + fn)
    f1 = F.when(precision.isNotNull() & recall.isNotNull(),
                F.try_divide(F.lit(2.0) * precision * recall, precision + recall))
    accuracy = F.try_divide((tp + tn).cast("double"), tp + tn + fp + fn)
    return (df.withColumn("precision", precision)
              .withColumn("recall", recall)
              .withColumn("f1", f1)
              .withColumn("accuracy", accuracy))


def metrics_report(df: DataFrame, group_cols: list[str], label: str = "label",
                   prediction: str = "prediction", weight: Column | None = None) -> DataFrame:
    """One row per group with the confusion counts and the four metrics."""
    counts = df.groupBy(*group_cols).agg(*confusion_aggregates(label, prediction, weight))
    return with_rates(counts).select(*group_cols, *METRIC_COLUMNS)


def share_change_z(positive: Column | str, total: Column | str, positive_before: Column | str, total_before: Column | str) -> Column:
    """How many standard errors the share ``positive / total`` lies above the one before.

    Both samples together give the error.  It is 0 if they are all positive or
    all negative, and NULL if one of them is empty.
    """
    a, n, b, m = (F.col(c).cast("double") if isinstance(c, str) else c.cast("double") for c in (positive, total, positive_before, total_before))
    share = F.try_divide(a + b, n + m)
    error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.lit(1.0), m)))
    return F.when((n == 0) | (m == 0), F.lit(None).cast("double")).when((share <= 0) | (share >= 1), 0.0).otherwise(
        F.try_divide(F.try_divide(a, n) - F.try_divide(b, m), error))
