"""Confusion matrix counts and the classification metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import ratio_or_zero, sum_or_zero


def confusion_counts(
    predicted_positive: Column, positive_count: Column, negative_count: Column
) -> list[Column]:
    """Build ``tp``, ``fp``, ``fn`` and ``tn`` aggregates over pre-aggregated label counts."""
    cells = {
        "tp": (predicted_positive, positive_count),
        "fp": (predicted_positive, negative_count),
        "fn": (~predicted_positive, positive_count),
        "tn": (~predicted_positive, negative_count),
    }
    return [
        sum_or_zero(F.when(condition, count)).alias(name)
        for name, (condition, count) in cells.items()
    ]


def confusion_rates() -> dict[str, Column]:
    """Compute ``precision``, ``recall`` and ``f1`` from tp, fp and fn. A zero denominator yields 0."""
    return {
        "precision": ratio_or_zero(F.expr("tp"), F.expr("tp + fp")),
        "recall": ratio_or_zero(F.expr("tp"), F.expr("tp + fn")),
        "f1": ratio_or_zero(F.expr("2 * tp"), F.expr("2 * tp + fp + fn")),
    }
