"""Composite model quality score and letter grade."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Service-level objective (SLO) for p99 latency.
LATENCY_OBJECTIVE_MS = 2000.0

# Weights of the three quality score components.
GROUNDEDNESS_WEIGHT = 0.45
RELIABILITY_WEIGHT = 0.35
LATENCY_WEIGHT = 0.20

# Minimum score for each grade. Lower or null scores get an F.
GRADE_THRESHOLDS = {"A": 0.90, "B": 0.80, "C": 0.70, "D": 0.60}


def latency_health(p99_ms: Column) -> Column:
    """Score latency as 1 within the SLO and SLO / p99 above it. Return null for a null latency."""
    exceeds_slo = p99_ms > LATENCY_OBJECTIVE_MS
    return F.when(exceeds_slo, LATENCY_OBJECTIVE_MS / p99_ms).when(~exceeds_slo, 1.0)


def grade(score: Column) -> Column:
    """Map a quality score to a letter grade."""
    candidates = (
        F.when(score >= threshold, letter)
        for letter, threshold in GRADE_THRESHOLDS.items()
    )
    return F.coalesce(*candidates, F.lit("F"))


def with_quality(rollup: DataFrame) -> DataFrame:
    """Add ``quality_score`` and ``grade`` from ``p99_ms`` and the hallucination, error and timeout rates."""
    score = (
        GROUNDEDNESS_WEIGHT * F.expr("1 - halluc_rate")
        + RELIABILITY_WEIGHT * F.expr("1 - error_rate - timeout_rate")
        + LATENCY_WEIGHT * latency_health(F.col("p99_ms"))
    )
    scored = rollup.withColumn("quality_score", F.bround(score, 4))
    return scored.withColumn("grade", grade(F.col("quality_score")))
