"""Quality scores and grades per model, per day and for the whole fleet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.measures import RATES
from fleetgauge.functions.quality import with_quality
from fleetgauge.plans.metrics.grouping import rollup


def scorecard(model_metrics: DataFrame) -> DataFrame:
    """Add quality scores and grades to the per-model rollup, sorted by descending score."""
    return sort_by_quality(
        with_quality(model_metrics).withColumn(
            "cost_per_1k_traces", F.bround("cost_per_1k_traces", 4)
        )
    )


def sort_by_quality(scorecard_df: DataFrame) -> DataFrame:
    """Sort the scorecard by descending quality score, with null scores last."""
    return scorecard_df.orderBy(F.desc("quality_score"), "model")


def fleet_quality(scorecard_df: DataFrame) -> DataFrame:
    """Return one row with traffic-weighted quality and hallucination rate, and the best and worst models."""
    sort_key = "struct(quality_score is null, -quality_score, model)"
    return scorecard_df.selectExpr(
        "coalesce(sum(traces), 0) as total_traces",
        "coalesce(sum(cost_usd), 0) as total_cost_usd",
        "coalesce(sum(quality_score * traces) / sum(traces), 0) as weighted_quality",
        "coalesce(sum(halluc_rate * traces) / sum(traces), 0) as weighted_halluc_rate",
        f"min_by(model, {sort_key}) as best_model",
        f"max_by(model, {sort_key}) as worst_model",
    )


def build_daily_scorecard(traces: DataFrame) -> DataFrame:
    """Compute each model's daily score and grade, along with the grade from its previous active day."""
    graded_df = with_quality(
        rollup(traces, ["date", "model"], ["traces", "p99_ms", *RATES])
    )
    return graded_df.withColumn(
        "previous_grade",
        F.lag("grade").over(Window.partitionBy("model").orderBy("date")),
    )
