"""Evaluation of external scorers by comparing their logged scores with trace labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.confusion import confusion_counts, confusion_rates
from fleetgauge.operators import ranking
from fleetgauge.operators.joins import join_group_values, salted_join
from fleetgauge.plans.detection.features import labelled
from fleetgauge.sources.reports import Report
from fleetgauge.sources.scratch import checkpoint

HISTOGRAM_BINS = 39

PR_CURVES_REPORT = Report(
    "scorer_pr.csv",
    "scorer string, threshold double, tp bigint, fp bigint, precision double, recall double",
)

_SCORER_KEYS = ["scorer"]


def join_scores_with_labels(
    score_log: DataFrame, traces: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Join non-null logged scores to labelled traces, adding ``label`` and the traces' ``extra_columns``."""
    labels = labelled(traces).select("trace_id", "label", *extra_columns).distinct()
    return salted_join(
        score_log.filter("score is not null"), labels, ["trace_id"]
    ).drop("trace_id", "scored_at")


def curves(examples: DataFrame) -> DataFrame:
    """Compute each scorer's precision-recall curve, using every distinct score as a threshold."""
    curve = ranking.threshold_curve(
        ranking.count_labels_by_score(examples, _SCORER_KEYS), _SCORER_KEYS
    )
    return ranking.precision_recall_points(curve, _SCORER_KEYS)


def find_best_operating_points(examples: DataFrame) -> DataFrame:
    """Find the threshold that maximises F1 for each scorer, with its confusion counts and rates."""
    summary = ranking.ranking_metrics(examples, _SCORER_KEYS)
    return summary.select(
        "scorer", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


def compute_lift_over_chance(examples: DataFrame) -> DataFrame:
    """Compute each scorer's ROC-AUC, average precision and lift (average precision / prevalence)."""
    summary = ranking.ranking_metrics(examples, _SCORER_KEYS).withColumn(
        "lift", F.try_divide("avg_precision", "prevalence")
    )
    return summary.select(
        "scorer", "n", "positives", "prevalence", "roc_auc", "avg_precision", "lift"
    )


def compute_metrics_by_slice(
    examples: DataFrame, slice_columns: Sequence[str]
) -> DataFrame:
    """Compute ranking metrics per scorer and traffic slice."""
    by = [*_SCORER_KEYS, *slice_columns]
    return ranking.ranking_metrics(examples, by).select(
        *by, "n", "positives", "roc_auc", "avg_precision"
    )


def estimate_ranking_metrics(examples: DataFrame) -> DataFrame:
    """Estimate each scorer's ranking metrics and threshold from a fixed-size histogram, without sorting scores."""
    curve = ranking.threshold_curve(
        ranking.count_labels_by_score_bin(checkpoint(examples), _SCORER_KEYS),
        _SCORER_KEYS,
    )
    return ranking.summarise_curve(curve, _SCORER_KEYS).selectExpr(
        "scorer",
        "n",
        "positives",
        "roc_auc",
        "avg_precision",
        "if(roc_auc is not null, threshold, null) as threshold",
    )


def evaluate_threshold_transfer(
    examples: DataFrame, split_column: str, tuned_on: str
) -> DataFrame:
    """Evaluate each scorer on every split, using its best threshold from the ``tuned_on`` split."""
    by = [*_SCORER_KEYS, split_column]
    label_counts = checkpoint(ranking.count_labels_by_score(examples, by))
    curve = ranking.threshold_curve(
        label_counts.filter(F.col(split_column) == tuned_on), _SCORER_KEYS
    )
    summary = ranking.summarise_curve(curve, _SCORER_KEYS)
    with_threshold = join_group_values(
        label_counts, summary.select("scorer", "threshold"), _SCORER_KEYS
    ).filter("threshold is not null")
    return (
        with_threshold.groupBy(*by, "threshold")
        .agg(
            *confusion_counts(
                F.expr("score >= threshold"), F.col("positives"), F.col("negatives")
            )
        )
        .withColumns(confusion_rates())
        .selectExpr(
            *by,
            "threshold",
            "tp + fp + fn + tn as n",
            "tp + fp as flagged",
            "precision",
            "recall",
            "f1",
        )
    )


def compute_score_histograms(
    examples: DataFrame, by: Sequence[str] = ("scorer",)
) -> DataFrame:
    """Compute score density per group and label over equal-width bins on [0, 1], including empty bins."""
    keys = [*by, "label"]
    binned = examples.filter("score between 0 and 1").withColumn(
        "bin",
        F.expr(f"least(int(floor({HISTOGRAM_BINS} * score)), {HISTOGRAM_BINS - 1})"),
    )
    histograms = (
        binned.groupBy(*keys, "bin")
        .count()
        .groupBy(*keys)
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin, count))) as counts"),
            F.expr("sum(count) as total"),
        )
    )
    return histograms.withColumn(
        "bin", F.expr(f"explode(sequence(0, {HISTOGRAM_BINS - 1}))")
    ).selectExpr(
        *keys,
        "bin",
        f"bin / {HISTOGRAM_BINS} as bin_low",
        "coalesce(counts[bin], 0) as n",
        f"{HISTOGRAM_BINS} * n / total as density",
    )
