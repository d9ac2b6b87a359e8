"""Ranking metrics for binary labels: threshold curve, ROC-AUC, average precision and best F1.

Metrics are exact over all distinct scores, and each group's curve is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.confusion import confusion_rates
from fleetgauge.functions.literals import double_array
from fleetgauge.operators.joins import join_group_values
from fleetgauge.operators.running import with_running_totals, with_bucket_index

COARSE_CUTS = 1_000

_LABEL_COUNTS = ("count_if(label) as positives", "count_if(not label) as negatives")


def count_labels_by_score(examples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and ``score``, from a boolean ``label``."""
    return examples.groupBy(*by, "score").agg(*map(F.expr, _LABEL_COUNTS))


def count_labels_by_score_bin(
    examples: DataFrame, by: Sequence[str], num_quantiles: int = COARSE_CUTS
) -> DataFrame:
    """Count labels like :func:`count_labels_by_score`, in at most ``2 * num_quantiles + 3`` bins per group.

    Each bin is represented by its lowest score. Bin edges are quantiles of the positives' scores, and
    every edge gets its own bin. A bin therefore holds either one tied score or a small fraction of the
    positives, which bounds the error of every metric regardless of class imbalance. Scans ``examples`` twice.
    """
    probabilities = double_array(i / num_quantiles for i in range(num_quantiles + 1))
    quantiles = F.array_distinct(
        F.percentile_approx("score", probabilities, 4 * num_quantiles)
    )
    edges_df = examples.filter("label").groupBy(*by).agg(quantiles.alias("cuts"))
    binned_df = join_group_values(
        examples, edges_df, by, row_weight=num_quantiles // 10
    )
    binned_df = with_bucket_index(
        binned_df, "cell", F.col("score"), F.col("cuts"), num_quantiles + 1
    )
    bins = binned_df.groupBy(
        *by, "cell", F.expr("score = get(cuts, cell - 1) as on_cut")
    )
    return bins.agg(F.expr("min(score) as score"), *map(F.expr, _LABEL_COUNTS)).drop(
        "cell", "on_cut"
    )


def threshold_curve(label_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and rates for ``score >= threshold`` at each score of :func:`count_labels_by_score`."""
    return (
        with_running_totals(
            label_counts, by, F.expr("-score"), ["positives", "negatives"]
        )
        .selectExpr(
            *by,
            "score as threshold",
            "positives",
            "negatives",
            "running_positives as tp",
            "running_negatives as fp",
            "total_positives - running_positives as fn",
            "total_negatives - running_negatives as tn",
        )
        .withColumns(confusion_rates())
    )


def summarise_curve(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with its size, ranking metrics and best operating point.

    ``roc_auc`` gives ties half credit and ``avg_precision`` is not interpolated; both are null unless
    both classes occur. ``threshold`` is the lowest score that maximises F1, and the confusion counts
    and rates are reported at that threshold.
    """
    aggregated_df = curve.groupBy(*by).agg(
        F.expr("coalesce(sum(positives + negatives), 0) as n"),
        F.expr("coalesce(sum(positives), 0) as positives"),
        F.expr("sum(negatives * (tp - positives / 2)) as pairs_won"),
        F.expr("sum(positives * precision) as precision_sum"),
        F.expr(
            "max_by(struct(threshold, tp, fp, fn, tn, precision, recall, f1), struct(f1, -threshold)) as best"
        ),
    )
    return aggregated_df.selectExpr(
        *by,
        "n",
        "positives",
        "try_divide(positives, n) as prevalence",
        "try_divide(pairs_won, double(positives) * (n - positives)) as roc_auc",
        "if(positives < n, try_divide(precision_sum, positives), null) as avg_precision",
        "best.*",
    )


def ranking_metrics(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the :func:`summarise_curve` metrics from rows with a non-null ``score`` and ``label``."""
    return summarise_curve(threshold_curve(count_labels_by_score(examples, by), by), by)


def precision_recall_points(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the precision-recall curve: one point per threshold, plus an endpoint with no predicted positives."""
    points = curve.selectExpr(
        *by, "threshold", "tp", "fp", "precision", "try_divide(tp, tp + fn) as recall"
    )
    max_threshold_df = curve.filter("tp = positives and fp = negatives")
    return points.union(
        max_threshold_df.selectExpr(*by, "double(null)", "0L", "0L", "1D", "0D")
    )
