"""Entry points for hallucination detection on a data directory.

Entry points that write output take an ``output_dir``, which defaults to a new directory in shared scratch space.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.sampling import stratified_holdout
from fleetgauge.plans.detection import features, releases, scorers, signals, training
from fleetgauge.settings import EVAL_SAMPLE_SIZE, SEED, TEST_FRACTION
from fleetgauge.sources.scratch import checkpoint, new_scratch_path
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.trace_store import read_traces


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each labelled trace to the train or test set, preserving the label ratio."""
    labels = (
        features.labelled(read_traces(spark, data_dir))
        .select("trace_id", "label")
        .distinct()
    )
    return stratified_holdout(
        checkpoint(labels), test_fraction, seed
    ).withColumnRenamed("label", "is_hallucination")


def detector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six detector features for each trace."""
    return features.build_features(*_read_traces_and_hedge_terms(spark, data_dir))


def groundedness_by_model_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response groundedness and hedging metrics per model and day."""
    return signals.compute_daily_groundedness(
        *_read_traces_and_hedge_terms(spark, data_dir)
    )


def sampled_groundedness_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's groundedness before and after the cutover from fixed-size samples."""
    return signals.compute_sampled_groundedness(read_traces(spark, data_dir))


def hedge_term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hedge term's frequency and its lift in hallucination rate."""
    return signals.compute_hedge_term_usage(
        read_traces(spark, data_dir), read_table(spark, data_dir, "hedge_terms")
    )


def heuristic_detector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the heuristic detector, which uses only groundedness and hedging."""
    return signals.evaluate_heuristic(*_read_traces_and_hedge_terms(spark, data_dir))


def random_scorer_baseline(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Evaluate a random scorer as the baseline that any detector must beat."""
    return signals.evaluate_random_baseline(read_traces(spark, data_dir), seed)


def detector_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the classifier on all labelled traces, and save its scaling parameters and coefficients."""
    return training.train_detector(
        *_read_traces_and_hedge_terms(spark, data_dir),
        output_dir or new_scratch_path(spark, "detector")
    )


def detector_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out trace's predicted probability for error analysis."""
    return training.score_holdout(*_read_traces_and_hedge_terms(spark, data_dir))


def score_unlabelled_traces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the labelled traces and save a predicted probability for each successful, unlabelled trace."""
    output_path = output_dir or new_scratch_path(spark, "unlabelled-scores")
    traces, hedge_terms = _read_traces_and_hedge_terms(spark, data_dir)
    training.train_detector(traces, hedge_terms, output_path)
    return training.score_unlabelled(traces, hedge_terms, output_path).drop("date")


def weekly_detector_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each week, train and save a detector on all earlier labels, then evaluate it on that week."""
    output_path = output_dir or new_scratch_path(spark, "weekly-detectors")
    return training.run_weekly_backtest(
        *_read_traces_and_hedge_terms(spark, data_dir), output_path
    )


def detector_release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector release on all labelled traces."""
    examples = features.build_labelled_features(
        *_read_traces_and_hedge_terms(spark, data_dir)
    )
    return releases.compare_releases(
        examples, releases.read_releases(spark, data_dir)
    ).drop("avg_precision")


def scorer_pr_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each external scorer's full precision-recall curve and write it as CSV."""
    return scorers.PR_CURVES_REPORT.publish(
        scorers.curves(_read_labelled_scores(spark, data_dir)),
        output_dir or new_scratch_path(spark, "curves"),
    )


def scorer_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1 for each external scorer."""
    return scorers.find_best_operating_points(_read_labelled_scores(spark, data_dir))


def scorer_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external scorer's exact ROC-AUC, average precision and lift over chance."""
    return scorers.compute_lift_over_chance(_read_labelled_scores(spark, data_dir))


def scorer_metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each external scorer by model and regime to find slices where it ranks poorly."""
    slice_columns = ["model", "regime"]
    return scorers.compute_metrics_by_slice(
        _read_labelled_scores(spark, data_dir, slice_columns), slice_columns
    )


def threshold_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how each scorer's threshold, tuned before the cutover, performs after it."""
    return scorers.evaluate_threshold_transfer(
        _read_labelled_scores(spark, data_dir, ["regime"]),
        "regime",
        tuned_on="baseline",
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each external scorer's ranking metrics, for score logs too large to sort."""
    return scorers.estimate_ranking_metrics(_read_labelled_scores(spark, data_dir))


def score_histogram_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external scorer's score histograms for grounded and hallucinated responses."""
    return scorers.compute_score_histograms(_read_labelled_scores(spark, data_dir))


def _read_traces_and_hedge_terms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_traces(spark, data_dir), read_table(spark, data_dir, "hedge_terms")


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> DataFrame:
    return scorers.join_scores_with_labels(
        read_table(spark, data_dir, "score_log"), read_traces(spark, data_dir), carry
    )
