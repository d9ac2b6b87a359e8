"""Full report job: write 14 files of rollup, drift, detector and scorecard reports from one trace table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.literals import create_literal_df
from fleetgauge.functions.measures import RATES
from fleetgauge.operators.joins import merge_by_group
from fleetgauge.plans.detection import evaluation
from fleetgauge.plans.drift import monitor
from fleetgauge.plans.drift.numeric import get_baseline_days
from fleetgauge.plans.metrics import reports, scorecard
from fleetgauge.session import run_concurrently, timed
from fleetgauge.settings import DRIFT_SAMPLE_PER_DAY, EVAL_SAMPLE_SIZE
from fleetgauge.sources.reports import Report
from fleetgauge.sources.scratch import checkpoint

TIMINGS_REPORT = Report("query_timings.json", "stage string, elapsed_ms double")

logger = logging.getLogger(__name__)


def publish_report(
    traces: DataFrame,
    hedge_terms: DataFrame,
    folder: str,
    eval_sample: int = EVAL_SAMPLE_SIZE,
    drift_per_day: int = DRIFT_SAMPLE_PER_DAY,
) -> evaluation.TooFewLabelsError | None:
    """Write all reports to ``folder``, overwriting any previous output.

    If there are too few labels, as in a new store, the detector reports are empty and the rest are
    written as usual. The error is returned so the caller can raise or ignore it. Independent stages
    run concurrently, so their timings overlap.
    """
    spark = traces.sparkSession

    def run_drift() -> dict[str, float]:
        sample, sample_seconds = timed(
            lambda: checkpoint(monitor.sample_responses_per_day(traces, drift_per_day))
        )
        return {
            "drift_sample": sample_seconds,
            "drift_timeline": timed(_publish_drift, sample, folder)[1],
        }

    def run_detector() -> tuple[evaluation.TooFewLabelsError | None, dict[str, float]]:
        examples, sample_seconds = timed(
            evaluation.sampled_examples, traces, hedge_terms, eval_sample
        )
        label_error, fit_seconds = timed(_publish_detector, examples, folder)
        return label_error, {"eval_sample": sample_seconds, "detector": fit_seconds}

    durations, drift_durations, (label_error, detector_durations) = run_concurrently(
        spark, lambda: reports.publish_rollups(traces, folder), run_drift, run_detector
    )
    durations |= (
        drift_durations
        | detector_durations
        | {"scorecard": timed(_publish_scorecard, spark, folder)[1]}
    )
    timings = [
        {"stage": stage, "elapsed_ms": 1000 * seconds}
        for stage, seconds in durations.items()
    ]
    TIMINGS_REPORT.publish(
        create_literal_df(spark, timings, TIMINGS_REPORT.schema), folder
    )
    return label_error


def read_headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key metrics from the reports in ``folder`` as a single row."""
    overview = reports.OVERVIEW_REPORT.read(spark, folder).selectExpr(
        "total_traces",
        "total_tokens",
        "total_cost",
        "p50_latency as p50_ms",
        "p99_latency as p99_ms",
        *RATES
    )
    return merge_by_group(
        [
            overview,
            reports.THROUGHPUT_REPORT.read(spark, folder).select("peak_rpm"),
            monitor.SUMMARY_REPORT.read(spark, folder).select(
                "first_alert_day", "n_alert_days"
            ),
            evaluation.headline(evaluation.METRICS.read(spark, folder)).drop(
                "heuristic_auc"
            ),
            reports.FLEET_REPORT.read(spark, folder).select(
                "weighted_quality", "best_model", "worst_model"
            ),
        ]
    )


def _publish_drift(sample: DataFrame, folder: str) -> None:
    monitor.publish_drift(
        monitor.fit_responses(sample, get_baseline_days(sample)), folder
    )


def _publish_detector(
    examples: DataFrame, folder: str
) -> evaluation.TooFewLabelsError | None:
    try:
        evaluation.publish_evaluation(*evaluation.fit_on_examples(examples), folder)
    except evaluation.TooFewLabelsError as label_error:
        logger.warning("The detector reports stay empty: %s", label_error)
        evaluation.publish_no_evaluation(examples.sparkSession, folder)
        return label_error
    return None


def _publish_scorecard(spark: SparkSession, folder: str) -> None:
    """Publish the scorecard from the saved per-model rollup to avoid rescanning the traces."""
    scores = reports.SCORECARD_REPORT.publish(
        scorecard.scorecard(reports.BY_MODEL_REPORT.read(spark, folder)), folder
    )
    reports.FLEET_REPORT.publish(scorecard.fleet_quality(scores), folder)
