"""Daily response drift using fixed-size hashed term features, over all responses or a daily sample."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.divergence import PSI_ALERT
from fleetgauge.operators import stability
from fleetgauge.operators.sampling import fixed_size_sample
from fleetgauge.operators.tfidf import (
    TfidfModel,
    count_terms,
    deduplicate_and_repartition,
)
from fleetgauge.plans.drift.numeric import get_baseline_days
from fleetgauge.plans.drift.text import MIN_TRACES, MONITOR_TOLERANCE
from fleetgauge.settings import (
    BASELINE_FRACTION,
    CUTOVER_DAY_INDEX,
    DRIFT_SAMPLE_PER_DAY,
    SEED,
)
from fleetgauge.sources.reports import Report
from fleetgauge.sources.scratch import checkpoint

TIMELINE_REPORT = Report(
    "drift_timeline.csv",
    "date date, n bigint, score_mean double, psi double, kl double, alert boolean, watch boolean",
)
SUMMARY_REPORT = Report(
    "drift_summary.json",
    "first_alert_day date, n_alert_days bigint, threshold double, baseline_days array<date>, cutover_day_index int",
)


@dataclass(frozen=True)
class DriftFit:
    """A TF-IDF model and bin profile fitted on the baseline days, with ``scores`` for all responses."""

    baseline: list[date]
    model: TfidfModel
    profile: DataFrame
    scores: DataFrame
    by: Sequence[str] = ()

    def timeline(self) -> DataFrame:
        """Compute drift against the baseline for every day, including the baseline days."""
        return stability.drift_timeline(self.scores, self.profile, self.by)


def get_distinct_responses(traces: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated trace responses, regardless of status."""
    return deduplicate_and_repartition(
        traces.select("trace_id", *by, "date", "response"), "trace_id", "response"
    )


def sample_responses_per_day(
    traces: DataFrame, per_day: int = DRIFT_SAMPLE_PER_DAY, seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to ``per_day`` responses from each day, regardless of status."""
    return fixed_size_sample(
        traces.select("trace_id", "date", "response"), per_day, seed, ["date"]
    )


def fit_sample(
    sample: DataFrame, baseline_fraction: float = BASELINE_FRACTION
) -> DriftFit:
    """Checkpoint the sample and fit on it, so that cost scales with the number of days, not traffic volume."""
    sample = checkpoint(sample)
    return fit_responses(sample, get_baseline_days(sample, baseline_fraction))


def fit_responses(
    responses: DataFrame, baseline: list[date], by: Sequence[str] = ()
) -> DriftFit:
    """Fit IDF weights, the leading component and bins on the baseline days, then score all responses.

    Expects deduplicated responses. With ``by``, groups share the weights and component but have separate bins.
    """
    baseline_terms = count_terms(
        responses.filter(stability.in_baseline(baseline)), "response", hashed=True
    )
    model = TfidfModel.fit_embedding(baseline_terms, tolerance=MONITOR_TOLERANCE)
    scores = checkpoint(score_responses(responses, model, by))
    profile = stability.baseline_profile(
        scores.filter(stability.in_baseline(baseline)), by
    )
    return DriftFit(baseline, model, profile, scores, by)


def score_responses(
    responses: DataFrame, model: TfidfModel, by: Sequence[str] = ()
) -> DataFrame:
    """Score deduplicated responses, returning the grouping keys, ``date`` and the score as ``value``."""
    return model.score(count_terms(responses, "response", hashed=True)).selectExpr(
        *by, "date", "score as value"
    )


def compute_drift_by_model(traces: DataFrame) -> DataFrame:
    """Compute each model's daily drift against its own baseline, using all of its responses.

    Models with no baseline traffic get no PSI. Act on an alert only where ``enough_traces``
    is true.
    """
    by = ["model"]
    fit = fit_responses(
        get_distinct_responses(traces, by), get_baseline_days(traces), by
    )
    return fit.timeline().withColumn("enough_traces", F.col("n") >= MIN_TRACES)


def publish_drift(
    fit: DriftFit, folder: str, cutover_day_index: int = CUTOVER_DAY_INDEX
) -> DataFrame:
    """Write the timeline and its summary to ``folder``; return the timeline as written."""
    timeline = TIMELINE_REPORT.publish(fit.timeline().orderBy("date"), folder)
    metadata = {
        "threshold": F.lit(PSI_ALERT),
        "baseline_days": F.lit(fit.baseline).cast("array<date>"),
        "cutover_day_index": F.lit(cutover_day_index),
    }
    SUMMARY_REPORT.publish(
        stability.alert_summary(timeline).withColumns(metadata), folder
    )
    return timeline
