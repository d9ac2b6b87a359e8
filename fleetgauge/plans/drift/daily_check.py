"""Scheduled response drift check: fit a baseline once, then update the timeline incrementally by whole days.

Refitting on every run would scan the full history, and the baseline window would grow until it included
drifted days. Instead, the baseline stays fixed until it is overwritten, as happens on retraining.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.calendar import collect_distinct_dates
from fleetgauge.operators import stability
from fleetgauge.operators.tfidf import TfidfModel
from fleetgauge.plans.drift import monitor
from fleetgauge.settings import BASELINE_FRACTION
from fleetgauge.sources import files
from fleetgauge.sources.day_table import date_partition_filter
from fleetgauge.sources.derived import refresh_by_day
from fleetgauge.sources.files import join_path
from fleetgauge.sources.tables import empty_dataframe
from fleetgauge.sources.trace_store import read_traces

_BASELINE_DIR = "drift_baseline"
_PROFILE_DIR = "profile"
_LAST_DAY = "_LAST_DAY"

logger = logging.getLogger(__name__)


def check_changed_days(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    baseline_fraction: float = BASELINE_FRACTION,
) -> DataFrame:
    """Compute drift for new and changed days against the baseline in ``folder``; return the full timeline.

    The baseline is fitted on the first run with data after the baseline window. Until then its last day
    may be incomplete, so the result is empty. Each row records the ``baseline_end`` it was measured against.
    """
    schema = StructType.fromDDL(f"{monitor.TIMELINE_REPORT.columns}, baseline_end date")
    if not read_baseline_end_date(spark, folder):
        traces = read_traces(spark, data_dir)
        days = collect_distinct_dates(traces)
        baseline = stability.baseline_days(days, baseline_fraction)
        if baseline == days:
            logger.warning(
                "Nothing is measured yet: all %d days of traffic belong to the baseline",
                len(days),
            )
            return empty_dataframe(spark, schema)
        save_baseline(traces, baseline, folder)
    compute_drift = partial(against_saved_baseline, folder=folder)
    return refresh_by_day(
        spark, data_dir, join_path(folder, "daily_drift"), schema, compute_drift
    )


def save_baseline(traces: DataFrame, baseline: list[date], folder: str) -> None:
    """Fit and save a TF-IDF model and bins for the baseline days. An interrupted write leaves no valid baseline."""
    spark = traces.sparkSession
    path = join_path(folder, _BASELINE_DIR)
    fit = monitor.fit_responses(
        monitor.get_distinct_responses(traces.filter(date_partition_filter(baseline))),
        baseline,
    )
    files.write_marker(spark, join_path(path, _LAST_DAY))
    fit.model.save(path)
    fit.profile.write.parquet(join_path(path, _PROFILE_DIR), "overwrite")
    files.write_marker(spark, join_path(path, _LAST_DAY), fit.baseline[-1].isoformat())


def read_baseline_end_date(spark: SparkSession, folder: str) -> date | None:
    """Return the last day of the baseline saved in ``folder``, or None if there is no baseline."""
    last_day = files.read_marker(spark, join_path(folder, _BASELINE_DIR, _LAST_DAY))
    return date.fromisoformat(last_day) if last_day else None


def against_saved_baseline(traces: DataFrame, folder: str) -> DataFrame:
    """Compute the drift timeline of deduplicated traces using the TF-IDF model and bins saved in ``folder``."""
    spark = traces.sparkSession
    path = join_path(folder, _BASELINE_DIR)
    scores = monitor.score_responses(
        monitor.get_distinct_responses(traces), TfidfModel.load(spark, path)
    )
    timeline = stability.drift_timeline(
        scores, spark.read.parquet(join_path(path, _PROFILE_DIR))
    )
    return timeline.withColumn(
        "baseline_end", F.lit(read_baseline_end_date(spark, folder))
    )
