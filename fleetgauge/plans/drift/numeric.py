"""Drift in the traces' numeric metrics and topic distribution. Rows are not deduplicated."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import collect_distinct_dates
from fleetgauge.functions.divergence import (
    SHARE_FLOOR,
    alert_flags,
    floored_share,
    kl_part,
    psi_part,
)
from fleetgauge.operators import stability
from fleetgauge.operators.joins import join_group_values
from fleetgauge.settings import BASELINE_FRACTION
from fleetgauge.sources.reports import Report
from fleetgauge.sources.scratch import checkpoint

METRICS = ("latency_ms", "prompt_tokens", "completion_tokens", "n_tool_calls")

ALERTS_REPORT = Report(
    "metric_alerts.json",
    "metric string, last_baseline_day date, first_alert_day date, first_alert_psi double, "
    "n_alert_days bigint, n_watch_days bigint, alert_days array<date>",
)


def get_baseline_days(
    traces: DataFrame, fraction: float = BASELINE_FRACTION
) -> list[date]:
    """Select the baseline days from the distinct dates in ``traces``."""
    return stability.baseline_days(collect_distinct_dates(traces), fraction)


def unpivot_metrics(traces: DataFrame) -> DataFrame:
    """Unpivot the numeric metrics to long format: ``date``, ``metric`` and ``value``."""
    as_doubles = traces.selectExpr(
        "date", *(f"double({name}) as {name}" for name in METRICS)
    )
    return as_doubles.unpivot("date", list(METRICS), "metric", "value")


def build_metric_profiles(traces: DataFrame, baseline: Sequence[date]) -> DataFrame:
    """Compute each metric's decile edges and bin shares on the baseline days."""
    return stability.baseline_profile(
        unpivot_metrics(traces.filter(stability.in_baseline(baseline))), ["metric"]
    )


def compute_decile_edges(traces: DataFrame, baseline: Sequence[date]) -> DataFrame:
    """Return the nine inner bin edges of each metric, one row per edge."""
    edges = build_metric_profiles(traces, baseline).selectExpr(
        "metric", "baseline_n", "posexplode(edges)"
    )
    return edges.selectExpr(
        "metric", "pos + 1 as decile", "baseline_n as n", "col as edge"
    )


def compute_bin_shares(traces: DataFrame, baseline: Sequence[date]) -> DataFrame:
    """Compute the daily share, baseline share and PSI contribution per metric, day and bin."""
    daily = stability.daily_bins(
        unpivot_metrics(traces), build_metric_profiles(traces, baseline), ["metric"]
    )
    bins = daily.selectExpr(
        "*", "posexplode(baseline_shares) as (bin, baseline_share)"
    ).selectExpr(
        "metric",
        "date",
        "bin",
        "counts[bin] as n",
        "day_shares[bin] as day_share",
        "baseline_share",
    )
    return bins.withColumn(
        "psi_part", psi_part(F.col("day_share"), F.col("baseline_share"))
    )


def metric_alerts(traces: DataFrame, baseline: Sequence[date]) -> DataFrame:
    """Summarise the baseline end date, alert days and watch days for each metric with baseline values."""
    timeline = stability.drift_timeline(
        unpivot_metrics(traces), build_metric_profiles(traces, baseline), ["metric"]
    )
    summary = stability.alert_summary(timeline.filter("psi is not null"), ["metric"])
    last_baseline_day = (
        F.lit(max(baseline, default=None)).cast("date").alias("last_baseline_day")
    )
    return summary.select("metric", last_baseline_day, *summary.columns[1:])


def compute_column_drift(
    df: DataFrame, column: str, baseline: Sequence[date], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the daily drift of a numeric column; with ``by``, each group uses its own baseline values."""
    values = df.selectExpr(*by, "date", f"{column} as value")
    profile = stability.baseline_profile(
        values.filter(stability.in_baseline(baseline)), by
    )
    return stability.drift_timeline(values, profile, by)


def compute_topic_drift(
    traces: DataFrame, baseline_fraction: float = BASELINE_FRACTION
) -> DataFrame:
    """Compute the daily drift of the topic distribution, with one bin per topic, including null.

    To avoid a cross join of days and topics, start from the divergence of a day with every topic
    missing, then add a correction for each topic that is present.
    """
    topic_counts = checkpoint(traces.groupBy("date", "topic").count())
    baseline_counts = topic_counts.filter(
        stability.in_baseline(get_baseline_days(topic_counts, baseline_fraction))
    )
    baseline_size = baseline_counts.agg(F.sum("count")).scalar()
    profile = baseline_counts.groupBy("topic").agg(F.sum("count").alias("count"))
    profile = profile.select(
        "topic", floored_share(F.col("count"), baseline_size).alias("expected")
    )

    daily_totals = topic_counts.groupBy("date").agg(F.expr("sum(count) as n"))
    shares = join_group_values(
        join_group_values(topic_counts, daily_totals, ["date"]), profile, ["topic"]
    ).fillna({"expected": SHARE_FLOOR})
    actual = floored_share(F.col("count"), F.col("n"))
    floor = F.lit(SHARE_FLOOR)
    expected = F.col("expected")
    divergence_fns = {"psi": psi_part, "kl": kl_part}
    corrections = shares.groupBy("date", "n").agg(
        *(
            F.sum(fn(actual, expected) - fn(floor, expected)).alias(name)
            for name, fn in divergence_fns.items()
        )
    )
    empty_day_drift = profile.agg(
        *(F.sum(fn(floor, expected)).alias(name) for name, fn in divergence_fns.items())
    ).first()
    daily_drift = corrections.withColumns(
        {
            "psi": F.greatest(F.col("psi") + empty_day_drift.psi, F.lit(0.0)),
            "kl": F.col("kl") + empty_day_drift.kl,
        }
    )
    return daily_drift.withColumns(alert_flags(F.col("psi")))
