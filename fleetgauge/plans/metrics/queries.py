"""Entry points for computing operational metrics from a data directory.

Queries that write output accept an ``output_dir``, which defaults to a new directory in shared scratch space.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.calendar import ALL_DATES, DateRange
from fleetgauge.plans.metrics import (
    regimes,
    reports,
    rollups,
    scorecard,
    sketches,
    usage,
)
from fleetgauge.settings import CUTOVER_DATE
from fleetgauge.sources.derived import refresh_by_day
from fleetgauge.sources.files import join_path
from fleetgauge.sources.scratch import new_scratch_path
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.trace_store import ensure_store_folder, read_traces

# The week before the cutover and the week starting on the cutover date.
AROUND_CUTOVER = DateRange(
    CUTOVER_DATE - timedelta(days=7), CUTOVER_DATE + timedelta(days=6)
)


def fleet_overview(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Return fleet-wide volume, spend, latency and failure rates as a single row."""
    return rollups.overview(read_traces(spark, data_dir, period))


def metrics_by_model(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Return cost, latency and failure rates per model."""
    return rollups.BY_MODEL.of(read_traces(spark, data_dir, period))


def metrics_by_day(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Return volume, spend, latency and failure rates per day."""
    return rollups.BY_DAY.of(read_traces(spark, data_dir, period))


def tenant_chargeback(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Return total cost, tail latency and hallucination rate per tenant."""
    return rollups.BY_TENANT.of(read_traces(spark, data_dir, period))


def latency_by_model_day(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Return daily latency percentiles per model, for early detection of tail latency regressions."""
    return rollups.BY_MODEL_DAY.of(read_traces(spark, data_dir, period))


def throughput_summary(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Return fleet-wide median, p95 and peak requests per minute, excluding idle minutes."""
    return rollups.throughput(read_traces(spark, data_dir, period))


def tenant_throughput(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Return each tenant's median, p95 and peak requests per minute, for setting rate limits."""
    return rollups.compute_throughput_by(
        read_traces(spark, data_dir, period), ["tenant"]
    )


def date_range_model_metrics(
    spark: SparkSession, data_dir: str, period: DateRange = AROUND_CUTOVER
) -> DataFrame:
    """Return spend and latency per model over a date range, reading only the store's matching partitions."""
    return rollups.compute_model_activity(
        read_traces(spark, ensure_store_folder(spark, data_dir), period)
    )


def metrics_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six rollups as files, then read back and return their common measures."""
    report_dir = output_dir or new_scratch_path(spark, "metrics-report")
    reports.publish_rollups(read_traces(spark, data_dir), report_dir)
    return reports.read_common_measures(spark, report_dir)


def daily_rollup_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the exact daily fleet, model and tenant rollups, reading only new and changed days."""
    path = join_path(
        output_dir or new_scratch_path(spark, "daily-rollups"), "daily_rollups"
    )
    return refresh_by_day(
        spark, data_dir, path, usage.DAILY_ROLLUPS, usage.daily_rollups
    )


def regime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure and hallucination rates before and after the cutover."""
    return regimes.compute_rates_by_regime(read_traces(spark, data_dir))


def regime_tail_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's tail latency before and after the cutover and flag regressions."""
    return regimes.compute_tail_latency_by_regime(read_traces(spark, data_dir))


def topic_usage_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare topic distribution, completion length and tool use before and after the cutover."""
    return regimes.compute_topic_usage_by_regime(
        read_traces(spark, data_dir), read_table(spark, data_dir, "topic_catalog")
    )


def usage_cube(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Return usage and tail latency by day, model and tenant, including all subtotals."""
    return usage.build_usage_cube(read_traces(spark, data_dir, period))


def rolling_latency_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's tail latency over the trailing week with the latency SLO."""
    return usage.compute_rolling_latency(read_traces(spark, data_dir))


def top_users_by_spend(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Return each tenant's top ten users by spend."""
    return usage.get_top_users(read_traces(spark, data_dir, period))


def model_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade each model on groundedness, reliability and tail latency, and write the scorecard as CSV."""
    scorecard_df = scorecard.scorecard(
        rollups.BY_MODEL.of(read_traces(spark, data_dir))
    )
    return scorecard.sort_by_quality(
        reports.SCORECARD_REPORT.publish(
            scorecard_df, output_dir or new_scratch_path(spark, "scorecard")
        )
    )


def fleet_quality_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the fleet's traffic-weighted quality with its best and worst models, and write it as JSON."""
    scorecard_df = scorecard.scorecard(
        rollups.BY_MODEL.of(read_traces(spark, data_dir))
    )
    return reports.FLEET_REPORT.publish(
        scorecard.fleet_quality(scorecard_df),
        output_dir or new_scratch_path(spark, "fleet-quality"),
    )


def daily_model_scorecard(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Return each model's daily score and grade, along with its previous grade."""
    return scorecard.build_daily_scorecard(read_traces(spark, data_dir, period))


def approx_fleet_overview(
    spark: SparkSession, data_dir: str, period: DateRange = ALL_DATES
) -> DataFrame:
    """Compute fleet totals with approximate latency percentiles and distinct users in a single pass."""
    return sketches.estimate_overview(read_traces(spark, data_dir, period))


def mergeable_latency_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily latency sketches, then estimate weekly percentiles from the stored sketches alone."""
    base_dir = output_dir or new_scratch_path(spark, "latency-summaries")
    sketch_table = sketches.get_latency_sketch_table(
        spark, join_path(base_dir, "latency_summaries")
    )
    sketch_table.write(
        sketches.build_daily_latency_sketches(read_traces(spark, data_dir))
    )
    return sketches.estimate_weekly_latency(sketch_table.read())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tenant's active users per day and over the trailing week."""
    return sketches.estimate_active_users(read_traces(spark, data_dir))
