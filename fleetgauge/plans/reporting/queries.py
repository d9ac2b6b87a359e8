"""Entry points for full report runs and individual dashboard panels.

Entry points that write output take an ``output_dir``, which defaults to a new directory in shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.calendar import ALL_DATES, DateRange, collect_distinct_dates
from fleetgauge.functions.measures import measures
from fleetgauge.operators.stability import baseline_days
from fleetgauge.plans.drift.numeric import compute_column_drift
from fleetgauge.plans.ingest.labels import with_deciding_review
from fleetgauge.plans.metrics import reports, rollups
from fleetgauge.plans.metrics.grouping import LATENCY_PERCENTS, rollup
from fleetgauge.plans.reporting import full_report, nightly, panels
from fleetgauge.plans.reporting.dashboard_cubes import DashboardCubes
from fleetgauge.plans.reporting.publishing import PublishingRun
from fleetgauge.session import run_concurrently
from fleetgauge.settings import DRIFT_SAMPLE_PER_DAY, EVAL_SAMPLE_SIZE
from fleetgauge.sources.files import join_path
from fleetgauge.sources.scratch import checkpoint, new_scratch_path
from fleetgauge.sources.tables import empty_dataframe, read_table
from fleetgauge.sources.trace_store import (
    ensure_store_folder,
    summarize_layout,
    read_traces,
    list_trace_files,
)


def full_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    eval_sample: int = EVAL_SAMPLE_SIZE,
    drift_per_day: int = DRIFT_SAMPLE_PER_DAY,
) -> DataFrame:
    """Write the metrics, drift, detector and scorecard reports, and return the headline metrics.

    If there are too few labels to train a detector, raises ``TooFewLabelsError`` after writing the other reports.
    """
    report_folder = join_path(
        output_dir or new_scratch_path(spark, "full-report"), "reports"
    )
    traces = read_traces(spark, ensure_store_folder(spark, data_dir))
    hedge_terms = read_table(spark, data_dir, "hedge_terms")
    if label_error := full_report.publish_report(
        traces, hedge_terms, report_folder, eval_sample, drift_per_day
    ):
        raise label_error
    return full_report.read_headline_metrics(spark, report_folder)


def land_report_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Build dashboard tables from raw deliveries, resuming where a previous run stopped.

    If ``stage`` is given (land, report or publish), run only that stage. Returns the daily dashboard
    table, which is empty until the publish stage is complete.
    """
    run = PublishingRun(
        spark, data_dir, output_dir or new_scratch_path(spark, "publishing")
    )
    if stage:
        run.run_stage(stage)
    else:
        run.resume()
    if not run.has_finished("publish"):
        return empty_dataframe(spark, panels.DAILY.schema)
    return panels.DAILY.read(spark, run.panel_folder).orderBy("date")


def tiered_store_nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hot_days: int = nightly.HOT_DAYS,
) -> DataFrame:
    """Merge deliveries and reviews into both tiers, archive, report, and return each trace with its tier."""
    store = nightly.run_nightly(
        spark, data_dir, output_dir or new_scratch_path(spark, "nightly"), hot_days
    )
    return with_deciding_review(store.read_with_tier(), store).select(
        "trace_id",
        "date",
        "tier",
        "status",
        "total_tokens",
        "cost_usd",
        "is_hallucination",
        "review_id",
    )


def dashboards_from_cubes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: DateRange = ALL_DATES,
) -> DataFrame:
    """Refresh the dashboard cubes, then publish the panels for ``period`` using only the cubes."""
    folder = output_dir or new_scratch_path(spark, "dashboards")
    cubes = DashboardCubes(spark, join_path(folder, "dashboard_cubes"))
    cubes.refresh(data_dir)
    return cubes.publish(join_path(folder, "dashboards"), period)


def dashboard_tiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the overview report and build the ten formatted dashboard tiles from it."""
    folder = output_dir or new_scratch_path(spark, "tiles")
    traces = read_traces(spark, data_dir)
    overview = reports.OVERVIEW_REPORT.publish(rollups.overview(traces), folder)
    tiles = panels.tiles(
        overview, summarize_layout(traces, list_trace_files(spark, data_dir))
    )
    return panels.TILES.publish(tiles, folder).drop("caption")


def model_spend_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend and token bar chart data for the models on the price list."""
    totals = (
        read_traces(spark, data_dir)
        .groupBy("model")
        .agg(*measures("cost_usd", "tokens"))
    )
    return panels.model_spend(totals, read_table(spark, data_dir, "fleet_models"))


def latency_band_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily latency bands with the watched models' p99 and a cutover flag."""
    traces = read_traces(spark, data_dir)
    by_day, watched_by_day, days = run_concurrently(
        spark,
        lambda: rollup(traces, ["date"], list(LATENCY_PERCENTS)),
        lambda: rollups.watched_by_day(
            traces, read_table(spark, data_dir, "fleet_models")
        ),
        lambda: collect_distinct_dates(traces),
    )
    return panels.latency_bands(by_day, watched_by_day, panels.get_cutover_day(days))


def drift_timeline_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily drift in completion tokens, with PSI bands and first-alert and cutover flags."""
    traces = read_traces(spark, data_dir)
    days = collect_distinct_dates(traces)
    timeline = checkpoint(
        compute_column_drift(traces, "completion_tokens", baseline_days(days))
    )
    return panels.with_drift_bands(timeline, panels.get_cutover_day(days))
