"""Report file definitions and I/O for the rollups and the scorecard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.joins import union_by_name
from fleetgauge.plans.metrics import rollups
from fleetgauge.session import run_concurrently, timed
from fleetgauge.sources.reports import Report

_LATENCY_COLUMNS_DDL = "p50_ms double, p90_ms double, p99_ms double"
_RATE_COLUMNS_DDL = "error_rate double, timeout_rate double, halluc_rate double"

OVERVIEW_REPORT = Report(
    "overview.json",
    "total_traces bigint, total_tokens bigint, total_cost double, avg_latency double, "
    f"p50_latency double, p99_latency double, {_RATE_COLUMNS_DDL}, tenants bigint, models bigint",
)
BY_MODEL_REPORT = Report(
    "by_model.csv",
    f"model string, traces bigint, tokens bigint, cost_usd double, cost_per_1k_traces double, {_LATENCY_COLUMNS_DDL}, {_RATE_COLUMNS_DDL}",
)
BY_DAY_REPORT = Report(
    "by_day.csv",
    f"date date, traces bigint, cost_usd double, tokens bigint, {_LATENCY_COLUMNS_DDL}, {_RATE_COLUMNS_DDL}",
)
BY_TENANT_REPORT = Report(
    "by_tenant.csv",
    "tenant string, traces bigint, cost_usd double, tokens bigint, p99_ms double, halluc_rate double",
)
BY_MODEL_DAY_REPORT = Report(
    "by_model_day.csv",
    f"date date, model string, traces bigint, {_LATENCY_COLUMNS_DDL}",
)
THROUGHPUT_REPORT = Report(
    "throughput.csv", "median_rpm double, p95_rpm double, peak_rpm bigint"
)
SCORECARD_REPORT = Report(
    "scorecard.csv", f"{BY_MODEL_REPORT.columns}, quality_score double, grade string"
)
FLEET_REPORT = Report(
    "fleet.json",
    "total_traces bigint, total_cost_usd double, weighted_quality double, weighted_halluc_rate double, "
    "best_model string, worst_model string",
)

ROLLUP_REPORTS = (
    OVERVIEW_REPORT,
    BY_MODEL_REPORT,
    BY_DAY_REPORT,
    BY_TENANT_REPORT,
    BY_MODEL_DAY_REPORT,
    THROUGHPUT_REPORT,
)


def publish_rollups(traces: DataFrame, folder: str) -> dict[str, float]:
    """Compute the six rollups, write them to ``folder`` and return the elapsed seconds per report.

    All rollups except throughput share the same scans, so the scan time is split evenly among them.
    """
    rollup_dfs, scan_seconds = timed(rollups.all_rollups, traces)
    write_tasks = (
        partial(timed, report.publish, rollup_dfs[report.name], folder)
        for report in ROLLUP_REPORTS
    )
    return {
        report.name: write_seconds
        + (
            0
            if report is THROUGHPUT_REPORT
            else scan_seconds / (len(ROLLUP_REPORTS) - 1)
        )
        for report, (_, write_seconds) in zip(
            ROLLUP_REPORTS, run_concurrently(traces.sparkSession, *write_tasks)
        )
    }


def read_common_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the measures common to the published overview, model, day and tenant reports."""
    alias_to_measure = {
        alias: measure for measure, alias in rollups.OVERVIEW_COLUMN_ALIASES.items()
    }
    report_slices = {
        "overview": (
            OVERVIEW_REPORT.read(spark, folder).withColumnsRenamed(alias_to_measure),
            "null",
        ),
        "by_model": (BY_MODEL_REPORT.read(spark, folder), "model"),
        "by_day": (BY_DAY_REPORT.read(spark, folder), "date"),
        "by_tenant": (BY_TENANT_REPORT.read(spark, folder), "tenant"),
    }
    common_measures = ("traces", "tokens", "cost_usd", "p99_ms", "halluc_rate")
    return union_by_name(
        [
            df.selectExpr(
                f"'{name}' as report", f"string({key}) as slice_name", *common_measures
            )
            for name, (df, key) in report_slices.items()
        ]
    )
