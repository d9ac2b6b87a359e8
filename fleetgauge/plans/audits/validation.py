"""Pass/fail data quality checks for a trace table and its rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import with_date
from fleetgauge.functions.measures import measure_of_parts, measure_components, measures
from fleetgauge.functions.numeric import sum_or_zero
from fleetgauge.operators.joins import join_group_values, merge_by_group, union_by_name
from fleetgauge.operators.quantiles import exact_percentiles
from fleetgauge.plans.audits.findings import find_roster_mismatches, with_expected_cost
from fleetgauge.plans.metrics.grouping import DIMENSIONS, LATENCY_PERCENTS
from fleetgauge.session import run_concurrently
from fleetgauge.sources.reports import Report
from fleetgauge.sources.schemas import REQUIRED_TRACE_COLUMNS, require_columns
from fleetgauge.sources.scratch import checkpoint

# Maps each check name to the condition its observed value must satisfy.
TABLE_CHECKS = {
    "row_count": "> 0",
    "partitions": "> 0",
    "null_prompt": "= 0",
    "null_cost": "= 0",
    "repeated_ids": "= 0",
    "cost_formula": "= 0",
    "tenant_set": "= 0",
    "error_rate": "< 0.1",
    "timeout_rate": "< 0.05",
}
ROLLUP_CHECKS = {"percentiles_out_of_order": "= 0", "rollups_off_total": "= 0"}

ROLLUP_KEYS = {
    "overview": [],
    "by_model": ["model"],
    "by_day": ["date"],
    "by_tenant": ["tenant"],
}

# Relative tolerance when comparing a rollup's summed cost with the fleet total.
TOTAL_TOLERANCE = 1e-6

_CHECK_SCHEMA = "check_name string, observed double, passed boolean"
TABLE_REPORT = Report("table_checks.csv", _CHECK_SCHEMA)
ROLLUP_REPORT = Report("rollup_checks.csv", _CHECK_SCHEMA)


def validate_dataset(
    traces: DataFrame, fleet_models: DataFrame, tenant_roster: DataFrame, folder: str
) -> DataFrame:
    """Run all checks, write both reports to ``folder`` and return the union of their rows.

    Missing required columns raise an error. Any other failed check is recorded as a report
    row instead of raising, so one failure never masks another.
    """
    require_columns(traces, [*REQUIRED_TRACE_COLUMNS, "is_error", "is_timeout"])
    traces_with_date = with_date(traces)
    reports = run_concurrently(
        traces.sparkSession,
        lambda: TABLE_REPORT.publish(
            table_checks(traces_with_date, fleet_models, tenant_roster), folder
        ),
        lambda: ROLLUP_REPORT.publish(rollup_checks(traces_with_date), folder),
    )
    return union_by_name(reports)


def table_checks(
    traces: DataFrame, fleet_models: DataFrame, tenant_roster: DataFrame
) -> DataFrame:
    """Check completeness, id uniqueness, pricing, roster consistency and failure rates over all rows."""
    partial_aggregates = checkpoint(
        with_expected_cost(traces, fleet_models)
        .groupBy("date", "tenant")
        .agg(
            F.expr("count(*) as row_count"),
            F.expr("count_if(prompt is null) as null_prompt"),
            F.expr("count_if(cost_usd is null) as null_cost"),
            F.expr("count_if(not agrees) as cost_formula"),
            *measures("cost_usd"),
            *measure_components("error_rate", "timeout_rate"),
        )
    )
    totals = partial_aggregates.agg(
        *(sum_or_zero(name).alias(name) for name in partial_aggregates.columns[2:])
    )
    table_metrics = totals.select(
        "*", measure_of_parts("error_rate"), measure_of_parts("timeout_rate")
    )
    partition_count = partial_aggregates.selectExpr(
        "count(distinct date) as partitions"
    )
    duplicate_count = traces.selectExpr(
        "count(*) - count(distinct trace_id) as repeated_ids"
    )
    roster_mismatch_count = find_roster_mismatches(
        partial_aggregates, tenant_roster
    ).selectExpr("count(tenant) as tenant_set")
    return _as_check_rows(
        merge_by_group(
            [table_metrics, partition_count, duplicate_count, roster_mismatch_count]
        ),
        TABLE_CHECKS,
    )


def rollup_checks(traces: DataFrame) -> DataFrame:
    """Check that each model's latency percentiles are non-decreasing and that the rollups sum to the fleet totals."""
    percentiles = exact_percentiles(traces, "latency_ms", ["model"], LATENCY_PERCENTS)
    out_of_order_count = percentiles.selectExpr(
        "count_if(p50_ms > p90_ms or p90_ms > p99_ms) as percentiles_out_of_order"
    )
    mismatch_count = reconcile_rollups(traces).selectExpr(
        "count_if(not agrees) as rollups_off_total"
    )
    return _as_check_rows(
        merge_by_group([out_of_order_count, mismatch_count]), ROLLUP_CHECKS
    )


def reconcile_rollups(traces: DataFrame) -> DataFrame:
    """Sum each rollup over its groups and compare the result with the overview totals, using a single scan."""
    measure_names = ("traces", "tokens", "cost_usd")
    partial_aggregates = checkpoint(
        traces.groupBy(*DIMENSIONS).agg(*measures(*measure_names))
    )
    per_rollup_totals = [
        partial_aggregates.groupBy(*keys)
        .agg(*(F.sum(measure).alias(measure) for measure in measure_names))
        .agg(
            F.expr("count(*) as n_groups"),
            *(sum_or_zero(measure).alias(measure) for measure in measure_names),
        )
        .withColumn("rollup_name", F.lit(name))
        for name, keys in ROLLUP_KEYS.items()
    ]
    totals = checkpoint(union_by_name(per_rollup_totals))
    fleet_totals = totals.filter("rollup_name = 'overview'").selectExpr(
        *(f"{name} as fleet_{name}" for name in measure_names)
    )
    totals_match_expr = (
        "traces = fleet_traces and tokens = fleet_tokens "
        f"and abs(cost_usd - fleet_cost_usd) <= {TOTAL_TOLERANCE}D * abs(fleet_cost_usd) as agrees"
    )
    return join_group_values(totals, fleet_totals, []).selectExpr(
        "rollup_name", "n_groups", *measure_names, totals_match_expr
    )


def _as_check_rows(observations: DataFrame, checks: dict[str, str]) -> DataFrame:
    struct_exprs = (
        f"struct('{name}' as check_name, double({name}) as observed, coalesce({name} {condition}, false) as passed)"
        for name, condition in checks.items()
    )
    return observations.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
