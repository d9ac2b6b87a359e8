"""Audits for duplicates, cost mismatches, invalid derived columns, tenant roster mismatches and nulls."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import billing
from fleetgauge.functions.numeric import sum_or_zero
from fleetgauge.operators.joins import merge_by_group, union_by_name
from fleetgauge.operators.sampling import fixed_size_sample
from fleetgauge.plans.ingest.deliveries import with_prices
from fleetgauge.settings import CUTOVER_DATE, SEED
from fleetgauge.sources.schemas import REQUIRED_TRACE_COLUMNS

SPOT_CHECK_SIZE = 5_000


def find_duplicate_traces(traces: DataFrame) -> DataFrame:
    """Return traces stored more than once, with the extra cost added by their duplicates."""
    trace_counts = traces.groupBy("trace_id", "date", "tenant", "cost_usd").agg(
        F.expr("count(*) as copies")
    )
    return trace_counts.filter("copies > 1").selectExpr(
        "trace_id",
        "date",
        "tenant",
        "copies",
        "cost_usd * (copies - 1) as surplus_cost_usd",
    )


def with_expected_cost(traces: DataFrame, fleet_models: DataFrame) -> DataFrame:
    """Add prices, ``expected_cost_usd`` and an ``agrees`` flag for whether the billed cost matches it."""
    priced_traces = with_prices(traces, fleet_models).withColumn(
        "expected_cost_usd", billing.list_price_cost()
    )
    return priced_traces.withColumn(
        "agrees", billing.costs_match(F.col("cost_usd"), F.col("expected_cost_usd"))
    )


def find_cost_mismatches(traces: DataFrame, fleet_models: DataFrame) -> DataFrame:
    """Return traces whose billed cost differs from the list price or cannot be checked against it."""
    finding = F.expr("""
        case
            when price_in is null then 'unpriced_model'
            when prompt_tokens is null or completion_tokens is null then 'missing_tokens'
            when cost_usd is null then 'missing_cost'
            when not agrees then 'mismatch'
        end as finding
        """)
    audited_traces = with_expected_cost(traces, fleet_models).select(
        "trace_id", "model", finding, "cost_usd", "expected_cost_usd"
    )
    return audited_traces.filter("finding is not null").distinct()


def spot_check_costs(
    traces: DataFrame,
    fleet_models: DataFrame,
    sample_size: int = SPOT_CHECK_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a uniform sample of traces with their billed and list-price costs."""
    billing_columns = [
        "trace_id",
        "model",
        "prompt_tokens",
        "completion_tokens",
        "cost_usd",
    ]
    sample = fixed_size_sample(traces.select(billing_columns), sample_size, seed)
    return with_expected_cost(sample, fleet_models).select(
        *billing_columns, "expected_cost_usd", "agrees"
    )


def find_rule_violations(traces: DataFrame, cutover: date = CUTOVER_DATE) -> DataFrame:
    """Return one row per trace and ingestion rule that its stored columns violate."""
    violation_conditions = {
        "total_tokens": F.expr(
            "prompt_tokens is not null and completion_tokens is not null "
            "and total_tokens is distinct from bigint(prompt_tokens) + completion_tokens"
        ),
        "token_bounds": ~F.col("prompt_tokens").between(*billing.PROMPT_TOKEN_BOUNDS)
        | ~F.col("completion_tokens").between(*billing.COMPLETION_TOKEN_BOUNDS),
        "status_flags": ~F.col("status").isin(*billing.STATUSES)
        | F.expr(
            "is_error != (status = 'error') or is_timeout != (status = 'timeout')"
        ),
        "timeout_latency": F.expr(
            f"status = 'timeout' and latency_ms is distinct from {billing.TIMEOUT_LATENCY_MS}"
        ),
        "label_on_failure": F.expr("is_hallucination and status != 'ok'"),
        "regime": F.col("regime") != billing.regime_for_date(F.col("date"), cutover),
    }
    violated_rules = F.array(
        *(F.when(condition, name) for name, condition in violation_conditions.items())
    )
    return (
        traces.select("trace_id", F.explode(violated_rules).alias("rule_name"))
        .filter("rule_name is not null")
        .distinct()
    )


def find_roster_mismatches(traces: DataFrame, tenant_roster: DataFrame) -> DataFrame:
    """Return tenants with traffic but no roster entry (``unlisted``) and listed tenants with no traffic (``idle``)."""
    traffic = traces.groupBy("tenant").agg(
        F.expr("count(*) as traces"), sum_or_zero("cost_usd").alias("cost_usd")
    )
    tenants = merge_by_group(
        [traffic, tenant_roster.selectExpr("tenant", "true as listed")], ["tenant"]
    )
    return tenants.filter("traces is null or listed is null").selectExpr(
        "tenant",
        "if(listed, 'idle', 'unlisted') as finding",
        "coalesce(traces, 0) as traces",
        "coalesce(cost_usd, 0) as cost_usd",
    )


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report column presence, null count and null rate for each table, over the union of all their columns."""
    all_columns = list(
        dict.fromkeys(column for df in tables.values() for column in df.columns)
    )
    profiles = union_by_name(
        [_count_non_nulls(name, df, all_columns) for name, df in tables.items()]
    )
    return profiles.select(
        "table_name",
        "column_name",
        "present",
        F.col("column_name").isin(*REQUIRED_TRACE_COLUMNS).alias("required"),
        "n_rows",
        F.expr("n_rows - n_values as n_nulls"),
        F.expr("try_divide(n_rows - n_values, n_rows) as null_rate"),
    )


def _count_non_nulls(table_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Count non-null values in a single pass and return one row per column."""
    counts = F.array(
        *(
            F.count(f"`{name}`") if name in df.columns else F.lit(None)
            for name in columns
        )
    )
    table_stats = df.agg(
        F.expr("count(*) as n_rows"),
        F.map_from_arrays(F.lit(columns), counts).alias("counts"),
    )
    column_stats = table_stats.select(
        "n_rows", F.explode("counts").alias("column_name", "n_values")
    )
    return column_stats.withColumns(
        {"table_name": F.lit(table_name), "present": F.isnotnull("n_values")}
    ).fillna(0)
