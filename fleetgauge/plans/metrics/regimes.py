"""Pre- and post-cutover comparisons, based on each trace's stored ``regime`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.measures import RATES, measures
from fleetgauge.operators.joins import join_group_values
from fleetgauge.operators.quantiles import exact_percentiles
from fleetgauge.sources.scratch import checkpoint

# Tail latency above this multiple of the baseline is flagged as a regression.
REGRESSION_FACTOR = 1.4


def compute_rates_by_regime(traces: DataFrame) -> DataFrame:
    """Compute failure and hallucination rates per regime, and their change from the baseline."""
    rates_df = checkpoint(traces.groupBy("regime").agg(*measures("traces", *RATES)))
    baseline_df = rates_df.filter("regime = 'baseline'")
    change_cols = {"error_change": "error_rate", "halluc_change": "halluc_rate"}
    return rates_df.withColumns(
        {
            name: F.col(rate) - baseline_df.select(rate).scalar()
            for name, rate in change_cols.items()
        }
    )


def compute_tail_latency_by_regime(
    traces: DataFrame, regression_factor: float = REGRESSION_FACTOR
) -> DataFrame:
    """Compute each model's p99 latency for successful requests in both regimes and flag regressions."""
    p99_df = exact_percentiles(
        traces.filter("status = 'ok'"),
        "latency_ms",
        ["model", "regime"],
        {"p99_ms": 99},
    )
    pivoted_df = p99_df.groupBy("model").agg(
        F.expr("max(p99_ms) filter (where regime = 'baseline') as baseline_p99_ms"),
        F.expr("max(p99_ms) filter (where regime = 'drift') as drift_p99_ms"),
    )
    has_regressed = F.col("drift_p99_ms") > regression_factor * F.col("baseline_p99_ms")
    return pivoted_df.withColumns(
        {
            "p99_ratio": F.try_divide("drift_p99_ms", "baseline_p99_ms"),
            "regressed": F.coalesce(has_regressed, F.lit(False)),
        }
    )


def compute_topic_usage_by_regime(
    traces: DataFrame, topic_catalog: DataFrame
) -> DataFrame:
    """Compute each topic's traffic share, completion length, tool use and hallucination rate per regime."""
    usage_df = checkpoint(
        traces.groupBy("regime", "topic").agg(
            *measures("traces", "halluc_rate"),
            F.expr("avg(completion_tokens) as avg_completion_tokens"),
            F.expr("avg(n_tool_calls) as avg_tool_calls"),
        )
    )
    regime_totals = usage_df.groupBy("regime").agg(
        F.expr("sum(traces) as regime_traces")
    )
    enriched_df = join_group_values(usage_df, regime_totals, ["regime"]).join(
        topic_catalog, "topic", "left"
    )
    return enriched_df.selectExpr(
        "regime",
        "topic",
        "coalesce(is_long, false) as is_long",
        "traces",
        "traces / regime_traces as traffic_share",
        "avg_completion_tokens",
        "avg_tool_calls",
        "halluc_rate",
    )
