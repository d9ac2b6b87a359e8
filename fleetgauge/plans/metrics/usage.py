"""Detailed usage metrics: the usage cube with all subtotals, rolling latency and top users by spend."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import explode_trailing_windows
from fleetgauge.functions.measures import RATES, measures
from fleetgauge.functions.numeric import sum_or_zero
from fleetgauge.functions.quality import LATENCY_OBJECTIVE_MS, latency_health
from fleetgauge.operators.joins import null_safe_join
from fleetgauge.operators.quantiles import OverlappingGroups, exact_percentiles
from fleetgauge.plans.metrics.grouping import (
    DIMENSIONS,
    LATENCY_PERCENTS,
    rollup_grains,
)
from fleetgauge.sources.schemas import build_schema

TRAILING_DAYS = 7
TOP_USERS = 10

_DAILY_MEASURES = {
    "traces": "long",
    "tokens": "long",
    **dict.fromkeys(["cost_usd", *LATENCY_PERCENTS, *RATES], "double"),
}
DAILY_ROLLUPS = build_schema(
    grain="string", date="date", model="string", tenant="string", **_DAILY_MEASURES
)


def build_usage_cube(traces: DataFrame) -> DataFrame:
    """Aggregate usage for every grouping set of date, model and tenant, identified by the ``grain`` column."""
    grains = [
        grain
        for size in range(len(DIMENSIONS) + 1)
        for grain in combinations(DIMENSIONS, size)
    ]
    return rollup_grains(
        traces, grains, ["traces", "tokens", "cost_usd", "error_rate", "p99_ms"]
    )


def daily_rollups(traces: DataFrame) -> DataFrame:
    """Compute daily measures for the fleet, per model and per tenant. Each day is aggregated independently."""
    return rollup_grains(
        traces, [["date"], ["date", "model"], ["date", "tenant"]], list(_DAILY_MEASURES)
    )


def compute_rolling_latency(traces: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Compute p99 latency and slow-request rate over a trailing window, for each model and day with latency data."""

    def explode_windows(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("date", "day").withColumn(
            "date", explode_trailing_windows("day", days)
        )

    keys = ["model", "date"]
    latency_df = traces.filter("latency_ms is not null")
    count_exprs = [
        F.expr("count(*) as pooled"),
        F.count_if(F.col("latency_ms") > LATENCY_OBJECTIVE_MS).alias("slow"),
    ]
    rolling_df = exact_percentiles(
        latency_df,
        "latency_ms",
        keys,
        {"p99_ms": 99},
        count_exprs,
        OverlappingGroups(keys, explode_windows),
    )
    return (
        rolling_df.join(latency_df.select(keys).distinct(), keys, "left_semi")
        .selectExpr(*keys, "pooled as n", "p99_ms", "slow / pooled as slow_rate")
        .withColumn("latency_health", latency_health(F.col("p99_ms")))
    )


def get_top_users(traces: DataFrame, top_n: int = TOP_USERS) -> DataFrame:
    """Return each tenant's ``top_n`` users by spend, with their share of the tenant's total cost."""
    user_spend = traces.groupBy("tenant", "user_id").agg(
        *measures("traces"),
        sum_or_zero("total_tokens").alias("tokens"),
        # Round so that floating-point summation order does not break ties between users with equal spend.
        F.round(sum_or_zero("cost_usd"), 9).alias("cost_usd"),
    )
    # Spark applies the per-tenant top-N limit within each task before shuffling for this window.
    spend_window = Window.partitionBy("tenant").orderBy(F.desc("cost_usd"), "user_id")
    ranked_df = user_spend.filter("user_id is not null").withColumn(
        "place", F.row_number().over(spend_window)
    )
    tenant_spend = traces.groupBy("tenant").agg(F.sum("cost_usd").alias("bill"))
    return null_safe_join(
        ranked_df.filter(F.col("place") <= top_n), tenant_spend, ["tenant"]
    ).selectExpr(
        "tenant",
        "place",
        "user_id",
        "traces",
        "tokens",
        "cost_usd",
        "try_divide(cost_usd, bill) as spend_share",
    )
