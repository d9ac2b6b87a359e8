"""Approximate metrics from compact, mergeable sketches, for tables too large to scan more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import week_start, explode_trailing_windows
from fleetgauge.functions.measures import measures
from fleetgauge.functions.numeric import sum_or_zero, task_shard
from fleetgauge.plans.metrics.grouping import LATENCY_PERCENTS
from fleetgauge.plans.metrics.usage import TRAILING_DAYS
from fleetgauge.sources.day_table import DayTable
from fleetgauge.sources.schemas import build_schema

# KLL latency sketch sizes: rank errors of about 0.03% and 0.1%; the latter takes about 25 kB per stored sketch.
FLEET_LATENCY_K = 8_192
LATENCY_SKETCH_K = 2_048

# Distinct-count sketch sizes (log2): standard errors of 0.4% and 0.8%, respectively.
FLEET_USERS_LG_K = 16
TENANT_USERS_LG_K = 14

# Latency percentiles from the KLL sketch in the ``summary`` column; null if the sketch is empty.
SKETCH_PERCENTILE_EXPRS = [
    f"if(kll_sketch_get_n_float(summary) > 0, double(kll_sketch_get_quantile_float(summary, {percentile / 100}D)), null) "
    f"as {name}"
    for name, percentile in LATENCY_PERCENTS.items()
]


def estimate_overview(traces: DataFrame) -> DataFrame:
    """Compute exact totals with approximate latency percentiles and distinct users in a single pass."""
    partial_aggregates = traces.groupBy(task_shard()).agg(
        *measures("traces", "tokens", "cost_usd"),
        F.kll_sketch_agg_float("latency_ms", FLEET_LATENCY_K).alias("summary"),
        F.hll_sketch_agg("user_id", FLEET_USERS_LG_K).alias("users"),
    )
    merged_df = partial_aggregates.agg(
        sum_or_zero("traces").alias("total_traces"),
        F.sum("tokens").alias("total_tokens"),
        F.sum("cost_usd").alias("total_cost"),
        F.kll_merge_agg_float("summary", FLEET_LATENCY_K).alias("summary"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
    )
    return merged_df.selectExpr(
        "total_traces", "total_tokens", "total_cost", *SKETCH_PERCENTILE_EXPRS, "users"
    )


def get_latency_sketch_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table that stores the output of :func:`build_daily_latency_sketches`."""
    return DayTable(
        spark,
        path,
        build_schema(model="string", tenant="string", n="long", summary="binary"),
    )


def build_daily_latency_sketches(traces: DataFrame) -> DataFrame:
    """Build one bounded-size KLL latency sketch per day, model and tenant."""
    return (
        traces.filter("latency_ms is not null")
        .groupBy("date", "model", "tenant")
        .agg(
            F.expr("count(*) as n"),
            F.kll_sketch_agg_float("latency_ms", LATENCY_SKETCH_K).alias("summary"),
        )
    )


def estimate_weekly_latency(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each model's weekly latency percentiles by merging the daily sketches."""
    weekly_sketches = daily_sketches.groupBy(
        week_start().alias("week_start"), "model"
    ).agg(
        F.expr("sum(n) as n"),
        F.kll_merge_agg_float("summary", LATENCY_SKETCH_K).alias("summary"),
    )
    return weekly_sketches.selectExpr(
        "week_start", "model", "n", *SKETCH_PERCENTILE_EXPRS
    )


def estimate_active_users(traces: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Estimate each tenant's active users per day and over a trailing window of ``days`` days.

    A theta sketch depends only on the set of users, so duplicate rows do not affect the estimates.
    """
    daily_sketches = (
        traces.filter("user_id is not null")
        .groupBy("tenant", F.col("date").alias("day"))
        .agg(
            F.expr("count(*) as traces"),
            F.theta_sketch_agg("user_id", TENANT_USERS_LG_K).alias("users"),
        )
    )
    return (
        daily_sketches.withColumn("date", explode_trailing_windows("day", days))
        .groupBy("tenant", "date")
        .agg(
            F.expr("max(traces) filter (where day = date) as traces"),
            F.expr(
                "max(theta_sketch_estimate(users)) filter (where day = date) as daily_users"
            ),
            F.theta_sketch_estimate(
                F.theta_union_agg("users", TENANT_USERS_LG_K)
            ).alias("weekly_users"),
        )
        .filter("traces is not null")
    )
