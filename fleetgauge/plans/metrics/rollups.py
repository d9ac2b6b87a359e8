"""The six operational rollups. All rows are counted, including duplicates and failed requests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import truncate_timestamp
from fleetgauge.functions.measures import RATES
from fleetgauge.operators.joins import lookup_join, merge_by_group
from fleetgauge.operators.quantiles import exact_percentiles
from fleetgauge.plans.metrics.grouping import (
    LATENCY_PERCENTS,
    format_grain_name,
    rollup,
    rollup_grains,
)
from fleetgauge.sources.scratch import checkpoint


@dataclass(frozen=True)
class Breakdown:
    """A rollup definition. Daily rollups are sorted by their grouping keys, all others by descending cost."""

    keys: tuple[str, ...]
    columns: tuple[str, ...]

    def of(self, traces: DataFrame) -> DataFrame:
        """Compute this rollup from the traces."""
        return self._ordered(rollup(traces, self.keys, self.columns))

    def picked_from(self, grains_df: DataFrame) -> DataFrame:
        """Select this rollup from a precomputed multi-grain result."""
        return self._ordered(
            grains_df.filter(F.col("grain") == format_grain_name(self.keys)).select(
                *self.keys, *self.columns
            )
        )

    def _ordered(self, df: DataFrame) -> DataFrame:
        return (
            df.orderBy(*self.keys)
            if "date" in self.keys
            else df.orderBy(F.desc("cost_usd"), *self.keys)
        )


BY_MODEL = Breakdown(
    ("model",),
    ("traces", "tokens", "cost_usd", "cost_per_1k_traces", *LATENCY_PERCENTS, *RATES),
)
BY_DAY = Breakdown(
    ("date",), ("traces", "cost_usd", "tokens", *LATENCY_PERCENTS, *RATES)
)
BY_TENANT = Breakdown(
    ("tenant",), ("traces", "cost_usd", "tokens", "p99_ms", "halluc_rate")
)
BY_MODEL_DAY = Breakdown(("date", "model"), ("traces", *LATENCY_PERCENTS))

BREAKDOWNS = {
    "by_model": BY_MODEL,
    "by_day": BY_DAY,
    "by_tenant": BY_TENANT,
    "by_model_day": BY_MODEL_DAY,
}

# Maps each overview measure to its output column name.
OVERVIEW_COLUMN_ALIASES = {
    "traces": "total_traces",
    "tokens": "total_tokens",
    "cost_usd": "total_cost",
    "avg_latency": "avg_latency",
    "p50_ms": "p50_latency",
    "p99_ms": "p99_latency",
    **{rate: rate for rate in RATES},
}


def overview(traces: DataFrame) -> DataFrame:
    """Return the fleet's key metrics as a single row, even if the input is empty."""
    # Spark expands each row to compute two distinct counts, so deduplicate the (tenant, model) pairs first.
    return _build_overview(
        rollup(traces, [], list(OVERVIEW_COLUMN_ALIASES)),
        traces.select("tenant", "model").distinct(),
    )


def all_rollups(traces: DataFrame) -> dict[str, DataFrame]:
    """Return the six rollups keyed by name, using three column-pruned scans of the traces instead of twelve."""
    grains = [(), *(breakdown.keys for breakdown in BREAKDOWNS.values())]
    metrics = {
        *OVERVIEW_COLUMN_ALIASES,
        *(name for breakdown in BREAKDOWNS.values() for name in breakdown.columns),
    }
    grains_df = checkpoint(rollup_grains(traces, grains, sorted(metrics)))
    return {
        "overview": _build_overview(
            grains_df.filter(F.col("grain") == format_grain_name(())), grains_df
        ),
        **{
            name: breakdown.picked_from(grains_df)
            for name, breakdown in BREAKDOWNS.items()
        },
        "throughput": throughput(traces),
    }


def _build_overview(totals_df: DataFrame, dimensions_df: DataFrame) -> DataFrame:
    metrics_df = totals_df.selectExpr(
        *(f"{measure} as {alias}" for measure, alias in OVERVIEW_COLUMN_ALIASES.items())
    )
    distinct_counts = dimensions_df.selectExpr(
        "count(distinct tenant) as tenants", "count(distinct model) as models"
    )
    return merge_by_group([metrics_df, distinct_counts]).fillna({"total_traces": 0})


def watched_by_day(traces: DataFrame, fleet_models: DataFrame) -> DataFrame:
    """Compute the daily p99 latency across all models flagged as ``watched``."""
    watched_traces = lookup_join(
        traces, fleet_models.filter("watched"), ["model"], "left_semi"
    )
    return exact_percentiles(
        watched_traces, "latency_ms", ["date"], {"watched_p99_ms": 99}
    )


def compute_model_activity(traces: DataFrame) -> DataFrame:
    """Compute the number of active days, spend and latency per model."""
    active_days = traces.groupBy("model").agg(F.expr("count(distinct date) as days"))
    totals_df = rollup(
        traces, ["model"], ["traces", "tokens", "cost_usd", "p50_ms", "p99_ms"]
    )
    return merge_by_group([active_days, totals_df], ["model"])


def throughput(traces: DataFrame) -> DataFrame:
    """Compute fleet-wide median, p95 and peak requests per minute."""
    return compute_throughput_by(traces, []).select("median_rpm", "p95_rpm", "peak_rpm")


def compute_throughput_by(traces: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's median, p95 and peak requests per minute, excluding its idle minutes.

    Spark's built-in ``percentile`` is safe here: it buffers only distinct values, and N rows produce
    fewer than sqrt(2N) distinct counts.
    """
    minute_counts = (
        traces.withColumn("minute", truncate_timestamp("minute"))
        .groupBy(*group_cols, "minute")
        .count()
    )
    summary_df = minute_counts.groupBy(*group_cols).agg(
        F.expr("count(*) as active_minutes"),
        F.expr("percentile(count, array(0.5, 0.95)) as sustained"),
        F.expr("min(struct(-count as negated, minute)) as peak"),
    )
    return summary_df.selectExpr(
        *group_cols,
        "active_minutes",
        "sustained[0] as median_rpm",
        "sustained[1] as p95_rpm",
        "-peak.negated as peak_rpm",
        "peak.minute as peak_minute",
    )
