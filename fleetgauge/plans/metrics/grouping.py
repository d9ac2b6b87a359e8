"""Aggregation of measures and exact latency percentiles at one or more grains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions.measures import measure_of_parts, measure_components
from fleetgauge.operators.quantiles import OverlappingGroups, exact_percentiles

LATENCY_PERCENTS = {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99}

DIMENSIONS = ("date", "model", "tenant")


def rollup(
    traces: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str],
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Return one row per group with the requested measures and latency percentiles, using two column-pruned scans."""
    percentiles = {
        name: LATENCY_PERCENTS[name] for name in metrics if name in LATENCY_PERCENTS
    }
    components = measure_components(
        *(name for name in metrics if name not in percentiles)
    )
    aggregated_df = exact_percentiles(
        traces, "latency_ms", group_cols, percentiles, components, overlap
    )
    return aggregated_df.select(
        *group_cols,
        *(name if name in percentiles else measure_of_parts(name) for name in metrics),
    )


def rollup_grains(
    traces: DataFrame, grains: Sequence[Sequence[str]], metrics: Sequence[str]
) -> DataFrame:
    """Compute :func:`rollup` for multiple grouping sets with no additional scans.

    The ``grain`` column identifies each row's grouping set. Dimensions outside that set are null.
    """

    def explode_grains(df: DataFrame) -> DataFrame:
        non_dimension_cols = [name for name in df.columns if name not in DIMENSIONS]
        return df.selectExpr(
            *non_dimension_cols,
            f"inline(array({', '.join(map(_build_grain_keys_expr, grains))}))",
        )

    return rollup(
        traces,
        ["grain", *DIMENSIONS],
        metrics,
        OverlappingGroups(DIMENSIONS, explode_grains),
    )


def format_grain_name(grain: Sequence[str]) -> str:
    """Return the grain's name, such as ``date+model``, or ``all`` if it has no dimensions."""
    return "+".join(grain) or "all"


def _build_grain_keys_expr(grain: Sequence[str]) -> str:
    fields = (
        f"{name if name in grain else f'if(false, {name}, null)'} as {name}"
        for name in DIMENSIONS
    )
    return f"struct('{format_grain_name(grain)}' as grain, {', '.join(fields)})"
