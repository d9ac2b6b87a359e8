"""Aggregate trace measures shared by all rollups. Each ignores nulls in its own input column.

A measure is either an additive aggregate or a ratio of two, so it can also be rolled up from
partial aggregates at a finer grain.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MEASURE_AGGREGATES = {
    "traces": ["count(*)"],
    "tokens": ["sum(total_tokens)"],
    "cost_usd": ["sum(cost_usd)"],
    "cost_per_1k_traces": ["1000 * sum(cost_usd)", "count(cost_usd)"],
    "avg_latency": ["sum(latency_ms)", "count(latency_ms)"],
    "error_rate": ["count_if(is_error)", "count(is_error)"],
    "timeout_rate": ["count_if(is_timeout)", "count(is_timeout)"],
    "halluc_rate": ["count_if(is_hallucination)", "count(is_hallucination)"],
}

RATES = ("error_rate", "timeout_rate", "halluc_rate")


def measures(*names: str) -> list[Column]:
    """Build aggregate expressions over traces for the named measures."""
    return [_build_measure(name, _MEASURE_AGGREGATES[name]) for name in names]


def measure_components(*names: str) -> list[Column]:
    """Build aggregate expressions over traces for the additive components of the named measures."""
    return [
        F.expr(f"{agg} as {name}_{i}")
        for name in names
        for i, agg in enumerate(_MEASURE_AGGREGATES[name])
    ]


def measure_of_parts(name: str) -> Column:
    """Compute a measure from the columns produced by :func:`measure_components`."""
    return _build_measure(
        name, [f"{name}_{i}" for i in range(len(_MEASURE_AGGREGATES[name]))]
    )


def _build_measure(name: str, components: Sequence[str]) -> Column:
    measure_sql = (
        components[0]
        if len(components) == 1
        else f"try_divide({components[0]}, {components[1]})"
    )
    return F.expr(f"{measure_sql} as {name}")
