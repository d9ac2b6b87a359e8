"""Exact percentiles and order statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead builds a
histogram of narrow logarithmic buckets (``band``) to find the buckets containing the requested ranks.
A second pass ranks only the values in those buckets. Both passes aggregate before they shuffle.

Ranks are zero-based SQL expressions over the group keys and ``n``, the group's non-null value count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from fleetgauge.operators.joins import lookup_join, union_by_name
from fleetgauge.operators.running import with_running_totals
from fleetgauge.sources.scratch import checkpoint

# Each bucket is 1% wider than the previous one, so it holds under 170,000 distinct 32-bit floats.
# The offset keeps the scaled logarithm of any double positive, so applying the sign preserves value order.
_BAND = "if(value = 0, 0, int(signum(value) * (floor(100 * ln(abs(double(value)))) + 75000)))"

# For types other than 32-bit floats, a bucket with more rows than this is ranked across multiple tasks.
CROWDED_BAND_ROWS = 2_000_000


@dataclass(frozen=True)
class OverlappingGroups:
    """Defines overlapping groups, such as trailing windows or subtotals.

    ``spread`` replicates each row once for every group it belongs to, based on the ``cell`` columns.
    Rows are pre-aggregated by those columns, so few rows are replicated.
    """

    cell: Sequence[str]
    spread: Callable[[DataFrame], DataFrame]


def values_near_ranks(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    ranks: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Return each group's distinct values at or near the given ranks.

    The result has the group keys, ``n``, ``value`` and ``below``, the number of smaller values in the group.
    Group it by the keys and select values with :func:`at_rank`. Every group also has rows with a null
    value. These hold its ``extra_aggs``: aliased counts and sums computed during the first pass.
    """
    histogram_keys = [*(overlap.cell if overlap else by), "band"]
    bucket_keys = [*by, "band"]
    # Joining on one hash is far cheaper than joining on several keys, and collisions do not affect the result.
    key_hash = F.xxhash64(*histogram_keys)
    bucketed_df = rows.withColumn("value", F.expr(value)).withColumn(
        "band", F.expr(_BAND)
    )

    histogram = bucketed_df.groupBy(*histogram_keys).agg(
        F.expr("count(value) as n"), *extra_aggs
    )
    if overlap:
        expanded_df = overlap.spread(
            checkpoint(histogram.withColumn("probe", key_hash))
        )
        sums = (
            F.expr(f"sum({name}) as {name}")
            for name in histogram.columns
            if name not in histogram_keys
        )
        buckets = _find_rank_bands(
            expanded_df.groupBy(*bucket_keys).agg(*sums), by, ranks
        )
        target_hashes = checkpoint(
            lookup_join(expanded_df, buckets, bucket_keys, "left_semi")
            .select("probe")
            .distinct()
        )
    else:
        buckets = _find_rank_bands(histogram, by, ranks)
        target_hashes = buckets.select(key_hash.alias("probe"))

    candidates = lookup_join(
        bucketed_df.filter("value is not null").withColumn("probe", key_hash),
        target_hashes,
        ["probe"],
        "left_semi",
    )
    if overlap:
        candidates = lookup_join(
            overlap.spread(candidates), buckets, bucket_keys, "left_semi"
        )
    return _ranked(candidates.groupBy(*bucket_keys, "value").count(), buckets, by)


def at_rank(rank: str, column: str = "value") -> str:
    """Build a SQL aggregate over :func:`values_near_ranks` that selects ``value`` or ``below`` at a rank."""
    return f"max(if(below <= {rank}, {column}, null))"


@dataclass(frozen=True)
class Percentile:
    """The percentile at position ``percent * (n - 1) / 100``, interpolated between two ranks.

    Positions use integer arithmetic, so a position that falls on a rank returns that value exactly.
    """

    percent: int

    @property
    def ranks(self) -> tuple[str, str]:
        return (
            f"{self.percent} * (n - 1) div 100",
            f"({self.percent} * (n - 1) + 99) div 100",
        )

    def value(self) -> Column:
        """Return an aggregate over :func:`values_near_ranks` that computes the percentile."""
        return F.expr(self._interpolated())

    def values_below(self) -> Column:
        """Return an aggregate over :func:`values_near_ranks` that counts values less than the percentile."""
        lower, upper = self.ranks
        exceeds_lower = f"{self._interpolated()} > {at_rank(lower, 'double(value)')}"
        return F.expr(
            f"if({exceeds_lower}, {at_rank(upper, 'below')}, {at_rank(lower, 'below')})"
        )

    def _interpolated(self) -> str:
        lower, upper = (at_rank(rank, "double(value)") for rank in self.ranks)
        return f"{lower} + ({upper} - {lower}) * ({self.percent} * (max(n) - 1) % 100 / 100)"


def exact_percentiles(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    percents: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Return one row per group with a column for each ``name: percent``, null if the group has no values.

    ``extra_aggs`` are aliased counts and sums to include in the result without a separate scan.
    """
    percentiles = {name: Percentile(percent) for name, percent in percents.items()}
    ranks = [rank for percentile in percentiles.values() for rank in percentile.ranks]
    ranked_df = values_near_ranks(rows, value, by, ranks, extra_aggs, overlap)
    return ranked_df.groupBy(*by).agg(
        *(percentile.value().alias(name) for name, percentile in percentiles.items()),
        *(
            F.expr(f"max({name}) as {name}")
            for name in ranked_df.columns
            if name not in (*by, "n", "value", "below")
        ),
    )


def _find_rank_bands(
    histogram: DataFrame, by: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Return each group's buckets that contain a requested rank, plus its null bucket, with group totals."""
    # These windows process one row per bucket, and the full range of doubles spans fewer than 300,000 buckets.
    partition_clause = f"partition by {', '.join(by)}" if by else ""
    bucket_offsets = histogram.selectExpr(
        *by,
        "band",
        "n as band_rows",
        f"sum(n) over ({partition_clause} order by band) - n as band_start",
        *(
            f"sum({name}) over ({partition_clause}) as {name}"
            for name in histogram.columns
            if name not in (*by, "band")
        ),
    )
    contains_rank = f"exists(array({', '.join(ranks)}), rank -> rank >= band_start and rank < band_start + band_rows)"
    return checkpoint(bucket_offsets.filter(f"band is null or {contains_rank}"))


def _ranked(
    value_counts: DataFrame, buckets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Rank values with a running count per bucket, seeded by an offset row that counts all preceding values."""
    bucket_keys = [*by, "band"]
    rows = union_by_name(
        [
            value_counts,
            buckets.withColumnRenamed("band_start", "count").drop("band_rows"),
        ]
    )
    is_float32 = isinstance(value_counts.schema["value"].dataType, FloatType)
    if is_float32 and by:
        # Float32 buckets have few distinct values, so several fit in one task and the caller's groupBy can reuse this shuffle.
        rows = rows.repartition(*by)
    if is_float32 or buckets.filter(f"band_rows > {CROWDED_BAND_ROWS}").isEmpty():
        running_window = Window.partitionBy(*bucket_keys).orderBy("value")
        cumulative_df = rows.withColumns(
            {
                f"running_{name}": F.sum(name).over(running_window)
                for name in ("count", "n")
            }
        )
    else:
        cumulative_df = with_running_totals(
            rows, bucket_keys, F.col("value"), ["count", "n"]
        )
    passthrough_cols = (
        name for name in rows.columns if name not in ("band", "count", "n")
    )
    return cumulative_df.selectExpr(
        *passthrough_cols, "running_n as n", "running_count - count as below"
    ).filter("n is not null")
