"""Daily drift of a numeric value against a baseline period, measured on the baseline's decile bins.

The input is a DataFrame with ``date`` and ``value``, plus key columns if it holds several series.
"""

import math
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.divergence import (
    alert_flags,
    floored_share,
    kl_part,
    psi_part,
)
from fleetgauge.operators.joins import join_group_values
from fleetgauge.operators.quantiles import Percentile, values_near_ranks
from fleetgauge.operators.running import with_bucket_index
from fleetgauge.settings import BASELINE_FRACTION
from fleetgauge.sources.scratch import checkpoint

BINS = 10
MIN_BASELINE_DAYS = 2

TIMELINE_COLUMNS = ("date", "n", "score_mean", "psi", "kl", "alert", "watch")


def baseline_days(
    days: Sequence[date], fraction: float = BASELINE_FRACTION
) -> list[date]:
    """Return the earliest ``fraction`` of the days, but at least two if available."""
    return sorted(days)[
        : max(MIN_BASELINE_DAYS, math.floor(Fraction(str(fraction)) * len(days)))
    ]


def baseline_end_dates(
    df: DataFrame, by: Sequence[str], fraction: float = BASELINE_FRACTION
) -> DataFrame:
    """Return each group's ``last_baseline_day``, applying the :func:`baseline_days` rule to its own dates."""
    ratio = Fraction(str(fraction))
    num_days_sql = f"greatest({MIN_BASELINE_DAYS}, int(size(days) * {ratio.numerator}L div {ratio.denominator}L))"
    group_dates = df.groupBy(*by).agg(F.expr("sort_array(collect_set(date)) as days"))
    return group_dates.selectExpr(
        *by, f"array_max(slice(days, 1, {num_days_sql})) as last_baseline_day"
    )


def in_baseline(baseline: Sequence[date]) -> Column:
    """Test whether ``date`` is a baseline day, using a range filter to allow predicate pushdown."""
    return F.col("date") <= baseline[-1] if baseline else F.lit(False)


def baseline_profile(baseline_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-empty series with ``baseline_n``, nine ``edges`` and ten ``baseline_shares``.

    A value on an edge belongs to the upper bin, and equal edges leave empty bins between them.
    Ranking the edges already gives the count of values below each, so the shares need no extra scan.
    """
    deciles = [Percentile(100 * i // BINS) for i in range(1, BINS)]
    ranked_df = values_near_ranks(
        baseline_df, "value", by, [rank for decile in deciles for rank in decile.ranks]
    )
    edges_df = ranked_df.groupBy(*by).agg(
        F.max("n").alias("baseline_n"),
        F.array(*(decile.value() for decile in deciles)).alias("edges"),
        F.array(*(decile.values_below() for decile in deciles)).alias("below"),
    )
    counts = F.expr(
        "zip_with(array_append(below, baseline_n), array_prepend(below, 0L), (a, b) -> a - b)"
    )
    shares = F.transform(
        counts, lambda count: floored_share(count, F.col("baseline_n"))
    )
    return checkpoint(
        edges_df.filter("baseline_n > 0")
        .withColumn("baseline_shares", shares)
        .drop("below")
    )


def bin_counts(
    df: DataFrame,
    profile: DataFrame,
    by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``score_mean`` and the ten bin ``counts``, grouped by series, day and the ``within`` columns."""
    joined_df = join_group_values(
        df.filter("value is not null"), profile.select(*by, "edges"), by
    )
    binned_df = with_bucket_index(
        joined_df, "bin", F.col("value"), F.col("edges"), BINS - 1
    )
    counts_sql = ", ".join(f"count_if(bin = {i})" for i in range(BINS))
    return binned_df.groupBy(*by, "date", *within).agg(
        F.expr("count(*) as n"),
        F.expr("avg(value) as score_mean"),
        F.expr(f"array({counts_sql}) as counts"),
    )


def with_bin_shares(
    counts_df: DataFrame, profile: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``day_shares`` and ``baseline_shares`` to bin counts. The latter is null for a series without a profile."""
    shares = F.transform("counts", lambda count: floored_share(count, F.col("n")))
    return join_group_values(
        counts_df.withColumn("day_shares", shares),
        profile.select(*by, "baseline_shares"),
        by,
    )


def daily_bins(df: DataFrame, profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the :func:`bin_counts` and bin shares per series and day. ``df`` may be a streaming DataFrame."""
    return with_bin_shares(bin_counts(df, profile, by), profile, by)


def sum_bin_divergence(term_fn: Callable[[Column, Column], Column]) -> Column:
    """Compute the divergence of ``day_shares`` from ``baseline_shares`` by summing ``term_fn`` over the bins."""
    return F.aggregate(
        F.zip_with("day_shares", "baseline_shares", term_fn),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def drift_timeline(
    df: DataFrame, profile: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``score_mean``, ``psi``, ``kl``, ``alert`` and ``watch`` per series and day with values."""
    metrics_df = daily_bins(df, profile, by).withColumns(
        {"psi": sum_bin_divergence(psi_part), "kl": sum_bin_divergence(kl_part)}
    )
    return metrics_df.withColumns(alert_flags(F.col("psi"))).select(
        *by, *TIMELINE_COLUMNS
    )


def alert_summary(timeline: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each series' first alert date and PSI, its alert and watch day counts, and its alert dates."""
    return timeline.groupBy(*by).agg(
        F.expr("min(date) filter (where alert) as first_alert_day"),
        F.expr("min_by(psi, date) filter (where alert) as first_alert_psi"),
        F.expr("count_if(alert) as n_alert_days"),
        F.expr("count_if(watch) as n_watch_days"),
        F.expr("sort_array(collect_list(date) filter (where alert)) as alert_days"),
    )
