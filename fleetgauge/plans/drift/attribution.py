"""Leave-one-out drift attribution: recompute a day's PSI with each traffic slice excluded.

If excluding one user or tenant removes the drift, their traffic caused it. If no single slice
accounts for it, the drift is fleet-wide.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.divergence import PSI_WATCH, band, psi_part
from fleetgauge.operators import stability
from fleetgauge.operators.joins import lookup_join
from fleetgauge.plans.drift.text import compute_drift_scores
from fleetgauge.sources.scratch import checkpoint

DIMENSIONS = ("model", "tenant", "topic", "user_id")


def attribute_drift(traces: DataFrame, baseline: Sequence[date]) -> DataFrame:
    """Return each slice's size and the day's PSI without it, for days at or above ``PSI_WATCH``.

    Each slice's bin counts are subtracted from the day's, which avoids rescanning the traces per slice.
    """
    scores = checkpoint(
        compute_drift_scores(
            traces, "response", baseline, DIMENSIONS
        ).withColumnRenamed("score", "value")
    )
    profile = stability.baseline_profile(scores.filter("is_baseline"))
    daily_psi = stability.daily_bins(scores, profile).withColumn(
        "psi", stability.sum_bin_divergence(psi_part)
    )
    drift_days = checkpoint(
        daily_psi.filter(f"psi >= {PSI_WATCH}D").selectExpr(
            "date", "psi", "n as day_n", "counts as day"
        )
    )

    drift_day_scores = lookup_join(scores, drift_days, ["date"], "left_semi")
    stringified = drift_day_scores.select(
        "date", "value", *(F.col(name).cast("string") for name in DIMENSIONS)
    )
    slice_scores = stringified.unpivot(
        ["date", "value"], None, "dimension", "slice_name"
    )
    slice_counts = stability.bin_counts(
        slice_scores, profile, within=["dimension", "slice_name"]
    )
    complement_exprs = {
        "own": F.col("n"),
        "n": F.expr("day_n - n"),
        "counts": F.expr("zip_with(day, counts, (a, b) -> a - b)"),
    }
    complement = stability.with_bin_shares(
        lookup_join(slice_counts, drift_days, ["date"], "inner").withColumns(
            complement_exprs
        ),
        profile,
    )

    complement_psi = complement.withColumn(
        "psi_without", F.when(F.col("n") > 0, stability.sum_bin_divergence(psi_part))
    )
    psi_band = F.when(F.col("n") > 0, band(F.col("psi_without"))).alias("band_without")
    return complement_psi.select(
        "date",
        "dimension",
        "slice_name",
        F.col("own").alias("n"),
        "psi",
        "psi_without",
        psi_band,
    )
