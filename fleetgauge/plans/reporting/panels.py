"""Dashboard panel tables, built from rollups and reports without reading raw traces."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions import display
from fleetgauge.functions.divergence import band
from fleetgauge.operators.joins import merge_by_group
from fleetgauge.settings import CUTOVER_DAY_INDEX
from fleetgauge.sources.reports import Report

# Maps each tile label to its overview column and formatter.
TILE_CONTENTS = {
    "Total Traces": ("total_traces", display.compact),
    "Total Tokens": ("total_tokens", display.compact),
    "Total Spend": ("total_cost", display.dollars),
    "p99 Latency": ("p99_latency", display.seconds),
    "p50 Latency": ("p50_latency", display.milliseconds),
    "Error rate": ("error_rate", display.percent),
    "Timeout rate": ("timeout_rate", display.percent),
    "Halluc rate": ("halluc_rate", display.percent),
    "Tenants": ("tenants", display.fixed),
    "Models": ("models", display.fixed),
}

TILES = Report(
    "tiles.csv", "label string, amount double, display string, caption string"
)
SPEND = Report(
    "model_spend.csv",
    "model string, display_order int, cost_usd double, tokens bigint, cost_position int, token_position int",
)
LATENCY_BANDS = Report(
    "latency_bands.csv",
    "date date, p50_s double, p90_s double, p99_s double, watched_p99_s double, is_cutover boolean",
)
DRIFT = Report(
    "drift.csv",
    "date date, n bigint, score_mean double, psi double, kl double, band string, "
    "is_first_alert boolean, is_cutover boolean",
)
DAILY = Report(
    "daily.csv",
    "date date, traces bigint, tokens bigint, cost_usd double, p50_s double, p90_s double, p99_s double, "
    "error_rate double, timeout_rate double",
)
DETECTOR_CURVE = Report(
    "detector_curve.csv",
    "threshold double, precision double, recall double, is_operating_point boolean, chance_precision double",
)
DETECTOR_HISTOGRAM = Report(
    "detector_histogram.csv",
    "label boolean, bin int, bin_low double, n bigint, density double",
)


def tiles(overview: DataFrame, store_layout: DataFrame) -> DataFrame:
    """Format the key metrics as tiles. Tiles without a specific caption show the store size."""
    days = F.format_string("%d daily partitions", "n_partitions")
    size = F.format_string("%.2f GB of Parquet", "gb")
    captions = {
        "total_traces": days,
        "total_tokens": F.lit("prompt + completion"),
        "total_cost": size,
        "p99_latency": F.concat(
            F.lit("p50 "), display.milliseconds(F.col("p50_latency"))
        ),
    }
    structs = (
        F.struct(
            F.lit(label).alias("label"),
            F.expr(f"double({col_name}) as amount"),
            formatter(F.col(col_name)).alias("display"),
            captions.get(col_name, F.concat_ws(", ", days, size)).alias("caption"),
        )
        for label, (col_name, formatter) in TILE_CONTENTS.items()
    )
    return merge_by_group([overview, store_layout.select("n_partitions", "gb")]).select(
        F.inline(F.array(*structs))
    )


def model_spend(by_model: DataFrame, fleet_models: DataFrame) -> DataFrame:
    """Return spend and tokens for every model on the price list, with an ascending rank for each bar chart.

    The ranking windows are unpartitioned and run in a single task, but cover only one row per model.
    """

    def rank_by(col_name: str) -> Column:
        return F.row_number().over(
            Window.orderBy(F.asc_nulls_last(col_name), "display_order", "model")
        )

    totals = fleet_models.join(by_model, "model", "left").select(
        "model", "display_order", "cost_usd", "tokens"
    )
    return totals.withColumns(
        {"cost_position": rank_by("cost_usd"), "token_position": rank_by("tokens")}
    )


def convert_ms_to_seconds(rollup: DataFrame) -> DataFrame:
    """Convert every ``*_ms`` column to seconds and rename it to ``*_s``."""
    return rollup.selectExpr(
        *(
            (
                f"{name} / 1000 as {name.removesuffix('_ms')}_s"
                if name.endswith("_ms")
                else name
            )
            for name in rollup.columns
        )
    )


def get_cutover_day(
    days: Sequence[date], index: int = CUTOVER_DAY_INDEX
) -> date | None:
    """Return the cutover date to mark on charts, or None if the series is too short."""
    return sorted(days)[index] if index < len(days) else None


def latency_bands(
    by_day: DataFrame, watched_by_day: DataFrame, cutover: date | None
) -> DataFrame:
    """Return the daily fleet percentiles that bound the two latency bands, plus the watched models' p99."""
    series = merge_by_group(
        [by_day.select("date", "p50_ms", "p90_ms", "p99_ms"), watched_by_day], ["date"]
    )
    return (
        convert_ms_to_seconds(series)
        .withColumn("is_cutover", F.col("date").eqNullSafe(cutover))
        .orderBy("date")
    )


def with_drift_bands(timeline: DataFrame, cutover: date | None) -> DataFrame:
    """Add each day's PSI band and the first-alert and cutover flags to a drift timeline."""
    first_alert = timeline.filter("alert").agg(F.min("date")).scalar()
    marker_cols = {
        "band": band(F.col("psi")),
        "is_first_alert": F.col("date").eqNullSafe(first_alert),
        "is_cutover": F.col("date").eqNullSafe(cutover),
    }
    return (
        timeline.filter("psi is not null")
        .withColumns(marker_cols)
        .drop("alert", "watch")
        .orderBy("date")
    )


def detector_curve(curve: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add the operating point and chance-level precision to the classifier's precision-recall curve."""
    classifier_metrics = metrics.filter("scorer = 'clf'")
    marker_cols = {
        "is_operating_point": F.col("threshold").eqNullSafe(
            classifier_metrics.select("threshold").scalar()
        ),
        "chance_precision": classifier_metrics.select("prevalence").scalar(),
    }
    return curve.withColumns(marker_cols).orderBy(F.asc_nulls_last("threshold"))
