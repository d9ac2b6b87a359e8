"""Cubes of additive totals and mergeable latency sketches that serve dashboards without scanning raw traces."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import ALL_DATES, DateRange, truncate_timestamp
from fleetgauge.functions.measures import RATES, measure_of_parts, measure_components
from fleetgauge.functions.quality import with_quality
from fleetgauge.operators.joins import merge_by_group
from fleetgauge.plans.metrics.grouping import DIMENSIONS, LATENCY_PERCENTS
from fleetgauge.plans.metrics.rollups import OVERVIEW_COLUMN_ALIASES
from fleetgauge.plans.metrics.sketches import LATENCY_SKETCH_K, SKETCH_PERCENTILE_EXPRS
from fleetgauge.plans.reporting import panels
from fleetgauge.session import run_concurrently
from fleetgauge.sources import files
from fleetgauge.sources.day_table import DayTable, date_partition_filter
from fleetgauge.sources.derived import get_day_versions, refresh_days
from fleetgauge.sources.files import join_path
from fleetgauge.sources.reports import Report
from fleetgauge.sources.schemas import TRACES_SCHEMA, extend_schema
from fleetgauge.sources.tables import empty_dataframe
from fleetgauge.sources.trace_store import read_traces, list_trace_files

MEASURES = ("traces", "tokens", "cost_usd", *RATES)

# Grouping keys for each panel.
PANEL_KEYS = {
    "overview": (),
    "by_model": ("model",),
    "by_tenant": ("tenant",),
    "by_day": ("date",),
    "by_model_day": ("date", "model"),
}

PANELS_REPORT = Report(
    "panels.csv",
    "panel string, date date, model string, tenant string, traces bigint, tokens bigint, cost_usd double, "
    "error_rate double, timeout_rate double, halluc_rate double, p50_ms double, p90_ms double, p99_ms double, "
    "quality_score double",
)

_HOUR_COLUMN = "hour_start"
_INPUT_BYTES = "_INPUT_BYTES"


@dataclass(frozen=True)
class DashboardCubes:
    """Hourly and daily cubes by model and tenant, stored in ``folder``. Traces are not filtered or deduplicated."""

    spark: SparkSession
    folder: str

    def refresh(self, data_dir: str) -> None:
        """Refresh both cubes for new and changed days in ``data_dir``, deriving the daily cube from the hourly one."""
        traces = read_traces(self.spark, data_dir)
        versions = get_day_versions(self.spark, data_dir)
        hourly, daily = self._tables()
        hourly_df = refresh_days(
            self.spark,
            hourly.path,
            hourly.schema,
            versions,
            lambda days: _aggregate_hourly(traces.filter(date_partition_filter(days))),
        )
        refresh_days(
            self.spark,
            daily.path,
            daily.schema,
            versions,
            lambda days: _aggregate_daily(
                hourly_df.filter(date_partition_filter(days))
            ),
        )
        (input_bytes,) = (
            list_trace_files(self.spark, data_dir)
            .selectExpr("coalesce(sum(length), 0)")
            .first()
        )
        files.write_marker(
            self.spark, join_path(self.folder, _INPUT_BYTES), str(input_bytes)
        )

    def publish(self, output_dir: str, period: DateRange = ALL_DATES) -> DataFrame:
        """Write the panels, tiles, and spend and latency charts for ``period``, and return the panels."""
        _, daily = self._tables()
        panels_df = PANELS_REPORT.publish(
            _build_panels(period.of(daily.read())), output_dir
        )
        overview, by_model, by_day = (
            panels_df.filter(f"panel = '{name}'")
            for name in ("overview", "by_model", "by_day")
        )

        input_bytes = int(
            files.read_marker(self.spark, join_path(self.folder, _INPUT_BYTES)) or 0
        )
        storage_stats = by_day.select(
            F.count("*").alias("n_partitions"), F.lit(input_bytes / 1e9).alias("gb")
        )
        distinct_counts = panels_df.selectExpr(
            "count(distinct tenant) as tenants", "count(distinct model) as models"
        )
        metrics_df = merge_by_group(
            [overview.withColumnsRenamed(OVERVIEW_COLUMN_ALIASES), distinct_counts]
        ).fillna({"total_traces": 0})
        # The cubes have no price list metadata, so every model is charted and none is flagged as watched.
        models_df = by_model.selectExpr("model", "int(null) as display_order")
        watched_latency = by_day.selectExpr("date", "double(null) as watched_p99_ms")
        charts = {
            panels.TILES: panels.tiles(metrics_df, storage_stats),
            panels.SPEND: panels.model_spend(by_model, models_df),
            panels.LATENCY_BANDS: panels.latency_bands(
                by_day, watched_latency, panels.get_cutover_day(list(daily.days()))
            ),
        }
        run_concurrently(
            self.spark,
            *(partial(chart.publish, df, output_dir) for chart, df in charts.items()),
        )
        return panels_df

    def _tables(self) -> tuple[DayTable, DayTable]:
        hourly_df = _aggregate_hourly(
            empty_dataframe(self.spark, extend_schema(TRACES_SCHEMA, date="date"))
        )
        return tuple(
            DayTable(
                self.spark, join_path(self.folder, name), cube_df.drop("date").schema
            )
            for name, cube_df in (
                ("hourly", hourly_df),
                ("daily", _aggregate_daily(hourly_df)),
            )
        )


def _aggregate_hourly(traces: DataFrame) -> DataFrame:
    latency_sketch = F.kll_sketch_agg_float("latency_ms", LATENCY_SKETCH_K).alias(
        "summary"
    )
    grouped = traces.withColumn(_HOUR_COLUMN, truncate_timestamp("hour")).groupBy(
        _HOUR_COLUMN, *DIMENSIONS
    )
    return grouped.agg(*measure_components(*MEASURES), latency_sketch)


def _aggregate_daily(hourly_df: DataFrame) -> DataFrame:
    return _merge_cells(hourly_df.drop(_HOUR_COLUMN), DIMENSIONS)


def _merge_cells(cube_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in cube_df.columns
        if name not in (*keys, "summary")
    )
    return cube_df.groupBy(*keys).agg(
        *sum_exprs, F.kll_merge_agg_float("summary", LATENCY_SKETCH_K).alias("summary")
    )


def _build_panels(cube_df: DataFrame) -> DataFrame:
    grouping_sets = (
        F.struct(
            F.lit(panel).alias("panel"),
            *(
                F.when(F.lit(key in group_cols), cube_df[key]).alias(key)
                for key in DIMENSIONS
            ),
        )
        for panel, group_cols in PANEL_KEYS.items()
    )
    keys = ("panel", *DIMENSIONS)
    merged_df = _merge_cells(
        cube_df.select(
            F.inline(F.array(*grouping_sets)), *cube_df.drop(*DIMENSIONS).columns
        ),
        keys,
    )
    percentiles_df = merged_df.selectExpr("*", *SKETCH_PERCENTILE_EXPRS)
    return with_quality(
        percentiles_df.select(
            *keys, *map(measure_of_parts, MEASURES), *LATENCY_PERCENTS
        )
    )
