"""Hourly and daily usage cubes, pre-aggregated so dashboards do not have to scan raw traces."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import truncate_timestamp, with_date
from fleetgauge.functions.numeric import sum_or_zero
from fleetgauge.plans.ingest.landing import find_affected_days, merge_feed
from fleetgauge.session import run_concurrently
from fleetgauge.sources import files
from fleetgauge.sources.day_table import DayTable
from fleetgauge.sources.files import join_path
from fleetgauge.sources.schemas import build_schema
from fleetgauge.sources.scratch import checkpoint
from fleetgauge.sources.trace_store import TieredStore

_DIMENSION_TYPES = {"model": "string", "tenant": "string"}
_MEASURE_TYPES = {
    "traces": "long",
    "failures": "long",
    "tokens": "long",
    "cost_usd": "double",
}


class UsageCubes:
    """The hourly and daily cubes in a job's folder. Date partitions are always fully recomputed, never incremented."""

    def __init__(self, spark: SparkSession, folder: str):
        hourly_schema = build_schema(
            hour_start="timestamp_ntz", **_DIMENSION_TYPES, **_MEASURE_TYPES
        )
        self.hourly = DayTable(
            spark,
            join_path(folder, "hourly_cube"),
            hourly_schema,
            sort_by=("hour_start",),
        )
        self.daily = DayTable(
            spark,
            join_path(folder, "daily_cube"),
            build_schema(**_DIMENSION_TYPES, **_MEASURE_TYPES),
        )
        self._spark, self._folder = spark, folder

    def start_from(self, store: TieredStore) -> None:
        """Backfill both cubes from the entire store, unless a previous run already did."""
        files.run_once(
            self._spark,
            join_path(self.daily.path, "_FILLED"),
            lambda: self._recompute(store.read(), ()),
        )

    def apply_feed(self, feed: DataFrame, fleet_models: DataFrame) -> None:
        """Merge a feed into the folder's trace store and recompute the affected date partitions."""
        store = merge_feed(feed, fleet_models, self._folder)
        days = find_affected_days(feed, store)
        self._recompute(store.read_days(days), days)

    def _recompute(self, traces: DataFrame, days: Collection[date]) -> None:
        hourly = checkpoint(with_date(_aggregate_hourly(traces), "hour_start"))
        daily = hourly.groupBy("date", *_DIMENSION_TYPES).agg(
            *(F.sum(name).alias(name) for name in _MEASURE_TYPES)
        )
        run_concurrently(
            self._spark,
            lambda: self.hourly.copy(hourly, days),
            lambda: self.daily.copy(daily, days),
        )


def _aggregate_hourly(traces: DataFrame) -> DataFrame:
    return (
        traces.withColumn("hour_start", truncate_timestamp("hour"))
        .groupBy("hour_start", *_DIMENSION_TYPES)
        .agg(
            F.expr("count(*) as traces"),
            F.expr("count_if(status != 'ok') as failures"),
            sum_or_zero("total_tokens").alias("tokens"),
            sum_or_zero("cost_usd").alias("cost_usd"),
        )
    )
