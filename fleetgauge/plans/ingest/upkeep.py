"""Trace store maintenance: sync from the source table, rebuild a partition, and move partitions between tiers."""

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetgauge.functions.billing import list_price_cost
from fleetgauge.functions.calendar import collect_distinct_dates
from fleetgauge.operators.joins import KeySet
from fleetgauge.plans.ingest.deliveries import with_prices
from fleetgauge.plans.ingest.labels import get_current_verdicts, apply_verdicts
from fleetgauge.plans.ingest.landing import get_delivery_ledger
from fleetgauge.sources import files
from fleetgauge.sources.day_table import DayTable, date_partition_filter
from fleetgauge.sources.derived import get_day_versions
from fleetgauge.sources.files import join_path
from fleetgauge.sources.trace_store import (
    TieredStore,
    has_trace_store,
    read_traces,
    trace_store,
)

HOT_DAYS = 30


def copy_changed_days(store: TieredStore, data_dir: str) -> int:
    """Rewrite the date partitions whose source files changed since the last copy; return their source row count.

    Delivered traces and human verdicts already merged into the store are preserved.
    """
    spark = store.spark
    if (
        has_trace_store(spark, data_dir)
        and trace_store(spark, data_dir).path == store.path
    ):
        return 0
    marker_path = join_path(store.path, "_COPIED_VERSIONS")
    copied_versions = json.loads(files.read_marker(spark, marker_path) or "{}")
    versions = {
        day.isoformat(): version
        for day, version in get_day_versions(spark, data_dir).items()
    }
    changed_days = {
        date.fromisoformat(day)
        for day in copied_versions | versions
        if copied_versions.get(day) != versions.get(day)
    }
    source_df = read_traces(spark, data_dir)
    ledger = get_delivery_ledger(store)

    def build_partitions(days: Collection[date]) -> DataFrame:
        df = source_df.filter(date_partition_filter(days))
        if files.exists(spark, ledger.path):
            delivered_ids = KeySet(ledger.read(), "trace_id")
            df = delivered_ids.drop(df).unionByName(
                delivered_ids.keep(store.read_days(days))
            )
        verdicts = get_current_verdicts(df, store)
        return df if verdicts is None else apply_verdicts(df, verdicts)

    store.finish_rewrites()
    store.rewrite(build_partitions, changed_days)
    files.write_marker(spark, marker_path, json.dumps(versions))
    return source_df.filter(date_partition_filter(changed_days)).count()


def rebuild_day(store: TieredStore, day: date, fleet_models: DataFrame) -> None:
    """Deduplicate and reprice a day's traces, keeping the existing cost where a new one cannot be computed."""

    def deduplicate_and_reprice(days: Collection[date]) -> DataFrame:
        priced_df = with_prices(store.read_days(days).distinct(), fleet_models)
        return priced_df.withColumn(
            "cost_usd", F.coalesce(list_price_cost(), "cost_usd")
        )

    store.finish_rewrites()
    store.rewrite(deduplicate_and_reprice, store.days() & {day})


def archive_expired_days(store: TieredStore, hot_days: int = HOT_DAYS) -> list[date]:
    """Keep only the data's latest ``hot_days`` calendar days in the hot tier; return the newly archived days.

    A partition is retired from a tier only after its copy in the other tier has been read back and
    verified. Each tier's ``retired_folders()`` then lists what can be purged. Cold partitions are restored
    to the hot tier if the retention window has grown, or if corrections have emptied the latest days.
    """
    if hot_days < 1:
        raise ValueError(f"at least one day must stay hot, not {hot_days}")
    store.finish_rewrites()
    days = collect_distinct_dates(store.read())
    archived_days = store.cold_days()
    recent_days = {day for day in days if (days[-1] - day).days < hot_days}
    expired_days = sorted(set(days) - recent_days - archived_days)
    _move_days(store, expired_days, store.hot, store.cold, "cold")
    _move_days(store, recent_days & archived_days, store.cold, store.hot, "hot")
    return expired_days


def require_same_rows(
    copy_df: DataFrame, original_df: DataFrame, copy_label: str
) -> None:
    """Raise if any day's row count or checksum differs between the two DataFrames, ignoring row order."""
    actual = _compute_daily_checksums(copy_df)
    expected = _compute_daily_checksums(original_df)
    for day in sorted(actual | expected):
        if actual.get(day) != expected.get(day):
            raise RuntimeError(
                f"the {copy_label} copy of {day} differs from the original, which is kept"
            )


def _move_days(
    store: TieredStore,
    days: Collection[date],
    source: DayTable,
    target: DayTable,
    target_tier: str,
) -> None:
    if days:
        fragmented_days = store.fragmented_days().intersection(days)
        for table, days_to_write in (
            (target, fragmented_days),
            (target.without_shuffle(), set(days) - fragmented_days),
        ):
            if days_to_write:
                table.rewrite(source.read_days(days_to_write), days_to_write)
        require_same_rows(target.read_days(days), source.read_days(days), target_tier)
        for day in sorted(days):
            source.retire(day)


def _compute_daily_checksums(df: DataFrame) -> dict[date, Row]:
    """Return the row count and a checksum over all columns for each day."""
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    return {
        row.date: row
        for row in df.groupBy("date").agg(F.count("*"), checksum).collect()
    }
