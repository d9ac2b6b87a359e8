"""Entry points that write and maintain a trace store and return results read back from it.

Each takes an ``output_dir``, which defaults to a new folder in shared scratch space. Jobs that need
a populated store use the one in that folder, initializing it from the input traces if it does not
exist. Jobs are idempotent: a rerun completes an interrupted run and otherwise changes nothing.
"""

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.measures import measures
from fleetgauge.plans.ingest import (
    compaction,
    deliveries,
    labels,
    landing,
    layouts,
    upkeep,
)
from fleetgauge.plans.ingest.cubes import UsageCubes
from fleetgauge.settings import CUTOVER_DATE
from fleetgauge.sources.files import join_path
from fleetgauge.sources.scratch import new_scratch_path
from fleetgauge.sources.tables import read_with_inferred_schema, read_table
from fleetgauge.sources.trace_store import (
    has_trace_store,
    get_or_create_store,
    publish_layout,
    read_traces,
    trace_store,
)


def land_traces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, price and store gateway deliveries, quarantine the rejected ones and write a store summary."""
    store = landing.land_feed(
        *_read_feed_and_prices(spark, data_dir),
        output_dir or new_scratch_path(spark, "landing"),
    )
    return store.read()


def feed_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected deliveries and return them with their rejection reasons."""
    quarantine = landing.quarantine(
        spark, output_dir or new_scratch_path(spark, "quarantine")
    )
    quarantine.append_unseen(
        deliveries.get_rejected_deliveries(*_read_feed_and_prices(spark, data_dir)),
        "delivery_id",
    )
    return quarantine.read().select("delivery_id", "trace_id", "received_at", "reason")


def store_layout_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy new or changed days of traces into the store and summarize its rows and files."""
    folder = output_dir or new_scratch_path(spark, "store-layout")
    store = trace_store(spark, folder)
    start_time = time.monotonic()
    copied = upkeep.copy_changed_days(store, data_dir)
    return publish_layout(store, copied, time.monotonic() - start_time, folder).drop(
        "path", "elapsed_s", "rows_per_s"
    )


def upsert_feed_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected requests into the trace store, and return each trace with its origin."""
    folder = output_dir or new_scratch_path(spark, "upsert")
    get_or_create_store(spark, data_dir, folder, drop_copies=True)
    merged = landing.with_origin(
        landing.merge_feed(*_read_feed_and_prices(spark, data_dir), folder)
    )
    return merged.select(
        "trace_id", "date", "origin", "model", "status", "total_tokens", "cost_usd"
    )


def merge_review_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Override stored hallucination labels with human verdicts and return the label history."""
    folder = output_dir or new_scratch_path(spark, "review-labels")
    get_or_create_store(spark, data_dir, folder, drop_copies=True)
    return labels.get_label_history(
        labels.merge_reviews(read_table(spark, data_dir, "trace_reviews"), folder)
    )


def rebuild_day_partition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = CUTOVER_DATE,
) -> DataFrame:
    """Deduplicate and reprice one date partition, then return daily totals for the entire store."""
    store = get_or_create_store(
        spark, data_dir, output_dir or new_scratch_path(spark, "rebuild-day")
    )
    upkeep.rebuild_day(store, day, read_table(spark, data_dir, "fleet_models"))
    daily = store.read().groupBy("date").agg(*measures("traces", "cost_usd"))
    return daily.withColumn("rebuilt", F.col("date") == day)


def cold_tier_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hot_days: int = upkeep.HOT_DAYS,
) -> DataFrame:
    """Archive older date partitions to the cold tier, then return daily totals across both tiers."""
    store = get_or_create_store(
        spark, data_dir, output_dir or new_scratch_path(spark, "tiers")
    )
    upkeep.archive_expired_days(store, hot_days)
    return (
        store.read_with_tier()
        .groupBy("date", "tier")
        .agg(*measures("traces", "tokens", "cost_usd"))
    )


def compact_trace_store(
    spark: SparkSession, data_dir: str, rows_per_file: int = compaction.ROWS_PER_FILE
) -> DataFrame:
    """Compact the store in ``data_dir`` in place into a few time-sorted files per day, then return daily totals."""
    if not has_trace_store(spark, data_dir):
        raise FileNotFoundError(f"{data_dir} holds no trace store to compact")
    return compaction.compact(trace_store(spark, data_dir), rows_per_file)


def hourly_cube_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the usage cubes from the traces, refresh them with the feed and return the hourly cube."""
    folder = output_dir or new_scratch_path(spark, "cubes")
    cubes = UsageCubes(spark, folder)
    cubes.start_from(get_or_create_store(spark, data_dir, folder, drop_copies=True))
    cubes.apply_feed(*_read_feed_and_prices(spark, data_dir))
    return cubes.hourly.read().drop("date")


def tenant_bucketed_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = layouts.TENANT_BUCKETS,
) -> DataFrame:
    """Write traces partitioned by date and tenant bucket, then return totals per day and tenant."""
    folder = output_dir or new_scratch_path(spark, "tenant-store")
    store = layouts.TenantStore.open(
        spark, join_path(folder, "traces_by_tenant"), buckets
    )
    store.write(read_traces(spark, data_dir))
    return (
        store.read()
        .groupBy("date", "tenant", "tenant_bucket")
        .agg(*measures("traces", "cost_usd"))
    )


def merged_schema_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write current and legacy traces to one folder, read them with a merged schema and return daily totals."""
    path = join_path(
        output_dir or new_scratch_path(spark, "mixed-store"), "mixed_traces"
    )
    for name in ("traces", "legacy_traces"):
        layouts.append_with_batch_schema(
            read_with_inferred_schema(spark, data_dir, name), path, name
        )
    return layouts.compute_daily_column_coverage(
        layouts.read_with_merged_schema(spark, path)
    )


def _read_feed_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "request_feed"), read_table(
        spark, data_dir, "fleet_models"
    )
