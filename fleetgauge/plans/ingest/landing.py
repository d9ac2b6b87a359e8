"""Upsert of a delivery feed into a new or existing trace store.

A ledger next to the date partitions records each trace's source delivery. It is written before the
partitions, and a partition in either tier is updated whenever its rows differ from the feed's.
Feeds may therefore arrive in batches, out of order or more than once, and rerunning an interrupted
merge completes it.
"""

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import collect_distinct_dates
from fleetgauge.operators.joins import KeySet, merge_by_group, union_by_name
from fleetgauge.plans.ingest import deliveries, labels
from fleetgauge.session import run_concurrently
from fleetgauge.settings import CUTOVER_DATE
from fleetgauge.sources.day_table import date_partition_filter
from fleetgauge.sources.files import join_path
from fleetgauge.sources.journal import AppendOnlyTable
from fleetgauge.sources.schemas import REQUEST_FEED_SCHEMA, extend_schema, build_schema
from fleetgauge.sources.scratch import checkpoint, stored_copy
from fleetgauge.sources.trace_store import TieredStore, publish_layout, trace_store


def quarantine(spark: SparkSession, folder: str) -> AppendOnlyTable:
    """Return the table of rejected deliveries, which has all feed columns plus a ``reason``."""
    return AppendOnlyTable(
        spark,
        join_path(folder, "quarantine"),
        extend_schema(REQUEST_FEED_SCHEMA, reason="string"),
    )


def get_delivery_ledger(store: TieredStore) -> AppendOnlyTable:
    """Return the delivery ledger: one row per merged delivery, with its trace's new and previous partition dates."""
    schema = build_schema(
        trace_id="long",
        delivery_id="long",
        origin="string",
        date="date",
        previous_date="date",
    )
    return AppendOnlyTable(
        store.spark, join_path(store.path, "_ledgers", "deliveries"), schema
    )


def land_feed(
    feed: DataFrame, fleet_models: DataFrame, folder: str, cutover: date = CUTOVER_DATE
) -> TieredStore:
    """Merge a feed into the store in ``folder`` and write a store summary alongside it."""
    start_time = time.monotonic()
    store = merge_feed(feed, fleet_models, folder, cutover)
    publish_layout(store, feed.count(), time.monotonic() - start_time, folder)
    return store


def merge_feed(
    feed: DataFrame, fleet_models: DataFrame, folder: str, cutover: date = CUTOVER_DATE
) -> TieredStore:
    """Upsert the latest valid delivery for each trace and quarantine the rest.

    Insert-only date partitions are appended to; partitions affected by an update are rewritten.
    Previously merged human verdicts override the delivered labels. Returns the store in ``folder``.
    """
    spark = feed.sparkSession
    store = trace_store(spark, folder)
    store.finish_rewrites()
    validated = deliveries.with_rejection_reason(feed, fleet_models)
    latest = _filter_stale_deliveries(
        checkpoint(deliveries.latest_deliveries(validated)), store
    )
    matched_keys = KeySet(latest.filter("previous_date is not null"), "trace_id")

    with stored_copy(spark, deliveries.mark_superseded(validated, latest)) as staged:
        delivered = deliveries.convert_to_traces(
            staged.filter("reason is null"), cutover
        )
        incoming = labels.apply_current_verdicts(delivered, latest, store)
        *_, insert_days, changed_days = run_concurrently(
            spark,
            lambda: quarantine(spark, folder).append_unseen(
                staged.filter("reason is not null"), "delivery_id"
            ),
            lambda: get_delivery_ledger(store).append(latest.filter("is_new")),
            lambda: collect_distinct_dates(latest.filter("previous_date is null")),
            lambda: _find_changed_days(store, incoming, latest, matched_keys),
        )
        store.rewrite(
            lambda days: matched_keys.drop(store.read_days(days)).unionByName(
                incoming.filter(date_partition_filter(days))
            ),
            changed_days,
        )
        if insert_only_days := set(insert_days) - changed_days:
            store.append(matched_keys.drop(incoming), insert_only_days)
    return store


def with_origin(store: TieredStore) -> DataFrame:
    """Return stored traces with an ``origin`` of ``kept``, ``updated`` or ``inserted``, based on past merges."""
    origins = get_delivery_ledger(store).read().select("trace_id", "origin").distinct()
    return store.read().join(origins, "trace_id", "left").fillna({"origin": "kept"})


def find_affected_days(feed: DataFrame, store: TieredStore) -> list[date]:
    """Return the current and previous partition dates of the traces in an already merged feed."""
    entries = KeySet(feed.filter("trace_id is not null"), "trace_id").keep(
        get_delivery_ledger(store).read()
    )
    return collect_distinct_dates(
        entries.selectExpr("explode(array_compact(array(date, previous_date))) as date")
    )


def _filter_stale_deliveries(latest: DataFrame, store: TieredStore) -> DataFrame:
    """Drop deliveries superseded by one already merged, and return the rest as ledger rows with ``is_new``."""
    incoming_keys = KeySet(latest, "trace_id")
    ledger_entries = incoming_keys.keep(get_delivery_ledger(store).read()).selectExpr(
        "trace_id", "delivery_id as merged_id", "origin"
    )
    # A merge interrupted between the two tiers may have left a trace whose date changed in two partitions.
    date_aggs = [
        F.expr("max(date) as previous_date"),
        F.expr("sort_array(collect_set(date)) as stored_dates"),
    ]
    stored = incoming_keys.keep(store.read()).groupBy("trace_id").agg(*date_aggs)
    combined = merge_by_group([latest, ledger_entries, stored], ["trace_id"])
    current = combined.filter(
        "merged_id is null or delivery_id >= merged_id"
    ).withColumns(
        {
            "origin": F.expr(
                "coalesce(origin, if(previous_date is null, 'inserted', 'updated'))"
            ),
            "is_new": F.expr("delivery_id is distinct from merged_id"),
        }
    )
    return checkpoint(current)


def _find_changed_days(
    store: TieredStore, incoming: DataFrame, latest: DataFrame, matched_keys: KeySet
) -> set[date]:
    """Return the old and new partition dates of stored rows that differ from their incoming replacements."""
    previous_days = collect_distinct_dates(
        latest.selectExpr("explode(stored_dates) as date")
    )
    if not previous_days:
        return set()
    before = matched_keys.keep(store.read_days(previous_days)).withColumn(
        "change", F.lit(-1)
    )
    after = matched_keys.keep(incoming).withColumn("change", F.lit(1))
    net_changes = (
        union_by_name([before, after])
        .groupBy(*incoming.columns)
        .agg(F.sum("change").alias("change"))
    )
    return set(collect_distinct_dates(net_changes.filter("change != 0")))
