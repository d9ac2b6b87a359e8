"""Merging of human review verdicts into the hallucination labels of traces.

As with deliveries, the latest reviews are written to a ledger before the date partitions, so reviews may
arrive out of order or more than once. The ledger also retains reviews of failed and unknown traces, so a
verdict applies to any successful version of its trace that is ingested later.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.joins import BROADCAST_ROWS, KeySet, lookup_join
from fleetgauge.session import run_concurrently
from fleetgauge.sources.day_table import date_partition_filter
from fleetgauge.sources.files import exists, join_path
from fleetgauge.sources.journal import AppendOnlyTable
from fleetgauge.sources.schemas import TRACE_REVIEWS_SCHEMA, extend_schema, build_schema
from fleetgauge.sources.scratch import checkpoint
from fleetgauge.sources.trace_store import TieredStore, trace_store


def unmatched_reviews(spark: SparkSession, folder: str) -> AppendOnlyTable:
    """Return the table of reviews that had no matching trace in the store when they arrived."""
    return AppendOnlyTable(
        spark, join_path(folder, "unmatched_reviews"), TRACE_REVIEWS_SCHEMA
    )


def get_review_ledger(store: TieredStore) -> AppendOnlyTable:
    """Return the review ledger: one row per accepted review, with the trace's original, unreviewed label.

    A delivery of a reviewed trace supplies a new original label and adds a row with its ``delivery_id``.
    """
    review_schema = build_schema(
        trace_id="long",
        review_id="long",
        reviewed_at="timestamp_ntz",
        verdict="boolean",
    )
    schema = extend_schema(review_schema, previous_label="boolean", delivery_id="long")
    return AppendOnlyTable(
        store.spark, join_path(store.path, "_ledgers", "reviews"), schema
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review with a non-null verdict for each trace, breaking ties by highest id."""
    columns = [name for name in reviews.columns if name != "trace_id"]
    order_columns = [
        name for name in ("reviewed_at", "review_id", "delivery_id") if name in columns
    ]
    latest = F.max_by(F.struct(*columns), F.struct(*order_columns)).alias("winner")
    return (
        reviews.filter("verdict is not null")
        .groupBy("trace_id")
        .agg(latest)
        .select("trace_id", "winner.*")
    )


def apply_verdicts(traces: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Relabel successful traces from ``verdicts``, which must be stored or checkpointed, with one row per trace."""
    joined = lookup_join(
        traces, verdicts.select("trace_id", "verdict"), ["trace_id"], "left"
    )
    label = F.expr("coalesce(if(status = 'ok', verdict, null), is_hallucination)")
    return joined.withColumn("is_hallucination", label).drop("verdict")


def get_current_verdicts(traces: DataFrame, store: TieredStore) -> DataFrame | None:
    """Return the latest ledger row for each reviewed trace in ``traces``, or None if no review was ever merged."""
    ledger = get_review_ledger(store)
    if not exists(store.spark, ledger.path):
        return None
    return checkpoint(
        get_latest_reviews(KeySet(traces, "trace_id").keep(ledger.read()))
    )


def apply_current_verdicts(
    incoming: DataFrame, deliveries: DataFrame, store: TieredStore
) -> DataFrame:
    """Apply existing verdicts to incoming traces and record their original labels in the ledger."""
    verdicts = get_current_verdicts(deliveries, store)
    if verdicts is None:
        return incoming
    original_labels = incoming.selectExpr(
        "trace_id", "is_hallucination as own_label"
    ).join(deliveries.selectExpr("trace_id", "delivery_id as own_delivery"), "trace_id")
    unrecorded = verdicts.join(original_labels, "trace_id").filter(
        "delivery_id is distinct from own_delivery"
    )
    updated_columns = {
        "previous_label": F.col("own_label"),
        "delivery_id": F.col("own_delivery"),
    }
    get_review_ledger(store).append(unrecorded.withColumns(updated_columns))
    return apply_verdicts(incoming, verdicts)


def merge_reviews(reviews: DataFrame, folder: str) -> TieredStore:
    """Merge reviews into the store in ``folder``, rewriting only date partitions where a label changes."""
    spark = reviews.sparkSession
    store = trace_store(spark, folder)
    store.finish_rewrites()
    reviewed_keys = KeySet(reviews, "trace_id")
    stored = checkpoint(
        reviewed_keys.keep(store.read())
        .select("trace_id", "date", "status", "is_hallucination")
        .distinct()
    )

    existing_reviews = get_latest_reviews(
        reviewed_keys.keep(get_review_ledger(store).read())
    )
    review_columns = ["trace_id", "review_id", "reviewed_at", "verdict"]
    ledger_state = existing_reviews.selectExpr(
        "trace_id", "review_id as merged_id", "previous_label", "delivery_id"
    )
    latest_reviews = checkpoint(
        get_latest_reviews(
            reviews.select(review_columns).union(
                existing_reviews.select(review_columns)
            )
        )
        .join(stored, "trace_id", "left")
        .join(ledger_state, "trace_id", "left")
        .withColumn(
            "previous_label",
            F.expr("if(merged_id is null, is_hallucination, previous_label)"),
        )
    )
    changes = latest_reviews.filter(
        "status = 'ok' and verdict is distinct from is_hallucination"
    )
    unmatched = lookup_join(reviews, stored, ["trace_id"], "left_anti").distinct()

    *_, changes_by_day = run_concurrently(
        spark,
        lambda: unmatched_reviews(spark, folder).append_unseen(unmatched, "review_id"),
        lambda: get_review_ledger(store).append(
            latest_reviews.filter("review_id is distinct from merged_id")
        ),
        lambda: dict(changes.groupBy("date").count().collect()),
    )

    def relabel_days(days: Collection[date]) -> DataFrame:
        verdicts = (
            changes.filter(date_partition_filter(days))
            .select("trace_id", "verdict")
            .distinct()
        )
        return apply_verdicts(store.read_days(days), verdicts)

    fragmented = store.fragmented_days() if changes_by_day else set()
    batches = _plan_broadcast_batches(
        {day: count for day, count in changes_by_day.items() if day not in fragmented}
    )
    for batch in batches:
        store.without_shuffle().rewrite(relabel_days, batch)
    store.rewrite(relabel_days, set(changes_by_day).difference(*batches))
    return store


def with_deciding_review(traces: DataFrame, store: TieredStore) -> DataFrame:
    """Add the ``review_id`` that determined each stored trace's label, and its ``previous_label``."""
    latest_reviews = get_latest_reviews(get_review_ledger(store).read()).select(
        "trace_id", "review_id", "previous_label"
    )
    joined = traces.join(
        latest_reviews.withColumn("status", F.lit("ok")), ["trace_id", "status"], "left"
    )
    return joined.withColumn(
        "previous_label",
        F.expr("if(review_id is null, is_hallucination, previous_label)"),
    )


def get_label_history(store: TieredStore) -> DataFrame:
    """Return each stored trace's label before and after review, and the id of the review that determined it."""
    with_reviews = with_deciding_review(store.read(), store)
    return with_reviews.select(
        "trace_id", "previous_label", "is_hallucination", "review_id"
    )


def _plan_broadcast_batches(changes_by_day: Mapping[date, int]) -> list[set[date]]:
    """Group days into batches whose changes fit in one broadcast. Days that exceed the limit alone are excluded."""
    batches, remaining_capacity = [], 0
    for day, change_count in sorted(changes_by_day.items()):
        if change_count > BROADCAST_ROWS:
            continue
        if change_count > remaining_capacity:
            batches.append(set())
            remaining_capacity = BROADCAST_ROWS
        batches[-1].add(day)
        remaining_capacity -= change_count
    return batches
