"""Nightly job for a hot/cold tiered store: merge, archive, and report on the full history.

Every step is idempotent, so a rerun both completes an interrupted run and picks up
new input.
"""

from pyspark.sql import SparkSession

from fleetgauge.plans.ingest.labels import merge_reviews
from fleetgauge.plans.ingest.landing import merge_feed
from fleetgauge.plans.ingest.upkeep import archive_expired_days
from fleetgauge.plans.reporting.full_report import publish_report
from fleetgauge.session import timed
from fleetgauge.sources.files import join_path
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.trace_store import (
    TieredStore,
    get_or_create_store,
    publish_layout,
)

HOT_DAYS = 14


def run_nightly(
    spark: SparkSession, data_dir: str, folder: str, hot_days: int = HOT_DAYS
) -> TieredStore:
    """Run the nightly job on the store in ``folder``, initializing it with deduplicated source traces if needed."""
    store = get_or_create_store(spark, data_dir, folder, drop_copies=True)
    archive_expired_days(store, hot_days)

    feed = read_table(spark, data_dir, "request_feed")
    _, merge_seconds = timed(
        merge_feed, feed, read_table(spark, data_dir, "fleet_models"), folder
    )
    merge_reviews(read_table(spark, data_dir, "trace_reviews"), folder)
    archive_expired_days(store, hot_days)

    publish_layout(store, feed.count(), merge_seconds, folder)
    publish_report(
        store.read(),
        read_table(spark, data_dir, "hedge_terms"),
        join_path(folder, "reports"),
    )
    return store
