"""SparkSession setup for the CLI, plus helpers for timing jobs and running them concurrently."""

import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative fits and reports generate more distinct stages than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a per-session class loader, codegen makes a network request for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE renders the plan as text after every stage; simple mode is the cheapest.
    "spark.sql.ui.explainMode": "simple",
    # Streaming aggregations accept arbitrarily late rows and never evict state, so it outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("fleetgauge").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in submission order. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def timed(job: Callable[..., Any], *arguments: Any) -> tuple[Any, float]:
    """Run ``job`` and return its result and the elapsed time in seconds."""
    start_time = time.monotonic()
    return job(*arguments), time.monotonic() - start_time
