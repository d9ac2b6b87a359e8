"""Incremental refresh of date-partitioned tables derived from traces. Unchanged days are not reprocessed."""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.literals import struct_array
from fleetgauge.sources.day_table import DayTable, date_partition_filter
from fleetgauge.sources.schemas import extend_schema, build_schema
from fleetgauge.sources.scratch import checkpoint
from fleetgauge.sources.tables import file_listing_checksum
from fleetgauge.sources.trace_store import has_trace_store, read_traces, trace_store

logger = logging.getLogger(__name__)


def refresh_by_day(
    spark: SparkSession,
    data_dir: str,
    path: str,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally refresh the table at ``path`` from the traces in ``data_dir`` and return the full table.

    ``transform`` maps the traces for a set of days to those days' output rows, which must match
    ``schema``, including its ``date`` column.
    """
    traces = read_traces(spark, data_dir)
    versions = get_day_versions(spark, data_dir)
    return refresh_days(
        spark,
        path,
        schema,
        versions,
        lambda days: transform(traces.filter(date_partition_filter(days))),
    )


def refresh_days(
    spark: SparkSession,
    path: str,
    schema: StructType,
    versions: Mapping[date, int],
    compute_rows: Callable[[Collection[date]], DataFrame],
) -> DataFrame:
    """Recompute missing or stale date partitions and return the full table.

    Each row stores its partition's version, so an interrupted refresh resumes on the next run.
    Partitions that are no longer listed in ``versions`` are retained.
    """
    data_schema = StructType([field for field in schema if field.name != "date"])
    table = DayTable(spark, path, extend_schema(data_schema, day_version="long"))
    stored_versions = dict(
        table.read().select("date", "day_version").distinct().collect()
    )
    stale_days = {
        day: version
        for day, version in versions.items()
        if stored_versions.get(day) != version
    }
    logger.info("%d days of %s are due", len(stale_days), path)
    if stale_days:
        version_entries = struct_array(
            ({"day": day, "version": stale_days[day]} for day in stale_days),
            build_schema(day="date", version="long"),
        )
        table.copy(
            checkpoint(
                compute_rows(stale_days).withColumn(
                    "day_version", F.map_from_entries(version_entries)[F.col("date")]
                )
            ),
            stale_days,
        )
    return table.read().select(schema.names)


def get_day_versions(spark: SparkSession, data_dir: str) -> dict[date, int]:
    """Return a checksum for each day of traces that changes whenever one of that day's files does.

    A trace store only needs a file listing. For a plain table, ``ts`` is read to map files to days.
    """
    if has_trace_store(spark, data_dir):
        files_df = trace_store(spark, data_dir).data_files()
    else:
        metadata_exprs = (
            "file_path as path",
            "file_size as length",
            "file_modification_time as modified",
        )
        files_df = read_traces(spark, data_dir).selectExpr(
            "date", *(f"_metadata.{expr}" for expr in metadata_exprs)
        )
    return dict(
        files_df.distinct().groupBy("date").agg(file_listing_checksum()).collect()
    )
