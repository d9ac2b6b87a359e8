"""The trace store: the 19 trace columns as zstd Parquet, partitioned by date with each file sorted by time."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import ALL_DATES, DateRange, with_date
from fleetgauge.operators.joins import merge_by_group, union_by_name, deduplicate_by_key
from fleetgauge.sources import files, schemas
from fleetgauge.sources.day_table import DayTable, date_partition_filter
from fleetgauge.sources.files import join_path
from fleetgauge.sources.reports import Report
from fleetgauge.sources.scratch import new_scratch_path
from fleetgauge.sources.tables import (
    read_with_inferred_schema,
    read_table,
    list_table_files,
    get_table_path,
)

LAYOUT_REPORT = Report(
    "store_summary.json",
    "total_traces bigint, first_date date, last_date date, n_days bigint, n_partitions bigint, "
    "n_files bigint, bytes bigint, gb double, path string, elapsed_s double, rows_per_s double",
)

# A write may split even a small partition into two files. Each extra file should add at least this many bytes.
MIN_FILE_BYTES = 2**20


@dataclass(frozen=True)
class TieredStore:
    """Hot and cold trace storage tiers, read and written as a single table.

    Each date partition belongs to exactly one tier. While being moved it exists in both, and the hot
    tier takes precedence.
    """

    hot: DayTable
    cold: DayTable

    @property
    def spark(self) -> SparkSession:
        return self.hot.spark

    @property
    def path(self) -> str:
        return self.hot.path

    def without_shuffle(self) -> "TieredStore":
        """Return this store with :meth:`DayTable.without_shuffle` applied to both tiers."""
        return TieredStore(self.hot.without_shuffle(), self.cold.without_shuffle())

    def days(self) -> set[date]:
        """Return the partition dates across both tiers without reading any data."""
        return self.hot.days() | self.cold.days()

    def cold_days(self) -> set[date]:
        """Return the partition dates that exist only in the cold tier."""
        archived_days = self.cold.days()
        return archived_days and archived_days - self.hot.days()

    def by_tier(self, days: Collection[date]) -> list[tuple[DayTable, set[date]]]:
        """Group ``days`` by tier, omitting tiers with no matching days. New days go to the hot tier."""
        archived_days = self.cold_days().intersection(days)
        return [
            (tier, tier_days)
            for tier, tier_days in (
                (self.cold, archived_days),
                (self.hot, set(days) - archived_days),
            )
            if tier_days
        ]

    def read_with_tier(self) -> DataFrame:
        """Read all traces, with a ``tier`` column identifying each row's storage tier."""
        hot_df = self.hot.read().withColumn("tier", F.lit("hot"))
        if archived_days := self.cold_days():
            return hot_df.unionByName(
                self.cold.read_days(archived_days).withColumn("tier", F.lit("cold"))
            )
        return hot_df

    def read(self) -> DataFrame:
        """Read all traces across both tiers."""
        return self.read_with_tier().drop("tier")

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for ``days``, pruning all other partitions."""
        return self.read().filter(date_partition_filter(days))

    def data_files(self) -> DataFrame:
        """List the files used by :meth:`read`, in the format of :meth:`DayTable.data_files`."""
        return union_by_name(
            [
                self.hot.data_files(),
                self.cold.data_files().filter(date_partition_filter(self.cold_days())),
            ]
        )

    def fragmented_days(self) -> set[date]:
        """Return the days with too many small files. Compacting them requires a write with a shuffle."""
        is_fragmented = F.expr(
            f"count(*) > 2 + sum(length) / {MIN_FILE_BYTES} as is_fragmented"
        )
        return {
            row.date
            for row in self.data_files()
            .groupBy("date")
            .agg(is_fragmented)
            .filter("is_fragmented")
            .collect()
        }

    def rewrite(
        self, compute_rows: Callable[[set[date]], DataFrame], days: Collection[date]
    ) -> None:
        """Overwrite ``days`` in their current tiers, calling ``compute_rows`` once per tier with its days."""
        for tier, tier_days in self.by_tier(days):
            tier.rewrite(compute_rows(tier_days), tier_days)

    def append(self, materialized_df: DataFrame, days: Collection[date]) -> None:
        """Append the rows for ``days`` as new files in each partition's current tier."""
        for tier, tier_days in self.by_tier(days):
            tier.append(materialized_df.filter(date_partition_filter(tier_days)))

    def finish_rewrites(self) -> None:
        """Complete the rewrites that an earlier run staged in either tier."""
        self.hot.finish_rewrites()
        self.cold.finish_rewrites()


def trace_store(spark: SparkSession, folder: str) -> TieredStore:
    """Return the store with its hot tier at ``<folder>/traces`` and cold tier at ``<folder>/cold/traces``."""
    paths = (join_path(folder, "traces"), join_path(folder, "cold", "traces"))
    return TieredStore(
        *(
            DayTable(spark, path, schemas.TRACES_SCHEMA, sort_by=("ts",))
            for path in paths
        )
    )


def get_or_create_store(
    spark: SparkSession, data_dir: str, folder: str, drop_copies: bool = False
) -> TieredStore:
    """Return the trace store in ``folder``, loading it from ``data_dir`` if it is missing or partially copied.

    If ``drop_copies`` is set, the load deduplicates traces by ``trace_id``.
    """
    store = trace_store(spark, folder)
    marker_path = join_path(store.path, "_COPY")
    if (
        not files.exists(spark, store.path)
        or files.read_marker(spark, marker_path) == "started"
    ):
        traces = read_traces(spark, data_dir)
        files.write_marker(spark, marker_path, "started")
        store.hot.copy(
            deduplicate_by_key(traces, "trace_id") if drop_copies else traces
        )
        files.write_marker(spark, marker_path, "finished")
    return store


def ensure_store_folder(spark: SparkSession, data_dir: str) -> str:
    """Return ``data_dir`` if it has a trace store; otherwise build one in a scratch directory and return that path."""
    store_dir = (
        data_dir
        if has_trace_store(spark, data_dir)
        else new_scratch_path(spark, "trace-store")
    )
    get_or_create_store(spark, data_dir, store_dir)
    return store_dir


def has_trace_store(spark: SparkSession, data_dir: str) -> bool:
    """Whether a data folder keeps its traces as a store, and not as the table ``traces.parquet``."""
    has_plain_table = files.exists(spark, get_table_path(data_dir, "traces"))
    return not has_plain_table and files.exists(
        spark, trace_store(spark, data_dir).path
    )


def read_traces(
    spark: SparkSession, data_dir: str, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Read the traces in ``date_range``, with a ``date`` column, from a plain table or both tiers of a store."""
    if not has_trace_store(spark, data_dir):
        return date_range.of(with_date(read_table(spark, data_dir, "traces")))
    return date_range.of(trace_store(spark, data_dir).read())


def read_traces_with_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the traces in ``data_dir``, omitting declared columns that are absent from all data files."""
    if not has_trace_store(spark, data_dir):
        return read_with_inferred_schema(spark, data_dir, "traces")
    store = trace_store(spark, data_dir)
    stored_columns = spark.read.parquet(store.path, mergeSchema=True).columns
    return read_traces(spark, data_dir).select(
        *(name for name in schemas.TRACES_SCHEMA.names if name in stored_columns)
    )


def summarize_layout(traces: DataFrame, data_files: DataFrame) -> DataFrame:
    """Return a single-row summary of the date range, total size, and trace, partition and file counts."""
    trace_stats = (
        traces.groupBy("date")
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) as total_traces",
            "min(date) as first_date",
            "max(date) as last_date",
            "coalesce(bigint(datediff(max(date), min(date))) + 1, 0) as n_days",
            "count(*) as n_partitions",
        )
    )
    file_stats = data_files.selectExpr(
        "count(*) as n_files", "coalesce(sum(length), 0) as bytes"
    )
    return merge_by_group([trace_stats, file_stats]).withColumn(
        "gb", F.expr("bytes / 1e9")
    )


def list_trace_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files used by :func:`read_traces`, including each file's ``length``."""
    if has_trace_store(spark, data_dir):
        return trace_store(spark, data_dir).data_files()
    return list_table_files(spark, data_dir, "traces")


def publish_layout(
    store: TieredStore, rows_ingested: int, elapsed_s: float, folder: str
) -> DataFrame:
    """Write a JSON report of the layout across both tiers and this run's ingestion throughput."""
    run_metrics = {
        "path": F.lit(store.path),
        "elapsed_s": F.lit(elapsed_s),
        "rows_per_s": F.try_divide(F.lit(rows_ingested), F.lit(elapsed_s)),
    }
    return LAYOUT_REPORT.publish(
        summarize_layout(store.read(), store.data_files()).withColumns(run_metrics),
        folder,
    )
