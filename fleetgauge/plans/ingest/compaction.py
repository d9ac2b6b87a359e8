"""Compaction of the small files produced by ingestion into a few time-sorted files per date partition."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.literals import create_literal_df
from fleetgauge.functions.measures import measures
from fleetgauge.operators.joins import join_group_values, lookup_join, merge_by_group
from fleetgauge.operators.running import with_bucket_index
from fleetgauge.plans.ingest.upkeep import require_same_rows
from fleetgauge.sources.day_table import DayTable
from fleetgauge.sources.schemas import build_schema
from fleetgauge.sources.scratch import checkpoint
from fleetgauge.sources.trace_store import TieredStore

ROWS_PER_FILE = 100_000

# Sort key within a day. The source file and row index break ties, even between exact duplicates.
_SORT_KEY_EXPR = "struct(ts, xxhash64(_metadata.file_path, _metadata.row_index) as tie)"


def compact(store: TieredStore, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact each date partition into ``ceil(rows / rows_per_file)`` files with non-overlapping time ranges.

    Skips partitions that already have this layout, with no file empty or over twice the target size. Returns
    daily totals read back from the store, with file counts before and after compaction.
    """
    if rows_per_file < 1:
        raise ValueError(f"a file needs at least one row, not {rows_per_file}")
    store.finish_rewrites()
    files_before = checkpoint(_count_files_by_day(store, "files_before"))
    for tier, days in store.by_tier(store.days()):
        if days_to_compact := _find_days_to_compact(tier, days, rows_per_file):
            _compact_days(tier, days_to_compact, rows_per_file)

    count_aggs = [
        *measures("traces"),
        F.expr("count(distinct trace_id) as distinct_traces"),
    ]
    totals = (
        store.read().groupBy("date").agg(*count_aggs, *measures("tokens", "cost_usd"))
    )
    return merge_by_group(
        [totals, files_before, _count_files_by_day(store, "files_after")], ["date"]
    ).filter("traces > 0")


def _count_files_by_day(table: TieredStore | DayTable, alias: str) -> DataFrame:
    return table.data_files().groupBy("date").agg(F.count("*").alias(alias))


def _find_days_to_compact(
    tier: DayTable, days: set[date], rows_per_file: int
) -> dict[date, int]:
    """Return the row count of each date partition that needs compaction."""
    by_file = tier.read_days(days).groupBy("date", "_metadata.file_path")
    file_stats = by_file.agg(
        F.expr("count(*) as rows"),
        F.expr("min(ts) as first"),
        F.expr("max(ts) as last"),
    )
    overlaps = F.col("first") < F.lag("last").over(
        Window.partitionBy("date").orderBy("first", "last")
    )
    partition_stats = (
        file_stats.withColumn("overlaps", overlaps)
        .groupBy("date")
        .agg(
            F.expr("sum(rows) as rows"),
            F.expr("count(*) as filled"),
            F.expr(f"any(overlaps or rows > {2 * rows_per_file}) as is_misshapen"),
        )
    )
    needs_compaction = (
        f"is_misshapen or files > filled or filled != ceil(rows / {rows_per_file})"
    )
    with_file_counts = merge_by_group(
        [partition_stats, _count_files_by_day(tier, "files")], ["date"]
    )
    return dict(
        with_file_counts.filter(needs_compaction).select("date", "rows").collect()
    )


def _compact_days(
    tier: DayTable, row_counts: dict[date, int], rows_per_file: int
) -> None:
    file_counts = [-(-row_count // rows_per_file) for row_count in row_counts.values()]
    schema = build_schema(date="date", rows="long", files="long", first_file="long")
    plan_rows = zip(
        row_counts, row_counts.values(), file_counts, accumulate(file_counts, initial=0)
    )
    plan = create_literal_df(
        tier.spark, (dict(zip(schema.names, row)) for row in plan_rows), schema
    )

    existing = tier.read_days(row_counts)
    with_sort_key = existing.withColumn("place", F.expr(_SORT_KEY_EXPR))
    ranked = lookup_join(
        _ranked(with_sort_key.select("date", "place")), plan, ["date"], "inner"
    )
    is_file_boundary = (
        "rank > 0 and rank * files div rows > (rank - 1) * files div rows"
    )
    boundaries = (
        ranked.filter(is_file_boundary)
        .groupBy("date")
        .agg(F.expr("sort_array(collect_list(place)) as cuts"))
    )

    with_plan = join_group_values(
        with_sort_key,
        plan.join(boundaries, "date", "left"),
        ["date"],
        row_weight=max(file_counts),
    )
    bucketed = with_bucket_index(
        with_plan, "file_of_day", F.col("place"), F.col("cuts"), max(file_counts) - 1
    )
    with_file_number = bucketed.withColumn(
        "file_number", F.expr("first_file + file_of_day")
    )
    tier.refile(
        with_file_number,
        row_counts,
        sum(file_counts),
        lambda staged: require_same_rows(staged, existing, "compacted"),
    )


def _ranked(sort_keys: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each day, using per-partition offsets so a day can span many tasks."""
    partitioned = checkpoint(
        sort_keys.repartitionByRange("date", "place").withColumn(
            "part", F.spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.partitionBy("date").orderBy("part")) - F.col(
        "count"
    )
    offsets = (
        partitioned.groupBy("date", "part")
        .count()
        .select("date", "part", offset.alias("earlier"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("date", "part").orderBy("place")
    )
    return join_group_values(partitioned, offsets, ["date", "part"]).withColumn(
        "rank", F.col("earlier") + local_rank - 1
    )
