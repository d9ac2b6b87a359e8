"""Parquet tables partitioned by ``date=YYYY-MM-DD``, supporting file appends and whole-partition overwrites."""

import posixpath
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.calendar import collect_distinct_dates
from fleetgauge.operators.joins import null_safe_join
from fleetgauge.session import get_shuffle_partitions
from fleetgauge.sources import files
from fleetgauge.sources.files import join_path
from fleetgauge.sources.schemas import conform_to_schema, extend_schema, build_schema
from fleetgauge.sources.scratch import checkpoint, stored_copy
from fleetgauge.sources.tables import empty_dataframe, read_if_exists

MAX_ROWS_PER_FILE = 5_000_000

# Approximate maximum number of newly computed rows that one task sorts and writes.
TASK_ROWS = 1_000_000

# Parquet readers skip names that start with an underscore.
_STAGING = "_staging"
_DAYS = "_DAYS"
_FILES = "_FILES"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_RETIRED = "_RETIRED"


def partitioned_writer(
    rows: DataFrame,
    folders: Sequence[str],
    sort_by: Sequence[str],
    needed_tasks: int = 1,
) -> DataFrameWriter:
    """Return a zstd writer that partitions ``rows`` by the ``folders`` columns and sorts each file.

    Rows are range-partitioned on the sort order, so a skewed day is spread across many tasks that
    write non-overlapping files. Even exact duplicates are split, by source partition ID. Sampling the
    range bounds scans ``rows`` an extra time, so materialize expensive inputs first. Overwrite mode
    replaces only the partitions that receive rows. The write uses ``needed_tasks`` tasks if that
    exceeds the session's shuffle partition count.
    """
    range_cols = [*folders, *sort_by, F.spark_partition_id()]
    if needed_tasks > get_shuffle_partitions(rows.sparkSession):
        return _build_sorted_writer(
            rows.repartitionByRange(needed_tasks, *range_cols), folders, sort_by
        )
    return _build_sorted_writer(rows.repartitionByRange(*range_cols), folders, sort_by)


def _build_sorted_writer(
    rows: DataFrame, folders: Sequence[str], sort_by: Sequence[str]
) -> DataFrameWriter:
    writer = rows.sortWithinPartitions(*folders, *sort_by).write.partitionBy(*folders)
    return writer.options(
        compression="zstd",
        partitionOverwriteMode="dynamic",
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    )


def date_partition_filter(days: Collection[date]) -> Column:
    """Return a predicate on ``date`` that prunes all partitions outside ``days``."""
    date_literals = ", ".join(f"date'{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"date in ({date_literals})") if days else F.lit(False)


@dataclass(frozen=True)
class DayTable:
    """A date-partitioned table at ``path``. ``columns`` is the data file schema, excluding ``date``.

    Concurrent writers are not supported. Other Parquet readers see the same rows, except that they
    also see retired partitions until those are purged.
    """

    spark: SparkSession
    path: str
    columns: StructType
    sort_by: tuple[str, ...] = ()
    shuffles: bool = True

    @property
    def schema(self) -> StructType:
        return extend_schema(self.columns, date="date")

    def without_shuffle(self) -> "DayTable":
        """Return a handle to this table that overwrites partitions without a shuffle.

        Use it for unshuffled rows read from a ``DayTable``, which are already clustered by date and sort key.
        """
        return replace(self, shuffles=False)

    def read(self) -> DataFrame:
        """All rows. The days of an interrupted rewrite are read from their staged copy."""
        rows = read_if_exists(self.spark, self.path, self.schema)
        if retired_days := self._days_marked(_RETIRED):
            rows = rows.filter(~date_partition_filter(retired_days))
        for stage in self._unpublished_stages():
            staged_rows, days = self._read_stage(stage)
            rows = rows.filter(~date_partition_filter(days)).unionByName(staged_rows)
        return rows

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for ``days``, pruning all other partitions."""
        return self.read().filter(date_partition_filter(days))

    def days(self) -> set[date]:
        """Return the dates of all non-retired partitions without reading any data."""
        folders = files.glob_paths(self.spark, join_path(self.path, "date=*"))
        staged_days = {
            day
            for stage in self._unpublished_stages()
            for day in self._staged_days(stage)
        }
        return staged_days | {
            _parse_partition_date(folder) for folder in folders
        } - self._days_marked(_RETIRED)

    def data_files(self) -> DataFrame:
        """List ``date``, ``path``, ``length`` and ``modified`` for the files in :meth:`days` without opening them."""
        if not (days := self.days()):
            return empty_dataframe(
                self.spark,
                build_schema(
                    date="date", path="string", length="long", modified="timestamp"
                ),
            )
        listing = (
            self.spark.read.format("binaryFile")
            .load(self.path)
            .filter(date_partition_filter(days))
        )
        return listing.selectExpr(
            "date", "path", "length", "modificationTime as modified"
        )

    def write(self, rows: DataFrame, days: Collection[date] = ()) -> None:
        """Materialize ``rows`` once and :meth:`copy` them into the table, sizing parallelism by row count."""
        with stored_copy(self.spark, conform_to_schema(rows, self.schema)) as stored:
            self.copy(stored, days, stored.count() // TASK_ROWS + 1)

    def copy(
        self, rows: DataFrame, days: Collection[date] = (), needed_tasks: int = 1
    ) -> None:
        """Overwrite every partition present in ``rows``, and truncate any of ``days`` that receives no rows.

        Use this for rows persisted elsewhere, which can be scanned repeatedly and reread after a
        failure. For rows read from this table, use :meth:`rewrite`.
        """
        self.finish_rewrites()
        self._publish(rows, days, needed_tasks=needed_tasks)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``, so no partition retains results from an earlier fit."""
        self.write(rows, self.days())

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files. Not idempotent. Retired partitions that receive rows are overwritten."""
        if retired_days := self._days_marked(_RETIRED):
            self._publish(rows.filter(date_partition_filter(retired_days)), ())
            rows = rows.filter(~date_partition_filter(retired_days))
        partitioned_writer(
            conform_to_schema(rows, self.schema), ["date"], self.sort_by
        ).parquet(self.path, "append")

    def rewrite(self, rows: DataFrame, days: Collection[date]) -> None:
        """Overwrite the ``days`` partitions with ``rows``, without losing data if interrupted.

        The new data is fully staged before any partition is replaced. Call
        :meth:`finish_rewrites` before reading the data that ``rows`` is derived from.
        """
        self._refuse_if_interrupted()
        if not days:
            return
        if self.days().isdisjoint(days):
            self._publish(rows, ())
        else:
            self._commit(self._stage(conform_to_schema(rows, self.schema), days))

    def refile(
        self,
        rows: DataFrame,
        days: Collection[date],
        file_count: int,
        validate: Callable[[DataFrame], None],
    ) -> None:
        """Like :meth:`rewrite`, but write one file per ``file_number``, a zero-based index across all days.

        ``validate`` is called on the staged rows before the commit; if it raises, the existing data is kept.
        """
        self._refuse_if_interrupted()
        stage = self._stage(
            conform_to_schema(rows, extend_schema(self.schema, file_number="integer")),
            days,
        )
        files.write_marker(self.spark, join_path(stage, _FILES), str(file_count))
        validate(self._read_stage(stage)[0])
        self._commit(stage)

    def finish_rewrites(self) -> None:
        """Complete any rewrite that a previous run staged but did not publish."""
        for stage in self._unpublished_stages():
            self._publish_stage(stage)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows``, replacing existing rows that match on ``date`` and ``keys``."""
        self.finish_rewrites()
        rows = checkpoint(conform_to_schema(rows, self.schema))
        days = collect_distinct_dates(rows)
        unmatched_rows = null_safe_join(
            self.read_days(days),
            rows.select("date", *keys),
            ["date", *keys],
            "left_anti",
        )
        self.rewrite(unmatched_rows.unionByName(rows), days)

    def retire(self, day: date) -> None:
        """Soft-delete a partition. Its files remain until the directory's owner purges them."""
        files.write_marker(self.spark, join_path(self.folder_of(day), _RETIRED))

    def retired_folders(self) -> list[str]:
        """Return the retired partition directories, which are no longer read and are safe to purge."""
        return [self.folder_of(day) for day in sorted(self._days_marked(_RETIRED))]

    def folder_of(self, day: date) -> str:
        """Return the partition directory for ``day``."""
        return join_path(self.path, f"date={day.isoformat()}")

    def _refuse_if_interrupted(self) -> None:
        if self._unpublished_stages():
            raise RuntimeError(
                f"{self.path} has an interrupted rewrite; call finish_rewrites() first"
            )

    def _stage(self, rows: DataFrame, days: Collection[date]) -> str:
        stage = join_path(self.path, _STAGING, uuid.uuid4().hex)
        rows.write.parquet(join_path(stage, "rows"), compression="zstd")
        files.write_marker(
            self.spark, join_path(stage, _DAYS), " ".join(map(date.isoformat, days))
        )
        return stage

    def _commit(self, stage: str) -> None:
        files.write_marker(self.spark, join_path(stage, _READY))
        self._publish_stage(stage)
        self._discard_own_stage(stage)

    def _publish(
        self,
        rows: DataFrame,
        days: Collection[date],
        file_count: int = 0,
        needed_tasks: int = 1,
    ) -> None:
        existing_days = self.days().intersection(days) if days else set()
        days_to_truncate = (
            existing_days.difference(collect_distinct_dates(rows))
            if existing_days
            else ()
        )
        if file_count:
            repartitioned = conform_to_schema(
                rows.repartitionById(file_count, "file_number"), self.schema
            )
            writer = _build_sorted_writer(repartitioned, ["date"], self.sort_by).option(
                "maxRecordsPerFile", 0
            )
        elif self.shuffles:
            writer = partitioned_writer(
                conform_to_schema(rows, self.schema),
                ["date"],
                self.sort_by,
                needed_tasks,
            )
        else:
            writer = _build_sorted_writer(
                conform_to_schema(rows, self.schema), ["date"], self.sort_by
            )
        writer.parquet(self.path, "overwrite")
        for day in days_to_truncate:
            empty_dataframe(self.spark, self.columns).write.parquet(
                self.folder_of(day), "overwrite", compression="zstd"
            )

    def _days_marked(self, marker: str) -> set[date]:
        return {
            _parse_partition_date(folder)
            for folder in self._folders_marked("date=*", marker)
        }

    def _folders_marked(self, pattern: str, marker: str) -> set[str]:
        return set(
            map(
                posixpath.dirname,
                files.glob_paths(self.spark, join_path(self.path, pattern, marker)),
            )
        )

    def _unpublished_stages(self) -> set[str]:
        staging_glob = join_path(_STAGING, "*")
        return self._folders_marked(staging_glob, _READY) - self._folders_marked(
            staging_glob, _PUBLISHED
        )

    def _staged_days(self, stage: str) -> list[date]:
        return [
            date.fromisoformat(day)
            for day in files.read_marker(self.spark, join_path(stage, _DAYS)).split()
        ]

    def _read_stage(
        self, stage: str, **extra_columns: str
    ) -> tuple[DataFrame, list[date]]:
        rows = self.spark.read.schema(
            extend_schema(self.schema, **extra_columns)
        ).parquet(join_path(stage, "rows"))
        return rows, self._staged_days(stage)

    def _publish_stage(self, stage: str) -> None:
        file_count = int(files.read_marker(self.spark, join_path(stage, _FILES)) or 0)
        self._publish(*self._read_stage(stage, file_number="integer"), file_count)
        files.write_marker(self.spark, join_path(stage, _PUBLISHED))

    def _discard_own_stage(self, stage: str) -> None:
        """Delete the staging directory created by the current rewrite. Never pass one from another run."""
        # Delete the ready marker first so that a partially deleted stage is never published.
        for path in (join_path(stage, _READY), stage):
            file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("date=")[2])
