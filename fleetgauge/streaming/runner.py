"""Run Structured Streaming queries with idempotent sinks, so replayed batches add no duplicates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.sources.day_table import DayTable
from fleetgauge.sources.files import exists, join_path
from fleetgauge.sources.reports import Report
from fleetgauge.sources.scratch import new_scratch_path, stored_copy
from fleetgauge.sources.tables import empty_dataframe, stream_table
from fleetgauge.streaming.batch_table import BatchTable


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and the trigger interval, such as ``"1 minute"``.

    Without an ``interval``, the job processes all available files and then stops.
    """

    files_per_batch: int | None = 1_000
    interval: str | None = None


AVAILABLE_NOW_TRIGGER = Pace()


class StreamJob:
    """A streaming job that reads from ``data_dir`` and stores its tables and checkpoints in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None = None,
        pace: Pace = AVAILABLE_NOW_TRIGGER,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.pace = pace
        self.folder = folder or new_scratch_path(spark, "stream")

    def read(self, table_name: str) -> DataFrame:
        """Read a table from the data directory as a streaming DataFrame."""
        return stream_table(
            self.spark, self.data_dir, table_name, self.pace.files_per_batch
        )

    def each_batch(
        self,
        stream_df: DataFrame,
        checkpoint_name: str,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Call ``process_batch(batch_df, batch_id)`` for each micro-batch; an interrupted batch is replayed on restart.

        ``narrow`` reduces each batch first, and may use joins and aggregations unsupported on streaming DataFrames.
        """
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger)
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self._hand_over(
                process_batch, narrow(batch_df) if narrow else batch_df, batch_id
            )
        )
        query = writer.start(
            checkpointLocation=join_path(self.folder, "_progress", checkpoint_name)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self, aggregates_df: DataFrame, table_name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate into a date-partitioned table; return the table when the query ends.

        Each batch contains the updated totals of the groups it changed, so the write is idempotent.
        """
        table = DayTable(
            self.spark,
            join_path(self.folder, table_name),
            aggregates_df.drop("date").schema,
            tuple(keys),
        )
        self.each_batch(
            aggregates_df,
            table_name,
            lambda updates_df, _: table.upsert(updates_df, keys),
            "update",
        )
        return table.read()

    def keep_published(self, aggregates_df: DataFrame, report: Report) -> DataFrame:
        """Publish a low-cardinality streaming aggregate in full after each batch; return the latest report."""
        self.each_batch(
            aggregates_df,
            report.name,
            lambda batch_df, _: report.publish(batch_df, self.folder),
            "complete",
        )
        if not exists(self.spark, join_path(self.folder, report.file_name)):
            return empty_dataframe(self.spark, report.schema)
        return report.read(self.spark, self.folder)

    def append(
        self,
        stream_df: DataFrame,
        table_name: str,
        schema: StructType,
        transform: Callable[[DataFrame], DataFrame],
        each_trace_once: bool = False,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append each transformed batch to a table with ``schema`` plus ``date``; return the table when the query ends."""
        table = BatchTable(self.spark, join_path(self.folder, table_name), schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.write(
                transform(
                    table.first_arrivals(batch_df, batch_id)
                    if each_trace_once
                    else batch_df
                ),
                batch_id,
            )

        self.each_batch(stream_df, table_name, write_batch, narrow=narrow)
        return table.read()

    def _hand_over(
        self,
        process_batch: Callable[[DataFrame, int], object],
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        """Stage a batch in scratch storage and pass the copy to ``process_batch``.

        This lets ``process_batch`` read it repeatedly, and in the caller's session rather than the
        streaming session, where adaptive query execution is disabled.
        """
        with stored_copy(self.spark, batch_df) as staged_df:
            process_batch(staged_df, batch_id)
