"""Streaming sink tables with idempotent micro-batch writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.calendar import collect_distinct_dates
from fleetgauge.operators.joins import KeySet
from fleetgauge.sources.day_table import date_partition_filter, partitioned_writer
from fleetgauge.sources.schemas import conform_to_schema, extend_schema
from fleetgauge.sources.scratch import stored_copy
from fleetgauge.sources.tables import read_if_exists


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table at ``path`` with the given ``columns``, partitioned by ``date`` and ``batch_id``."""

    spark: SparkSession
    path: str
    columns: StructType

    @property
    def schema(self) -> StructType:
        return extend_schema(self.columns, date="date", batch_id="long")

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return read_if_exists(self.spark, self.path, self.schema).drop("batch_id")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Materialize a batch and write it, overwriting the output of any previous attempt at that batch."""
        with stored_copy(
            self.spark,
            conform_to_schema(df.withColumn("batch_id", F.lit(batch_id)), self.schema),
        ) as materialized_df:
            partitioned_writer(materialized_df, ["date", "batch_id"], []).parquet(
                self.path, "overwrite"
            )

    def first_arrivals(self, traces: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a materialized batch and drop traces whose IDs an earlier batch wrote to this table.

        Duplicates share the original trace's date no matter how late they arrive, so only the batch's
        date partitions are scanned and no streaming state is needed.
        """
        existing_df = read_if_exists(self.spark, self.path, self.schema)
        seen_ids = existing_df.filter(
            date_partition_filter(collect_distinct_dates(traces))
            & (F.col("batch_id") < batch_id)
        ).select("trace_id")
        return traces.distinct().join(
            KeySet(traces, "trace_id").keep(seen_ids), "trace_id", "left_anti"
        )
