"""Append-only Parquet tables for quarantined records and logs of what has been merged into a store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.operators.joins import KeySet
from fleetgauge.sources.files import exists
from fleetgauge.sources.schemas import conform_to_schema
from fleetgauge.sources.tables import read_if_exists


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table at ``path`` whose rows are never updated or deleted."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return read_if_exists(self.spark, self.path, self.schema)

    def append(self, df: DataFrame) -> None:
        """Conform ``df`` to the table schema and append it."""
        conform_to_schema(df, self.schema).write.parquet(
            self.path, "append", compression="zstd"
        )

    def append_unseen(self, df: DataFrame, key: str) -> None:
        """Append only rows whose ``key`` is not already in the table, making reruns idempotent."""
        if exists(self.spark, self.path):
            df = df.join(
                KeySet(df, key).keep(self.read()).select(key), key, "left_anti"
            )
        self.append(df)
