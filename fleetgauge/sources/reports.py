"""CSV and JSON reports with lossless write/read round trips."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.sources.files import join_path
from fleetgauge.sources.schemas import conform_to_schema

# Standard CSV: quotes are doubled, whitespace is preserved, null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS, "json": {"ignoreNullFields": False}}
# Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
_READ_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Report:
    """A report definition: a file name ending in ``.csv`` or ``.json``, and a DDL schema string."""

    file_name: str
    columns: str

    @property
    def name(self) -> str:
        return self.file_name.rpartition(".")[0]

    @property
    def format(self) -> str:
        return self.file_name.rpartition(".")[2]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def publish(self, df: DataFrame, folder: str) -> DataFrame:
        """Write the report to ``folder``, overwriting any previous version, and read it back."""
        writer = (
            conform_to_schema(df, self.schema)
            .write.format(self.format)
            .mode("overwrite")
        )
        writer.options(**_WRITE_OPTIONS[self.format]).save(
            join_path(folder, self.file_name)
        )
        return self.read(df.sparkSession, folder)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the report from ``folder`` with its declared schema."""
        reader = spark.read.format(self.format).schema(self.columns)
        return reader.options(**_READ_OPTIONS[self.format]).load(
            join_path(folder, self.file_name)
        )
