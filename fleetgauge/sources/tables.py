"""Readers for the input tables in a data directory, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.literals import create_literal_df
from fleetgauge.sources import schemas
from fleetgauge.sources.files import exists, join_path


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema; columns are matched by name."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the merged schema of its Parquet files."""
    return spark.read.option("mergeSchema", True).parquet(
        get_table_path(data_dir, name)
    )


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of a table's data files without opening them."""
    files_df = spark.read.format("binaryFile").load(get_table_path(data_dir, name))
    return files_df.selectExpr("path", "length", "modificationTime as modified")


def file_listing_checksum() -> Column:
    """Return an aggregate checksum of a file listing that changes when a file is added, removed or modified."""
    return F.expr("bit_xor(xxhash64(substring_index(path, '/', -1), length, modified))")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema.

    Stores cannot be streamed: their date partitions get rewritten, and the stream would ingest the
    rewritten files as new rows.
    """
    if not exists(spark, get_table_path(data_dir, name)):
        hint = (
            "; a store cannot be streamed, use the batch jobs on it"
            if exists(spark, join_path(data_dir, name))
            else ""
        )
        raise FileNotFoundError(
            f"there is no table {get_table_path(data_dir, name)} to stream{hint}"
        )
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The streaming file source only accepts a single-file table if its path is a glob pattern.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so it can prune downstream operations."""
    return create_literal_df(spark, [], schema).limit(0)


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if ``path`` does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else empty_dataframe(spark, schema)
    )
