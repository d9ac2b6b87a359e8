"""Alternative storage layouts for traces: tenant-bucketed and mixed-schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import with_date
from fleetgauge.functions.measures import measures
from fleetgauge.operators.joins import union_by_name
from fleetgauge.sources import files
from fleetgauge.sources.day_table import partitioned_writer
from fleetgauge.sources.files import join_path
from fleetgauge.sources.schemas import (
    TRACES_SCHEMA,
    conform_to_schema,
    extend_schema,
    build_schema,
)
from fleetgauge.sources.tables import empty_dataframe

TENANT_BUCKETS = 4

_BUCKET_COUNT_MARKER = "_BUCKETS"
_BUCKETED_TRACES_SCHEMA = extend_schema(
    TRACES_SCHEMA, date="date", tenant_bucket="integer"
)


@dataclass(frozen=True)
class TenantStore:
    """Traces partitioned by date and tenant bucket, with each file sorted by tenant and timestamp."""

    spark: SparkSession
    path: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, buckets: int = TENANT_BUCKETS
    ) -> "TenantStore":
        """Open the store at ``path``. An existing store keeps its original bucket count."""
        return cls(
            spark,
            path,
            int(
                files.read_marker(spark, join_path(path, _BUCKET_COUNT_MARKER))
                or buckets
            ),
        )

    def write(self, traces: DataFrame) -> None:
        """Write ``traces``, overwriting the date and bucket partitions they belong to."""
        files.write_marker(
            self.spark, join_path(self.path, _BUCKET_COUNT_MARKER), str(self.buckets)
        )
        bucketed = conform_to_schema(
            traces.withColumn("tenant_bucket", self._bucket(F.col("tenant"))),
            _BUCKETED_TRACES_SCHEMA,
        )
        partitioned_writer(
            bucketed, ["date", "tenant_bucket"], ["tenant", "ts"]
        ).parquet(self.path, "overwrite")

    def read(self) -> DataFrame:
        """Read all traces, including the ``date`` and ``tenant_bucket`` partition columns."""
        return self.spark.read.schema(_BUCKETED_TRACES_SCHEMA).parquet(self.path)

    def read_tenant(self, tenant: str | None) -> DataFrame:
        """Read one tenant's traces, scanning only its bucket. Pass None for traces with a null tenant."""
        tenant_lit = F.lit(tenant).cast("string")
        return self.read().filter(
            (F.col("tenant_bucket") == self._bucket(tenant_lit))
            & F.col("tenant").eqNullSafe(tenant_lit)
        )

    def _bucket(self, tenant: Column) -> Column:
        return F.pmod(F.xxhash64(tenant), self.buckets).cast("int")


def append_with_batch_schema(df: DataFrame, path: str, batch_name: str) -> None:
    """Append a batch to a date-partitioned folder with its own schema, unless it was already appended."""
    writer = partitioned_writer(with_date(df), ["date"], ["ts"])
    files.run_once(
        df.sparkSession,
        join_path(path, f"_ADDED_{batch_name}"),
        lambda: writer.parquet(path, "append"),
    )


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a date-partitioned folder, merging the trace schema with the schemas of all its files.

    Columns are matched by name and are null for rows from files that lack them.
    """
    empty_traces = empty_dataframe(spark, extend_schema(TRACES_SCHEMA, date="date"))
    if not files.glob_paths(spark, join_path(path, "date=*")):
        return empty_traces
    return union_by_name([empty_traces, spark.read.parquet(path, mergeSchema=True)])


def compute_daily_column_coverage(traces: DataFrame) -> DataFrame:
    """Compute daily totals, plus non-null counts for the newer ``regime`` and legacy ``gateway`` columns."""
    aligned = union_by_name(
        [traces, empty_dataframe(traces.sparkSession, build_schema(gateway="string"))]
    )
    return aligned.groupBy("date").agg(
        *measures("traces"),
        F.expr("count(regime) as with_regime"),
        F.expr("count(gateway) as with_gateway"),
        F.expr("count(distinct model) as models"),
        *(
            F.sum(name).alias(name)
            for name in (
                "prompt_tokens",
                "completion_tokens",
                "total_tokens",
                "cost_usd",
            )
        ),
    )
