"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.literals import double_array
from fleetgauge.operators.joins import union_by_name
from fleetgauge.session import get_shuffle_partitions
from fleetgauge.settings import SEED
from fleetgauge.sources.scratch import checkpoint

# Use several range buckets per shuffle partition to reduce skew from hash partitioning.
BUCKETS_PER_PARTITION = 4
MAX_RANGE_BUCKETS = 2**14

# Approximate number of rows sampled per bucket to estimate the bucket edges.
SAMPLES_PER_BUCKET = 100


def with_bucket_index(
    df: DataFrame, output_col: str, value: Column, edges: Column, max_edges: int
) -> DataFrame:
    """Add the bucket index: the number of ascending ``edges`` at or below ``value``, found by binary search."""
    df = df.withColumns({output_col: F.lit(0), "_edges": edges, "_sought": value})
    for bit in reversed(range(max_edges.bit_length())):
        stride = 2**bit
        df = df.withColumn(
            output_col,
            F.expr(
                f"{output_col} + if(get(_edges, {output_col} + {stride - 1}) <= _sought, {stride}, 0)"
            ),
        )
    return df.drop("_edges", "_sought")


def with_running_totals(
    df: DataFrame, by: Sequence[str], sort_key: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<col>`` (including the current row) and ``total_<col>`` per group for each of ``sum_cols``.

    A plain window would sort each group in one task. Instead, the numeric ``sort_key`` is split into
    range buckets of roughly equal size. Each bucket is summed independently, seeded by an offset row
    holding the sum of the preceding buckets. The bucket edges are approximate; the totals are exact.

    Nulls sort first. Tied rows share a bucket and a running total, so pre-aggregate heavily repeated
    sort keys to avoid skew.
    """
    keyed_df = checkpoint(df.withColumn("_order", sort_key))
    bucketed_df = _with_range_bucket(keyed_df)

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slab").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_sums = bucketed_df.groupBy(*by, "_slab").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    bucket_offsets = bucket_sums.select(
        *by,
        "_slab",
        F.lit(True).alias("_is_carry"),
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in sum_cols),
    )

    running_window = Window.partitionBy(*by, "_slab").orderBy(
        F.asc_nulls_first("_order")
    )
    totals = {f"running_{name}": F.sum(name).over(running_window) for name in sum_cols}
    totals |= {
        f"total_{name}": F.max(f"total_{name}").over(running_window)
        for name in sum_cols
    }
    cumulative_df = union_by_name([bucketed_df, bucket_offsets]).withColumns(totals)
    return cumulative_df.filter("_is_carry is null").drop(
        "_order", "_slab", "_is_carry"
    )


def _with_range_bucket(df: DataFrame) -> DataFrame:
    num_buckets = min(
        BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_RANGE_BUCKETS,
    )
    sample_df = df.sample(
        min(1.0, SAMPLES_PER_BUCKET * num_buckets / max(df.count(), 1)), SEED
    )
    edges = sample_df.approxQuantile(
        "_order",
        [i / num_buckets for i in range(1, num_buckets)],
        1 / (4 * num_buckets),
    )
    return with_bucket_index(
        df, "_slab", F.col("_order").cast("double"), double_array(edges), len(edges)
    )
