"""Skew-tolerant joins. Null is treated as a regular key value, and every broadcast is size-checked."""

from collections import Counter
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import task_shard
from fleetgauge.session import get_shuffle_partitions
from fleetgauge.sources.scratch import checkpoint

# Maximum number of rows to broadcast, assuming narrow rows of a few keys and numeric columns.
BROADCAST_ROWS = 200_000

# A key is heavy (skewed) if its row count exceeds both 1 / MAX_HEAVY_KEYS of all rows and MIN_HEAVY_ROWS.
MAX_HEAVY_KEYS = 500
MIN_HEAVY_ROWS = 100

# Maximum number of range predicates pushed down to the file scan for a batch's keys.
KEY_RANGES = 32


def is_broadcastable(rows: DataFrame, row_weight: int = 1) -> bool:
    """Return whether ``rows`` is small enough to broadcast, counting each row as ``row_weight`` narrow rows.

    The check scans rows until the limit is exceeded, so pass a materialized or checkpointed DataFrame.
    """
    return rows.select().offset(BROADCAST_ROWS // row_weight).isEmpty()


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality. The result keeps the left side's join keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    # Prefer plain equality where it suffices: Spark uses a much faster hash table for a single integer key.
    operators = {key: "<=>" if right.schema[key].nullable else "=" for key in keys}
    condition = F.expr(
        " and ".join(
            f"`{key}` {operators[key]} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    row_weight: int = 1,
    table_rows: int | None = None,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small and a salted join otherwise.

    ``lookup_df`` must be materialized or checkpointed and have one row per key. Pass ``table_rows``
    if its row count is already known, to avoid counting it again.
    """
    if (
        is_broadcastable(lookup_df, row_weight)
        if table_rows is None
        else table_rows * row_weight <= BROADCAST_ROWS
    ):
        return null_safe_join(rows, F.broadcast(lookup_df), keys, how)
    return salted_join(rows, lookup_df, keys, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    needed_tasks: int = 1,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join against a lookup table with one row per key.

    An initial pass over ``rows`` detects heavy keys. Their rows are salted by source partition id,
    and the matching lookup rows are replicated for each salt value.
    The join uses ``needed_tasks`` partitions if that exceeds the session's shuffle partition count.
    """
    key_hash = f"xxhash64({', '.join(f'string(`{key}`)' for key in keys)})"
    heavy_hashes = [f"{value}L" for value in _find_heavy_hitters(rows, key_hash)]
    if not heavy_hashes:
        return _join_with_min_partitions(rows, lookup_df, keys, how, needed_tasks)
    return split_skew_join(
        rows,
        lookup_df,
        keys,
        F.expr(f"{key_hash} in ({', '.join(heavy_hashes)})"),
        how,
        needed_tasks,
    )


def split_skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_heavy: Column,
    how: str = "inner",
    needed_tasks: int = 1,
) -> DataFrame:
    """Join like :func:`salted_join`, using the ``is_heavy`` predicate instead of scanning ``rows`` for heavy keys."""
    num_salts = max(get_shuffle_partitions(rows.sparkSession), needed_tasks)
    salted_df = rows.withColumn(
        "_salt", F.when(is_heavy, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_heavy, num_salts - 1).otherwise(0))),
    )
    return _join_with_min_partitions(
        salted_df, replicated_df, [*keys, "_salt"], how, needed_tasks
    ).drop("_salt")


def _join_with_min_partitions(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    needed_tasks: int,
) -> DataFrame:
    """Join like :func:`null_safe_join`, using ``needed_tasks`` partitions if the session's setting is lower."""
    if needed_tasks <= get_shuffle_partitions(rows.sparkSession):
        return null_safe_join(rows, lookup_df, keys, how)
    # A null-safe comparison would reshuffle both sides. Struct equality already treats null fields as equal.
    left, right = (
        df.withColumn("_key", F.struct(*keys))
        .drop(*keys)
        .repartition(needed_tasks, "_key")
        for df in (rows, lookup_df)
    )
    joined_df = left.join(right, "_key", how).select("_key.*", "*").drop("_key")
    return joined_df.select(
        *rows.columns, *(name for name in joined_df.columns if name not in rows.columns)
    )


def is_heavy_key(counts: DataFrame, key: str, count_col: str) -> Column:
    """Build a predicate matching up to ``MAX_HEAVY_KEYS`` of the heaviest keys in a materialized table of counts."""
    top_keys = top_n_rows(
        counts.filter(F.col(count_col) > MIN_HEAVY_ROWS),
        MAX_HEAVY_KEYS,
        F.desc(count_col),
        F.col(key),
    )
    heavy_hashes = [
        f"{value}L" for (value,) in top_keys.select(F.xxhash64(key)).collect()
    ]
    return (
        F.expr(f"xxhash64(`{key}`) in ({', '.join(heavy_hashes)})")
        if heavy_hashes
        else F.lit(False)
    )


def top_n_rows(rows: DataFrame, n: int, *order: Column) -> DataFrame:
    """Return the first ``n`` rows by ``order``, prefiltering per task shard to avoid collecting ``n`` rows per task."""
    row_number = F.row_number().over(Window.partitionBy("_shard").orderBy(*order))
    ranked_df = rows.withColumn("_shard", task_shard()).withColumn("_place", row_number)
    return (
        ranked_df.filter(F.col("_place") <= n)
        .drop("_shard", "_place")
        .orderBy(*order)
        .limit(n)
    )


def _find_heavy_hitters(rows: DataFrame, value: str) -> list[int]:
    """Find up to ``MAX_HEAVY_KEYS`` heavy hitters of the SQL expression ``value`` using frequent-items sketches."""
    sketches_df = rows.groupBy(task_shard()).agg(
        F.expr("count(*) as size"),
        F.expr(
            f"approx_top_k({value}, {MAX_HEAVY_KEYS}, {2 * MAX_HEAVY_KEYS}) as frequent"
        ),
    )
    shard_stats = sketches_df.selectExpr(
        "size", "filter(frequent, each -> each.count > 1)"
    ).collect()
    counts = Counter()
    for _, frequent_items in shard_stats:
        counts.update(dict(frequent_items))
    threshold = max(
        sum(size for size, _ in shard_stats) / MAX_HEAVY_KEYS, MIN_HEAVY_ROWS
    )
    return [item for item, count in counts.items() if count > threshold]


def join_group_values(
    rows: DataFrame, group_values: DataFrame, by: Sequence[str], row_weight: int = 1
) -> DataFrame:
    """Left-join ``group_values`` (one row per group) onto ``rows``; unmatched rows get nulls.

    If ``by`` is empty, there is a single global group whose values are added as literals.
    """
    if by:
        return lookup_join(rows, checkpoint(group_values), by, "left", row_weight)
    global_row = group_values.first()
    return rows.withColumns(
        {
            field.name: F.lit(global_row and global_row[field.name]).cast(
                field.dataType
            )
            for field in group_values.schema
        }
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming rows that share a key are exact duplicates.

    Duplicates are detected on the key alone and hashed into a bitmap that is always small enough to
    broadcast. Only rows matching the bitmap are shuffled and compared in full, so false positives
    do not affect the result.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(BROADCAST_ROWS))
    bit_mask = F.expr(f"shiftleft(1L, pmod(hash(`{key}`), 64))")
    duplicate_keys = rows.groupBy(key).count().filter("count > 1")
    bitmap = checkpoint(
        duplicate_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_candidate = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    unique_df, candidates_df = (
        rows.join(F.broadcast(bitmap), is_candidate, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(checkpoint(candidates_df.distinct()))


class KeySet:
    """A batch's values for a non-null key, used to look up the matching rows in a much larger table.

    Small key sets are broadcast, and range predicates covering the keys are pushed down to the scan.
    If ids increase over time, file statistics then let the scan skip most of the table, even when
    the batch contains a few old ids. The batch is read multiple times.
    """

    def __init__(self, batch: DataFrame, key: str):
        self._size, self._lowest, self._highest = batch.selectExpr(
            "count(*)", f"min({key})", f"max({key})"
        ).first()
        self._key, self._keys = key, batch.select(key)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (left semi join)."""
        return self._join(rows.filter(self._in_ranges), "left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (left anti join)."""
        return self._join(rows, "left_anti")

    @cached_property
    def _in_ranges(self) -> str:
        if not self._size:
            return "false"
        bucket_width = (self._highest - self._lowest) // (KEY_RANGES - 1) + 1
        ranges = self._keys.groupBy(F.expr(f"{self._key} div {bucket_width}L")).agg(
            F.min(self._key), F.max(self._key)
        )
        return " or ".join(
            f"{self._key} >= {low}L and {self._key} <= {high}L"
            for _, low, high in ranges.collect()
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if self._size <= BROADCAST_ROWS:
            return rows.join(F.broadcast(self._keys), self._keys.columns, how)
        return salted_join(rows, self._keys.distinct(), self._keys.columns, how)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_by_group(dfs: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames of one row per group without a join, taking each column's maximum on conflict."""
    unioned_df = union_by_name(dfs)
    agg_exprs = [
        F.expr(f"max(`{name}`) as `{name}`")
        for name in unioned_df.columns
        if name not in by
    ]
    return unioned_df.groupBy(*by).agg(*agg_exprs)
