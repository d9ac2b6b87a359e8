"""Exact-size uniform samples and splits, deterministic for a given seed regardless of row order.

Each trace gets a seeded hash of its id (``_lot``), and the traces with the lowest hashes are selected.
Duplicates of a trace have the same hash.
"""

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.draws import hash_to_fraction, lot
from fleetgauge.operators.joins import join_group_values, merge_by_group
from fleetgauge.operators.quantiles import at_rank, values_near_ranks
from fleetgauge.sources.scratch import checkpoint

# The target candidate count is the sample size times this oversampling factor, plus a fixed margin.
SHORTLIST_FACTOR = 1.5
SHORTLIST_SPARE = 100


def fixed_size_sample(
    traces: DataFrame,
    size: int,
    seed: int,
    by: Sequence[str] = (),
    salt: str = "sample",
) -> DataFrame:
    """Sample exactly ``size`` distinct traces per group, or all of them if the group has fewer.

    A first scan of the ids estimates the group sizes. A second filters each group to the candidates with
    the lowest hashes, so no other traces are shuffled. The sample is selected from those candidates.
    """
    if size < 1:
        raise ValueError(f"a sample needs a size of at least 1, not {size}")
    hashed_df = traces.withColumn("_lot", lot(salt, seed))
    group_sizes = hashed_df.groupBy(*by).agg(
        F.expr("count(*) as _rows"), F.expr("approx_count_distinct(_lot) as _traces")
    )
    oversized_groups = checkpoint(
        group_sizes.filter(F.col("_rows") > size).drop("_rows")
    )
    if oversized_groups.isEmpty():
        return traces.distinct()
    candidates, cutoffs = _select_sample_candidates(
        hashed_df, oversized_groups, size, by
    )
    return (
        join_group_values(candidates, cutoffs, by)
        .filter("_last_lot is null or _lot <= _last_lot")
        .select(*traces.columns)
    )


def _select_sample_candidates(
    hashed_df: DataFrame, oversized_groups: DataFrame, size: int, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return a deduplicated superset of the sample, and each oversized group's ``size``-th lowest hash.

    The sampling fraction is based on an approximate count. If it yields too few candidates, the
    selection is retried with a larger fraction.
    """
    joined_df = join_group_values(hashed_df, oversized_groups, by)
    cutoff_rank = str(size - 1)
    for attempt in itertools.count():
        fraction = (
            (SHORTLIST_FACTOR * size + SHORTLIST_SPARE) * 4**attempt / F.col("_traces")
        )
        candidates = checkpoint(
            joined_df.filter(
                F.isnull("_traces") | (hash_to_fraction(F.col("_lot")) <= fraction)
            ).distinct()
        )
        ranked_df = values_near_ranks(
            candidates.filter("_traces is not null").select(*by, "_lot"),
            "_lot",
            by,
            [cutoff_rank],
        )
        cutoffs = checkpoint(
            ranked_df.groupBy(*by).agg(F.expr(f"{at_rank(cutoff_rank)} as _last_lot"))
        )
        if (
            merge_by_group([oversized_groups, cutoffs], by)
            .filter(F.isnull("_last_lot") & (fraction < 1))
            .isEmpty()
        ):
            return candidates, cutoffs


def stratified_holdout(
    examples: DataFrame, test_fraction: float, seed: int, salt: str = "holdout"
) -> DataFrame:
    """Add ``split_name``: ``test`` for exactly ``ceil(test_fraction * n)`` rows, else ``train``.

    ``examples`` must have one row per trace with a boolean ``label``, which is used to stratify the
    split. It is scanned several times, so pass a stored or checkpointed DataFrame.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test fraction must lie between 0 and 1, not {test_fraction}"
        )
    n, positives = examples.selectExpr("count(*)", "count_if(label)").first()
    n_test = math.ceil(Fraction(str(test_fraction)) * n)
    test_positives = round(Fraction(n_test * positives, n or 1))
    cutoff_rank = f"if(label, {test_positives}L, {n_test - test_positives}L) - 1"

    hashed_df = examples.withColumn("_lot", lot(salt, seed))
    ranked_df = values_near_ranks(hashed_df, "_lot", ["label"], [cutoff_rank])
    cutoffs = dict(
        ranked_df.groupBy("label").agg(F.expr(at_rank(cutoff_rank))).collect()
    )
    cutoff = F.when(F.col("label"), cutoffs.get(True)).otherwise(cutoffs.get(False))
    split_name = F.when(F.col("_lot") <= cutoff, "test").otherwise("train")
    return hashed_df.withColumn("split_name", split_name).drop("_lot")
