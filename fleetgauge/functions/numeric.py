"""Arithmetic that behaves the same with and without ANSI mode, and under any partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point scale for `order_free_sum`: 4e-12 precision, and up to 33 million values without overflow.
_FRACTION_STEPS = float(2**38)

_TASK_SHARDS = 256


def clip(value: Column, bounds: tuple[int, int]) -> Column:
    """Clamp a non-null value to the inclusive ``bounds``."""
    lower, upper = bounds
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def task_shard() -> Column:
    """Map the current partition ID to one of ``_TASK_SHARDS`` shards.

    Merging sketches per shard first avoids sending every partition's sketch to a single task.
    """
    return F.expr(f"spark_partition_id() % {_TASK_SHARDS} as shard")


def order_free_sum(value: Column) -> Column:
    """Sum doubles deterministically, giving a bit-identical result for any row order.

    The integer and fractional parts are summed as longs. Identical texts must get identical
    scores, otherwise ties at a bin edge would be binned nondeterministically.
    """
    integer_part = F.rint(value)
    scaled_fraction = F.rint((value - integer_part) * _FRACTION_STEPS)
    return (
        F.sum(integer_part.cast("long"))
        + F.sum(scaled_fraction.cast("long")) / _FRACTION_STEPS
    )
