"""Number formatting for dashboards, using decimal half-even (banker's) rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude suffixes mapped to their powers of ten.
MAGNITUDES = {"B": 9, "M": 6, "K": 3}


def fixed(
    amount: Column, decimals: int = 0, suffix: str = "", unit_power: int = 0
) -> Column:
    """Format an amount in units of ``10**unit_power`` with fixed decimal places and a suffix."""
    rounded = F.bround(amount.cast("decimal(38, 18)"), decimals - unit_power).cast(
        "decimal(26, 6)"
    )
    scaled = rounded * F.lit(Decimal(10) ** -unit_power)
    return F.concat(
        scaled.cast(f"decimal(30, {decimals})").cast("string"), F.lit(suffix)
    )


def compact(amount: Column) -> Column:
    """Format an amount in compact notation, e.g. ``3.40M``, or as an integer below 1,000."""
    candidates = (
        F.when(F.abs(amount) >= 10**power, fixed(amount, 2, suffix, power))
        for suffix, power in MAGNITUDES.items()
    )
    return F.coalesce(*candidates, fixed(amount))


def dollars(amount: Column) -> Column:
    """Format a dollar amount in compact notation, e.g. ``$7.53K``."""
    return F.concat(F.lit("$"), compact(amount))


def percent(share: Column) -> Column:
    """Format a fraction as a percentage, e.g. ``2.40%``."""
    return fixed(share, 2, "%", -2)


def seconds(latency_ms: Column) -> Column:
    """Format a millisecond latency in seconds, e.g. ``5.3s``."""
    return fixed(latency_ms, 1, "s", 3)


def milliseconds(latency_ms: Column) -> Column:
    """Format a latency in milliseconds, e.g. ``312 ms``."""
    return fixed(latency_ms, 0, " ms")
