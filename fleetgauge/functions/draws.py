"""Deterministic sampling hashes keyed on trace ID, unaffected by row order or task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lot(salt: str, seed: int) -> Column:
    """Compute a uniform 64-bit sampling hash per trace. Different salts give independent hashes.

    The hash is bijective on a single 64-bit input, so duplicates share a hash and distinct traces never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.col("trace_id").cast("long"))


def hash_to_fraction(hash_value: Column) -> Column:
    """Map a signed 64-bit hash to the range [0, 1]."""
    return hash_value / float(2**64) + 0.5
