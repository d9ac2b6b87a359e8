"""Population stability index (PSI) and KL divergence between binned distributions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conventional PSI thresholds for the watch and alert levels.
PSI_WATCH = 0.10
PSI_ALERT = 0.25

# Minimum bin proportion, which keeps the logarithms finite for empty bins.
SHARE_FLOOR = 1e-6


def floored_share(count: Column, total: Column) -> Column:
    """Compute a bin's proportion with a minimum of ``SHARE_FLOOR``. Proportions are not renormalised."""
    return F.greatest(F.try_divide(count, total), F.lit(SHARE_FLOOR))


def psi_part(actual: Column, expected: Column) -> Column:
    """Compute one bin's contribution to the PSI, which is always non-negative."""
    return (actual - expected) * F.ln(actual / expected)


def kl_part(actual: Column, expected: Column) -> Column:
    """Compute one bin's contribution to KL(actual || expected), in nats."""
    return actual * F.ln(actual / expected)


def band(psi: Column) -> Column:
    """Classify a PSI as ``alert``, ``watch`` or ``stable``. A null PSI is ``stable``."""
    return (
        F.when(psi >= PSI_ALERT, "alert")
        .when(psi >= PSI_WATCH, "watch")
        .otherwise("stable")
    )


def alert_flags(psi: Column) -> dict[str, Column]:
    """Build the boolean ``alert`` and ``watch`` columns for a drift timeline."""
    level = band(psi)
    return {name: level == name for name in ("alert", "watch")}
