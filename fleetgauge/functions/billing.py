"""Billing rules used to convert raw requests into priced traces and later to audit them."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds on billable token counts per request.
PROMPT_TOKEN_BOUNDS = (8, 8_000)
COMPLETION_TOKEN_BOUNDS = (1, 16_000)

# The latency recorded for a request that timed out.
TIMEOUT_LATENCY_MS = 30_000

STATUSES = ("ok", "error", "timeout")

# The billed cost may differ from the list price by the absolute plus the relative tolerance.
COST_ABSOLUTE_TOLERANCE = 1e-8
COST_RELATIVE_TOLERANCE = 1e-6


def list_price_cost() -> Column:
    """Compute the cost in USD from a row's token counts and prices per million tokens."""
    return F.expr("(prompt_tokens * price_in + completion_tokens * price_out) / 1e6")


def costs_match(billed: Column, expected: Column) -> Column:
    """Check whether two costs match within the billing tolerance. Return null if either is null."""
    return F.abs(
        billed - expected
    ) <= COST_ABSOLUTE_TOLERANCE + COST_RELATIVE_TOLERANCE * F.abs(billed)


def status_from_flags() -> Column:
    """Derive the request status. Timeouts take precedence over errors, and null flags count as false."""
    return (
        F.when(F.col("timed_out"), "timeout")
        .when(F.col("errored"), "error")
        .otherwise("ok")
    )


def regime_for_date(day: Column, cutover: date) -> Column:
    """Return ``drift`` on or after the cutover date, otherwise ``baseline``."""
    return F.when(day >= cutover, "drift").otherwise("baseline")
