"""Validation and deduplication of raw gateway deliveries, and their conversion to traces."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import billing
from fleetgauge.functions.calendar import with_date
from fleetgauge.functions.numeric import clip
from fleetgauge.operators.joins import lookup_join
from fleetgauge.settings import CUTOVER_DATE
from fleetgauge.sources import schemas

# Maps each rejection reason to its SQL condition. The first matching rule applies.
REJECTION_RULES = {
    "no_trace_id": "trace_id is null",
    "no_time": "ts is null",
    "unknown_model": "price_in is null",
    "no_tokens": "prompt_tokens is null or completion_tokens is null",
}


def with_prices(df: DataFrame, fleet_models: DataFrame) -> DataFrame:
    """Add ``price_in`` and ``price_out`` for each row's model; both are null for unknown models."""
    return lookup_join(
        df, fleet_models.select("model", "price_in", "price_out"), ["model"], "left"
    )


def with_rejection_reason(feed: DataFrame, fleet_models: DataFrame) -> DataFrame:
    """Add prices and a rejection ``reason``, which is null for valid deliveries."""
    reasons = (
        F.when(F.expr(condition), reason)
        for reason, condition in REJECTION_RULES.items()
    )
    return with_prices(feed, fleet_models).withColumn("reason", F.coalesce(*reasons))


def latest_deliveries(validated: DataFrame) -> DataFrame:
    """Return the ``delivery_id`` and ``date`` of the latest valid delivery for each ``trace_id``."""
    return (
        with_date(validated.filter("reason is null"))
        .groupBy("trace_id")
        .agg(
            F.expr("max(delivery_id) as delivery_id"),
            F.expr("max_by(date, delivery_id) as date"),
        )
    )


def mark_superseded(validated: DataFrame, latest: DataFrame) -> DataFrame:
    """Set ``reason`` to ``superseded`` for valid deliveries that are not in ``latest``.

    The join key is the unique delivery id, so heavily redelivered traces do not cause skew.
    """
    flagged = validated.join(
        latest.selectExpr("delivery_id", "true as wins"), "delivery_id", "left"
    )
    return flagged.withColumn(
        "reason", F.expr("coalesce(reason, if(wins, null, 'superseded'))")
    ).drop("wins")


def get_rejected_deliveries(feed: DataFrame, fleet_models: DataFrame) -> DataFrame:
    """Return the feed's invalid and superseded deliveries with their rejection ``reason``."""
    validated = with_rejection_reason(feed, fleet_models)
    return mark_superseded(validated, latest_deliveries(validated)).filter(
        "reason is not null"
    )


def convert_to_traces(priced: DataFrame, cutover: date = CUTOVER_DATE) -> DataFrame:
    """Convert valid, priced deliveries to the 19-column trace schema plus ``date``."""
    normalized = with_date(priced).withColumns(
        {
            "prompt_tokens": clip(F.col("prompt_tokens"), billing.PROMPT_TOKEN_BOUNDS),
            "completion_tokens": clip(
                F.col("completion_tokens"), billing.COMPLETION_TOKEN_BOUNDS
            ),
            "status": billing.status_from_flags(),
        }
    )
    enriched = normalized.withColumns(
        {
            "total_tokens": F.expr("prompt_tokens + completion_tokens"),
            "cost_usd": billing.list_price_cost(),
            "is_error": F.expr("status = 'error'"),
            "is_timeout": F.expr("status = 'timeout'"),
            "latency_ms": F.expr(
                f"if(status = 'timeout', {billing.TIMEOUT_LATENCY_MS}F, latency_ms)"
            ),
            "is_hallucination": F.expr("status = 'ok' and flagged"),
            "regime": billing.regime_for_date(F.col("date"), cutover),
        }
    )
    return with_date(schemas.conform_to_schema(enriched, schemas.TRACES_SCHEMA))
