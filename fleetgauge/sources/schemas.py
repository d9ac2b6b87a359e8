"""Declared schemas of the input tables. Timestamps are in UTC, stored without a time zone."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, FloatType, StructType


def build_schema(**columns: str | DataType) -> StructType:
    """Build a schema from ``name="type"`` pairs. Unlike parsing DDL, this does not require a SparkSession."""
    return extend_schema(StructType(), **columns)


def extend_schema(schema: StructType, **columns: str | DataType) -> StructType:
    """Return a copy of ``schema`` with the given ``name="type"`` columns appended."""
    extended_schema = StructType(list(schema))
    for name, data_type in columns.items():
        extended_schema.add(name, data_type)
    return extended_schema


TRACES_SCHEMA = build_schema(
    trace_id="long",
    ts="timestamp_ntz",
    model="string",
    tenant="string",
    user_id="long",
    topic="string",
    prompt="string",
    response="string",
    prompt_tokens="integer",
    completion_tokens="integer",
    total_tokens="integer",
    latency_ms="float",
    cost_usd="double",
    n_tool_calls="short",
    status="string",
    is_error="boolean",
    is_timeout="boolean",
    is_hallucination="boolean",
    regime="string",
)

# Trace columns required for reporting.
REQUIRED_TRACE_COLUMNS = (
    "trace_id",
    "ts",
    "model",
    "tenant",
    "prompt",
    "response",
    "prompt_tokens",
    "completion_tokens",
    "latency_ms",
    "cost_usd",
    "n_tool_calls",
    "status",
    "is_hallucination",
    "regime",
)

REQUEST_FEED_SCHEMA = build_schema(
    delivery_id="long",
    received_at="timestamp_ntz",
    trace_id="long",
    ts="timestamp_ntz",
    model="string",
    tenant="string",
    user_id="long",
    topic="string",
    prompt="string",
    response="string",
    prompt_tokens="long",
    completion_tokens="long",
    latency_ms="float",
    n_tool_calls="short",
    errored="boolean",
    timed_out="boolean",
    flagged="boolean",
)

SCORE_LOG_SCHEMA = build_schema(
    trace_id="long", scorer="string", score="double", scored_at="timestamp_ntz"
)

TRACE_REVIEWS_SCHEMA = build_schema(
    review_id="long",
    trace_id="long",
    reviewed_at="timestamp_ntz",
    reviewer="string",
    verdict="boolean",
)

TRACE_VECTORS_SCHEMA = build_schema(
    trace_id="long", ts="timestamp_ntz", embedding=ArrayType(FloatType())
)

FLEET_MODELS_SCHEMA = build_schema(
    model="string",
    price_in="double",
    price_out="double",
    base_latency_ms="double",
    weight="double",
    display_order="integer",
    watched="boolean",
)

DETECTOR_RELEASES_SCHEMA = build_schema(
    release_id="long",
    live_from="timestamp_ntz",
    threshold="double",
    intercept="double",
    w_groundedness="double",
    w_hedge_count="double",
    w_resp_len="double",
    w_log_completion_tokens="double",
    w_log_prompt_tokens="double",
    w_n_tool_calls="double",
)

# The result of scoring a trace with a detector release.
RELEASE_SCORES_SCHEMA = build_schema(
    trace_id="long", release_id="long", score="double", flagged="boolean"
)

TABLE_SCHEMAS = {
    "traces": TRACES_SCHEMA,
    "request_feed": REQUEST_FEED_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "trace_reviews": TRACE_REVIEWS_SCHEMA,
    "trace_vectors": TRACE_VECTORS_SCHEMA,
    "fleet_models": FLEET_MODELS_SCHEMA,
    "tenant_roster": build_schema(tenant="string", weight="double"),
    "topic_catalog": build_schema(topic="string", is_long="boolean"),
    "hedge_terms": build_schema(term="string"),
    "detector_releases": DETECTOR_RELEASES_SCHEMA,
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, column_names: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` listing any of ``column_names`` that are missing from ``df``."""
    missing = [name for name in column_names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"the table lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, raising an error if any are missing."""
    require_columns(df, schema.names)
    return df.selectExpr(
        *(
            f"cast(`{field.name}` as {field.dataType.simpleString()})"
            for field in schema
        )
    )
