"""Factories for synthetic test rows and tables."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.sources import schemas

START = datetime(2026, 1, 1)

LEGACY_COLUMNS = "trace_id tenant model ts status is_timeout is_error completion_tokens prompt_tokens cost_usd".split()
SCHEMAS = {
    **schemas.TABLE_SCHEMAS,
    "legacy_traces": schemas.extend_schema(
        StructType([schemas.TRACES_SCHEMA[name] for name in LEGACY_COLUMNS]),
        gateway="string",
    ),
}

HEDGES = ["surely", "so-they-say", "never-used"]


def at(day, hour=12, **offset):
    """Return a timestamp on the given zero-based day of the year."""
    return START + timedelta(days=day, hours=hour, **offset)


def release(release_id, live_from, threshold=0.5, intercept=0.0, **weights):
    default_weights = {
        name: 0.0
        for name in schemas.DETECTOR_RELEASES_SCHEMA.names
        if name.startswith("w_")
    }
    release_fields = {
        "release_id": release_id,
        "live_from": live_from,
        "threshold": threshold,
        "intercept": intercept,
    }
    return release_fields | default_weights | weights


def make_fleet_model(model, price_in, price_out, display_order, watched=False):
    model_fields = {
        "price_in": price_in,
        "price_out": price_out,
        "base_latency_ms": 100.0,
        "weight": 0.25,
    }
    return {
        "model": model,
        "display_order": display_order,
        "watched": watched,
    } | model_fields


LOOKUP_TABLES = {
    "fleet_models": [
        make_fleet_model("large", 3.0, 15.0, 2, watched=True),
        make_fleet_model("small", 0.5, 2.0, 1),
        make_fleet_model("late", 1.0, 4.0, 3, watched=True),
        make_fleet_model("unused", 1.0, 1.0, 3),
    ],
    "tenant_roster": [{"tenant": name} for name in ("north", "south", "idle")],
    "topic_catalog": [
        {"topic": "boats", "is_long": False},
        {"topic": "stars", "is_long": True},
    ],
    "hedge_terms": [{"term": term} for term in HEDGES],
    "detector_releases": [
        release(1, at(5), w_groundedness=-3.0, intercept=0.7),
        release(
            3,
            at(20),
            threshold=0.6,
            w_groundedness=-4.0,
            w_hedge_count=1.0,
            w_log_prompt_tokens=0.1,
        ),
        release(
            2, at(30), w_resp_len=0.1, w_n_tool_calls=-0.3, w_log_completion_tokens=-0.2
        ),
        release(4, at(400)),
    ],
}


def make_trace(trace_id, **overrides):
    """Build a successful, correctly priced trace, with optional field overrides."""
    return {
        "trace_id": trace_id,
        "ts": at(0),
        "model": "small",
        "tenant": "north",
        "user_id": 1,
        "topic": "boats",
        "prompt": "sail the boat",
        "response": "the boat sails",
        "prompt_tokens": 100,
        "completion_tokens": 50,
        "total_tokens": 150,
        "latency_ms": 250.0,
        "cost_usd": 0.00015,
        "n_tool_calls": 0,
        "status": "ok",
        "is_error": False,
        "is_timeout": False,
        "is_hallucination": False,
        "regime": "baseline",
    } | overrides


def make_delivery(delivery_id, trace_id, **overrides):
    """Build a valid delivery that is ingested as ``make_trace(trace_id)``, with optional field overrides."""
    feed_fields = {
        "delivery_id": delivery_id,
        "received_at": at(0, 13),
        "errored": False,
        "timed_out": False,
        "flagged": False,
    }
    return make_trace(trace_id) | feed_fields | overrides


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def append_parquet_file(folder, table_name, rows):
    """Append rows to a table in ``folder`` as a new Parquet file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder, **tables):
    """Write all tables to ``folder``. Omitted lookup tables get their default rows; other omitted tables are empty."""
    for table_name in SCHEMAS:
        append_parquet_file(
            folder,
            table_name,
            tables.get(table_name, LOOKUP_TABLES.get(table_name, [])),
        )
    return str(folder)


def make_table_df(spark, table_name, rows=None):
    """Create a DataFrame with the table's schema. For lookup tables, omit ``rows`` to use the defaults."""
    return spark.createDataFrame(
        make_arrow_table(
            table_name, LOOKUP_TABLES[table_name] if rows is None else rows
        ),
        SCHEMAS[table_name],
    )


def make_df(spark, **columns):
    """Create a DataFrame from columns given as lists or arrays."""
    return spark.createDataFrame(pa.table(columns))
