"""Running aggregates of the trace and delivery streams.

No watermarks are set, because rows must be counted no matter how late they arrive. State holds at most
one entry per group; redelivered traces are deduplicated against a table of IDs instead of streaming state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.billing import status_from_flags
from fleetgauge.functions.calendar import (
    collect_distinct_dates,
    truncate_timestamp,
    with_date,
)
from fleetgauge.functions.measures import RATES, measures
from fleetgauge.functions.numeric import sum_or_zero
from fleetgauge.functions.quality import with_quality
from fleetgauge.session import run_concurrently
from fleetgauge.sources.day_table import DayTable, date_partition_filter
from fleetgauge.sources.files import join_path
from fleetgauge.sources.reports import Report
from fleetgauge.sources.schemas import build_schema
from fleetgauge.sources.scratch import stored_copy
from fleetgauge.streaming.batch_table import BatchTable
from fleetgauge.streaming.runner import StreamJob

HOURLY_KEYS = ("hour_start", "model", "tenant")

# Deliveries received more than this long after the request are counted separately from the live load.
LATENESS_THRESHOLD = "interval 1 hour"

# The running p99 latency has a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

SCORECARD_REPORT = Report(
    "live_scorecard.csv",
    "model string, traces bigint, error_rate double, timeout_rate double, halluc_rate double, "
    "p99_ms double, quality_score double, grade string",
)


def maintain_hourly_cube(job: StreamJob) -> DataFrame:
    """Maintain counts and sums per hour, model and tenant, deduplicating redelivered traces.

    Each batch writes the IDs and partial aggregates of its new traces. The affected date partitions of
    the cube are then recomputed from all batches' partial aggregates, so batch retries are idempotent.
    """
    metric_columns = (
        "is_error",
        "is_timeout",
        "is_hallucination",
        "total_tokens",
        "cost_usd",
    )
    traces = with_date(
        job.read("traces").select("trace_id", "ts", "model", "tenant", *metric_columns)
    )
    cube_schema = _aggregate_hourly(traces).drop("date").schema
    sum_exprs = [
        F.sum(name).alias(name) for name in cube_schema.names if name not in HOURLY_KEYS
    ]
    seen_ids = BatchTable(
        job.spark,
        join_path(job.folder, "counted_traces"),
        build_schema(trace_id="long"),
    )
    partial_aggregates = BatchTable(
        job.spark, join_path(job.folder, "hourly_cells_by_batch"), cube_schema
    )
    cube = DayTable(
        job.spark, join_path(job.folder, "live_hourly_cube"), cube_schema, HOURLY_KEYS
    )

    def update_cube(batch_df: DataFrame, batch_id: int) -> None:
        with stored_copy(
            job.spark, seen_ids.first_arrivals(batch_df, batch_id)
        ) as new_traces:
            *_, affected_days = run_concurrently(
                job.spark,
                lambda: seen_ids.write(new_traces, batch_id),
                lambda: partial_aggregates.write(
                    _aggregate_hourly(new_traces), batch_id
                ),
                lambda: collect_distinct_dates(new_traces),
            )
        if affected_days:
            cube.write(
                partial_aggregates.read()
                .filter(date_partition_filter(affected_days))
                .groupBy("date", *HOURLY_KEYS)
                .agg(*sum_exprs)
            )

    job.each_batch(traces, "live_hourly_cube", update_cube)
    return cube.read()


def _aggregate_hourly(traces: DataFrame) -> DataFrame:
    hourly_df = (
        traces.withColumn("hour_start", truncate_timestamp("hour"))
        .groupBy(*HOURLY_KEYS)
        .agg(
            F.expr("count(*) as traces"),
            F.expr("count_if(is_error) as errors"),
            F.expr("count_if(is_timeout) as timeouts"),
            F.expr("count_if(is_hallucination) as hallucinations"),
            F.expr("count(is_hallucination) as labelled"),
            sum_or_zero("total_tokens").alias("tokens"),
            sum_or_zero("cost_usd").alias("cost_usd"),
        )
    )
    return with_date(hourly_df, "hour_start")


def minute_load(feed: DataFrame) -> DataFrame:
    """Count deliveries, errors and timeouts per minute of request time, with late deliveries counted separately."""
    deliveries = feed.filter("ts is not null").withColumn(
        "is_late", F.expr(f"received_at > ts + {LATENESS_THRESHOLD}")
    )
    minute_counts = (
        deliveries.withColumns(
            {
                "minute_start": truncate_timestamp("minute"),
                "status": status_from_flags(),
            }
        )
        .groupBy("minute_start")
        .agg(
            F.expr("count_if(not is_late) as rpm"),
            F.expr("count_if(not is_late and status = 'error') as errors"),
            F.expr("count_if(not is_late and status = 'timeout') as timeouts"),
            F.expr("count_if(is_late) as late"),
        )
    )
    return with_date(minute_counts, "minute_start")


def build_running_scorecard(traces: DataFrame) -> DataFrame:
    """Compute each model's exact rates, approximate p99 latency, quality score and grade over all traces so far."""
    p99_latency = F.percentile_approx(
        F.expr("double(latency_ms)"), 0.99, PERCENTILE_ACCURACY
    ).alias("p99_ms")
    return with_quality(
        traces.groupBy("model").agg(*measures("traces", *RATES), p99_latency)
    )
