"""Entry points that read the tables in a data directory as streams and return their output table.

Each takes an ``output_dir`` for its tables and checkpoints, defaulting to a new directory in shared
scratch space. Rerunning with the same directory processes only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.calendar import with_date
from fleetgauge.plans.detection.features import FEATURE_INPUTS, FEATURES, with_features
from fleetgauge.plans.detection.releases import read_releases, score_when_live
from fleetgauge.plans.ingest.landing import merge_feed
from fleetgauge.sources.schemas import RELEASE_SCORES_SCHEMA
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.trace_store import read_traces, trace_store
from fleetgauge.streaming import live_drift, live_metrics, review_match
from fleetgauge.streaming.runner import AVAILABLE_NOW_TRIGGER, Pace, StreamJob


def stream_land_traces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Merge incoming deliveries into the trace store, applying revisions and quarantining rejected records."""
    job = StreamJob(spark, data_dir, output_dir, pace)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_feed(batch_df, read_table(spark, data_dir, "fleet_models"), job.folder)

    job.each_batch(job.read("request_feed"), "landing", merge_batch)
    ingested_traces = trace_store(spark, job.folder).read()
    return ingested_traces.select(
        "trace_id",
        "date",
        "model",
        "tenant",
        "status",
        "total_tokens",
        "latency_ms",
        "cost_usd",
    )


def stream_hourly_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain an hourly cube by model and tenant, which dashboards can read between batches."""
    return live_metrics.maintain_hourly_cube(
        StreamJob(spark, data_dir, output_dir, pace)
    ).drop("date")


def stream_requests_per_minute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain per-minute gateway request and failure counts, counting late deliveries separately."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    minute_counts = live_metrics.minute_load(job.read("request_feed"))
    return job.keep_current(minute_counts, "minute_load", ["minute_start"]).drop("date")


def stream_model_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Publish each model's running scorecard after every batch, without rereading any trace."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    return job.keep_published(
        live_metrics.build_running_scorecard(job.read("traces")),
        live_metrics.SCORECARD_REPORT,
    )


def stream_inline_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Score each successful trace once, using the detector release that was live at its event time."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    hedge_terms = read_table(spark, data_dir, "hedge_terms")

    def extract_features(batch_df: DataFrame) -> DataFrame:
        return with_date(
            with_features(batch_df, hedge_terms).select("trace_id", "ts", *FEATURES)
        )

    successful_traces = (
        job.read("traces")
        .filter("status = 'ok'")
        .select("trace_id", "ts", *FEATURE_INPUTS)
    )
    score_batch = partial(score_when_live, releases=read_releases(spark, data_dir))
    scores = job.append(
        successful_traces,
        "inline_scores",
        RELEASE_SCORES_SCHEMA,
        score_batch,
        each_trace_once=True,
        narrow=extract_features,
    )
    return scores.drop("date")


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Alert when the feed's daily answer length distribution drifts from the stored traces' baseline."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    timeline = live_drift.monitor_answer_length_drift(job, read_traces(spark, data_dir))
    return timeline.select("date", "n", "psi", "kl", "alert", "watch")


def stream_response_drift_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Score incoming responses for drift so that downstream checks do not need the response text."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    return live_drift.score_responses(job, read_traces(spark, data_dir)).drop("date")


def stream_score_review_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Track each scorer's daily precision and recall against incoming human reviews."""
    return review_match.compute_daily_precision(
        review_match.match_streams(StreamJob(spark, data_dir, output_dir, pace))
    )
