"""Drift monitoring for the live feed, against a baseline fitted once before the stream first starts."""

from pyspark.sql import DataFrame

from fleetgauge.functions.calendar import with_date
from fleetgauge.operators import stability
from fleetgauge.operators.tfidf import TfidfModel, count_terms, estimate_text_partitions
from fleetgauge.plans.drift import text
from fleetgauge.plans.drift.numeric import get_baseline_days
from fleetgauge.sources.files import run_once, join_path
from fleetgauge.sources.schemas import build_schema
from fleetgauge.streaming.runner import StreamJob

_FROZEN = "_FROZEN"


def monitor_answer_length_drift(job: StreamJob, traces: DataFrame) -> DataFrame:
    """Maintain a daily drift timeline of the feed's answer lengths. Late deliveries update their event date's row."""
    profile_path = join_path(job.folder, "length_profile")

    def save_baseline_profile() -> None:
        baseline = traces.filter(stability.in_baseline(get_baseline_days(traces)))
        stability.baseline_profile(
            baseline.selectExpr("completion_tokens as value")
        ).write.parquet(profile_path, "overwrite")

    run_once(job.spark, join_path(profile_path, _FROZEN), save_baseline_profile)
    deliveries = with_date(job.read("request_feed").filter("ts is not null"))
    lengths = deliveries.selectExpr("date", "completion_tokens as value")
    timeline = stability.drift_timeline(lengths, job.spark.read.parquet(profile_path))
    return job.keep_current(timeline.filter("psi is not null"), "length_drift", keys=[])


def score_responses(job: StreamJob, traces: DataFrame) -> DataFrame:
    """Score each delivery's response for drift and store the scores partitioned by received date."""
    model_path = join_path(job.folder, "response_model")

    def fit_and_save_model() -> None:
        TfidfModel.fit_embedding(
            text.get_baseline_documents(traces, "response", get_baseline_days(traces))
        ).save(model_path)

    run_once(job.spark, join_path(model_path, _FROZEN), fit_and_save_model)
    model = TfidfModel.load(job.spark, model_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        repartitioned_df = batch_df.repartition(
            estimate_text_partitions(batch_df, "response"), "delivery_id"
        )
        return model.score(count_terms(repartitioned_df, "response"))

    responses = with_date(job.read("request_feed"), "received_at").select(
        "delivery_id", "trace_id", "date", "response"
    )
    score_schema = build_schema(delivery_id="long", trace_id="long", score="double")
    return job.append(responses, "response_scores", score_schema, score_batch)
