"""Entry points for drift detection on the traffic in ``data_dir``, with its earliest days as the baseline.

Queries that write output take an ``output_dir``, which defaults to a new directory in shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.tfidf import TfidfModel
from fleetgauge.plans.drift import (
    attribution,
    daily_check,
    monitor,
    numeric,
    text,
    vectors,
)
from fleetgauge.plans.drift.numeric import get_baseline_days
from fleetgauge.settings import BASELINE_FRACTION, DRIFT_SAMPLE_PER_DAY, SEED
from fleetgauge.sources.scratch import new_scratch_path
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.trace_store import read_traces


def response_drift_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_day: int = DRIFT_SAMPLE_PER_DAY,
    baseline_fraction: float = BASELINE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Measure the daily drift of sampled responses; write the timeline and a summary of its alerts."""
    fit = monitor.fit_sample(
        monitor.sample_responses_per_day(read_traces(spark, data_dir), per_day, seed),
        baseline_fraction,
    )
    return monitor.publish_drift(
        fit, output_dir or new_scratch_path(spark, "response-drift")
    ).orderBy("date")


def daily_drift_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_fraction: float = BASELINE_FRACTION,
) -> DataFrame:
    """Update the drift timeline of all responses against a saved baseline, reading only new and changed days."""
    folder = output_dir or new_scratch_path(spark, "drift-check")
    return daily_check.check_changed_days(
        spark, data_dir, folder, baseline_fraction
    ).orderBy("date")


def model_response_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily response drift per model, to show whether an alert is model-specific or fleet-wide."""
    return monitor.compute_drift_by_model(read_traces(spark, data_dir))


def drift_alert_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each drifting day to models, tenants, topics or users using leave-one-out PSI."""
    traces = read_traces(spark, data_dir)
    return attribution.attribute_drift(traces, get_baseline_days(traces))


def daily_response_sample(
    spark: SparkSession,
    data_dir: str,
    per_day: int = DRIFT_SAMPLE_PER_DAY,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``per_day`` responses from each day, so that high-volume days do not dominate an analysis."""
    return monitor.sample_responses_per_day(read_traces(spark, data_dir), per_day, seed)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each response's unigrams and bigrams using feature hashing, which needs no vocabulary."""
    return text.count_hashed_terms(read_traces(spark, data_dir))


def baseline_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and IDF over the baseline responses."""
    traces = read_traces(spark, data_dir)
    return TfidfModel.fit(_baseline_responses(traces)).terms.select("term", "df", "idf")


def response_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for every response, using the baseline IDF."""
    traces = read_traces(spark, data_dir)
    return text.compute_response_weights(
        traces, TfidfModel.fit(_baseline_responses(traces))
    )


def baseline_leading_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's loading on the leading singular vector of the baseline responses."""
    model = TfidfModel.fit_embedding(_baseline_responses(read_traces(spark, data_dir)))
    return model.terms.selectExpr(
        "term",
        "greatest(loadings[0], 0) as loading",
        "singular_values[0] as singular_value",
    )


def response_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every response onto the baseline's leading singular vector."""
    traces = read_traces(spark, data_dir)
    return text.compute_drift_scores(traces, "response", get_baseline_days(traces))


def response_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed every response in eight dimensions; save the model and the date-partitioned embeddings."""
    traces = read_traces(spark, data_dir)
    embeddings = text.store_embeddings(
        traces,
        get_baseline_days(traces),
        output_dir or new_scratch_path(spark, "embeddings"),
    )
    return embeddings.select("trace_id", "is_baseline", "embedding")


def prompt_drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of all prompts, which can reveal a template change or a spike in abuse."""
    traces = read_traces(spark, data_dir)
    return text.compute_text_drift(traces, "prompt", get_baseline_days(traces))


def tenant_response_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's daily response drift against its own baseline."""
    return text.compute_drift_by_tenant(read_traces(spark, data_dir))


def emerging_response_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 response words whose frequency shifted most at the cutover, to help explain an alert."""
    return text.find_emerging_words(read_traces(spark, data_dir))


def baseline_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact baseline deciles of latency, token counts and tool calls."""
    traces = read_traces(spark, data_dir)
    return numeric.compute_decile_edges(traces, get_baseline_days(traces))


def daily_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric metric's daily decile bin shares with the baseline."""
    traces = read_traces(spark, data_dir)
    return numeric.compute_bin_shares(traces, get_baseline_days(traces))


def drift_alert_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each numeric metric's first alert and alert days, and write the summary as JSON."""
    traces = read_traces(spark, data_dir)
    summary = numeric.metric_alerts(traces, get_baseline_days(traces))
    return numeric.ALERTS_REPORT.publish(
        summary, output_dir or new_scratch_path(spark, "metric-alerts")
    )


def model_latency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily latency drift against its own baseline."""
    traces = read_traces(spark, data_dir)
    return numeric.compute_column_drift(
        traces, "latency_ms", get_baseline_days(traces), ["model"]
    ).drop("score_mean")


def topic_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the divergence of each day's topic distribution from the baseline."""
    return numeric.compute_topic_drift(read_traces(spark, data_dir))


def vector_drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of precomputed response embeddings."""
    return vectors.compute_vector_drift(read_table(spark, data_dir, "trace_vectors"))


def _baseline_responses(traces: DataFrame) -> DataFrame:
    return text.get_baseline_documents(traces, "response", get_baseline_days(traces))
