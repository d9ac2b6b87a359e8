"""Prompt and response drift, measured along the leading singular vector of the baseline TF-IDF matrix.

Each trace is counted once, regardless of status.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.divergence import floored_share, psi_part
from fleetgauge.functions.text import words
from fleetgauge.operators import stability
from fleetgauge.operators.joins import join_group_values
from fleetgauge.operators.tfidf import (
    NOISE_FLOOR,
    SCORE_FLOOR,
    TfidfModel,
    count_terms,
    deduplicate_and_repartition,
)
from fleetgauge.plans.drift.numeric import compute_column_drift
from fleetgauge.settings import BASELINE_FRACTION
from fleetgauge.sources.day_table import DayTable
from fleetgauge.sources.files import join_path
from fleetgauge.sources.scratch import checkpoint

EMBEDDING_DIMENSIONS = 8
EMERGING_WORDS_LIMIT = 100

# Below this many traces per day, bins are empty by chance and PSI alerts on noise.
MIN_TRACES = 100

# Convergence tolerance (residual) for fitting embeddings. Components with nearly equal singular values
# are slow to separate, and any combination of them works equally well.
EMBEDDING_TOLERANCE = 1e-2

# Convergence tolerance (residual) for fitting monitors: tight enough that scores that should be 0 tie at 0.
MONITOR_TOLERANCE = 1e-7


def documents(
    traces: DataFrame,
    column: str,
    extra_columns: Sequence[str] = (),
    hashed: bool = False,
) -> DataFrame:
    """Return one row per trace with ``trace_id``, ``extra_columns`` and the term counts of ``column``."""
    return count_terms(
        deduplicate_and_repartition(
            traces.select("trace_id", *extra_columns, column), "trace_id", column
        ),
        column,
        hashed,
    )


def get_baseline_documents(
    traces: DataFrame, column: str, baseline: Sequence[date], hashed: bool = False
) -> DataFrame:
    """Return :func:`documents` for the baseline days, without reading text from other days."""
    return documents(
        traces.filter(stability.in_baseline(baseline)), column, hashed=hashed
    )


def count_hashed_terms(traces: DataFrame) -> DataFrame:
    """Encode each response as a sparse vector of term counts over the fixed hash buckets."""
    return documents(traces, "response", hashed=True).selectExpr(
        "trace_id",
        "aggregate(term_counts.tf, 0, (total, tf) -> total + tf) as n_terms",
        "term_counts.term as buckets",
        "term_counts.tf as counts",
    )


def compute_response_weights(traces: DataFrame, model: TfidfModel) -> DataFrame:
    """Compute TF-IDF weights per response. The shuffle that repartitions the texts also co-locates their terms."""
    texts = deduplicate_and_repartition(
        traces.select("trace_id", "response"), "trace_id", "response"
    )
    responses = texts.dropDuplicates(["trace_id"])
    return model.weights(count_terms(responses, "response")).select(
        "trace_id", "term", "tf", "weight"
    )


def compute_drift_scores(
    traces: DataFrame,
    column: str,
    baseline: Sequence[date],
    extra_columns: Sequence[str] = (),
    floor: float = SCORE_FLOOR,
) -> DataFrame:
    """Score each trace's text with a model fitted on the baseline days."""
    model = TfidfModel.fit_embedding(get_baseline_documents(traces, column, baseline))
    scored = model.score(documents(traces, column, ["date", *extra_columns]), floor)
    return scored.select(
        "trace_id",
        "date",
        *extra_columns,
        stability.in_baseline(baseline).alias("is_baseline"),
        "score",
    )


def compute_text_drift(
    traces: DataFrame, column: str, baseline: Sequence[date]
) -> DataFrame:
    """Compute a text column's daily drift from :func:`compute_drift_scores`, preserving very small scores."""
    scores = checkpoint(
        compute_drift_scores(traces, column, baseline, floor=NOISE_FLOOR).select(
            "date", "score"
        )
    )
    return compute_column_drift(scores, "score", baseline)


def store_embeddings(
    traces: DataFrame, baseline: Sequence[date], folder: str
) -> DataFrame:
    """Fit and save an embedding model on baseline responses, then write all embeddings partitioned by date."""
    baseline_docs = get_baseline_documents(traces, "response", baseline, hashed=True)
    model = TfidfModel.fit_embedding(
        baseline_docs, dimensions=EMBEDDING_DIMENSIONS, tolerance=EMBEDDING_TOLERANCE
    )
    model.save(join_path(folder, "embedding_model"))
    embeddings = model.embed(
        documents(traces, "response", ["date"], hashed=True), EMBEDDING_DIMENSIONS
    )
    embeddings = embeddings.withColumn("is_baseline", stability.in_baseline(baseline))
    table = DayTable(
        traces.sparkSession,
        join_path(folder, "embeddings"),
        embeddings.drop("date").schema,
    )
    table.replace(embeddings)
    return table.read()


def compute_drift_by_tenant(
    traces: DataFrame, baseline_fraction: float = BASELINE_FRACTION
) -> DataFrame:
    """Compute daily response drift per tenant, fitting each tenant on its own traffic.

    Each baseline is the earliest fraction of that tenant's days, so newer tenants also have one. All
    tenants are fitted together, in the same passes over the same partitions. Only act on alerts
    for days where ``enough_traces`` is true.
    """
    group_keys = ["tenant"]
    baseline_ends = checkpoint(
        stability.baseline_end_dates(traces, group_keys, baseline_fraction)
    )
    is_baseline = F.expr("date <= last_baseline_day")

    docs = documents(traces, "response", [*group_keys, "date"])
    baseline_docs = documents(
        join_group_values(traces, baseline_ends, group_keys).filter(is_baseline),
        "response",
        group_keys,
    )
    model = TfidfModel.fit_embedding(
        baseline_docs, group_keys, tolerance=MONITOR_TOLERANCE
    )
    scores = checkpoint(
        model.score(docs).selectExpr(*group_keys, "date", "score as value")
    )

    profile = stability.baseline_profile(
        join_group_values(scores, baseline_ends, group_keys).filter(is_baseline),
        group_keys,
    )
    timeline = join_group_values(
        stability.drift_timeline(scores, profile, group_keys), baseline_ends, group_keys
    )
    flags = {"is_baseline": is_baseline, "enough_traces": F.col("n") >= MIN_TRACES}
    return timeline.withColumns(flags).drop("last_baseline_day")


def find_emerging_words(
    traces: DataFrame, limit: int = EMERGING_WORDS_LIMIT
) -> DataFrame:
    """Return the response words whose share of traces differs most between the baseline and drift regimes."""
    responses = traces.filter("regime in ('baseline', 'drift')").select(
        "trace_id", "regime", "response"
    )
    regime_aggs = [
        F.expr(f"count_if(regime = '{regime}') as {regime}_traces")
        for regime in ("baseline", "drift")
    ]
    totals = responses.drop("response").distinct().agg(*regime_aggs).first()

    trace_words = responses.distinct().select(
        "regime", F.explode(F.array_distinct(words("response"))).alias("word")
    )
    baseline_share = floored_share(
        F.col("baseline_traces"), F.lit(totals.baseline_traces)
    )
    drift_share = floored_share(F.col("drift_traces"), F.lit(totals.drift_traces))
    counts = trace_words.groupBy("word").agg(*regime_aggs)
    shifts = counts.withColumns(
        {
            "shift": psi_part(drift_share, baseline_share),
            "rising": drift_share > baseline_share,
        }
    )

    sort_order = [F.desc("shift"), F.asc("word")]
    top_words = shifts.orderBy(*sort_order).limit(limit if all(totals) else 0)
    # This unpartitioned window runs in a single task, but only over the few rows left after the limit.
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("place")
    return top_words.select(
        "word", rank, "baseline_traces", "drift_traces", "shift", "rising"
    )
