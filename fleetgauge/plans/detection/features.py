"""Features that indicate an unsupported response, such as low prompt overlap and hedge terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.text import count_lexicon_matches, jaccard, tokens
from fleetgauge.operators.joins import is_broadcastable, lookup_join, salted_join

FEATURES = (
    "groundedness",
    "hedge_count",
    "resp_len",
    "log_completion_tokens",
    "log_prompt_tokens",
    "n_tool_calls",
)
FEATURE_INPUTS = (
    "prompt",
    "response",
    "completion_tokens",
    "prompt_tokens",
    "n_tool_calls",
)

# Weight of each hedge term in the heuristic score, and the maximum number counted.
HEDGE_WEIGHT = 0.15
MAX_HEDGES = 4

# Cost of inlining one term in the query plan, measured in broadcast rows.
COMPILED_TERM_WEIGHT = 50


def with_features(traces: DataFrame, hedge_terms: DataFrame) -> DataFrame:
    """Add the six feature columns. They are never null: missing or negative numbers are treated as 0.

    ``hedge_terms`` is the stored lexicon of filler words that indicate unsupported claims, one ``term`` per row.
    """
    tokenised_traces = traces.withColumns(
        {"_asked": tokens("prompt"), "_answered": tokens("response")}
    )
    trace_features = tokenised_traces.withColumns(
        {
            "groundedness": jaccard("_asked", "_answered"),
            "resp_len": F.size("_answered"),
            "log_completion_tokens": F.expr("log1p(greatest(completion_tokens, 0))"),
            "log_prompt_tokens": F.expr("log1p(greatest(prompt_tokens, 0))"),
            "n_tool_calls": F.expr("greatest(n_tool_calls, 0)"),
        }
    )
    return _with_hedge_count(trace_features, hedge_terms.select("term")).drop(
        "_asked", "_answered"
    )


def _with_hedge_count(traces: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``hedge_count``. A small lexicon is inlined to avoid a shuffle; a larger one is joined to the tokens."""
    if is_broadcastable(lexicon, COMPILED_TERM_WEIGHT):
        terms = sorted(term for (term,) in lexicon.collect())
        return traces.withColumn(
            "hedge_count", count_lexicon_matches("_answered", terms)
        )
    response_tokens = traces.select(
        "trace_id", F.posexplode("_answered").alias("position", "term")
    )
    hedge_matches = lookup_join(response_tokens, lexicon, ["term"], "left_semi")
    hedge_counts = hedge_matches.groupBy("trace_id").agg(
        F.expr("int(count(distinct position)) as hedge_count")
    )
    return salted_join(traces, hedge_counts, ["trace_id"], "left").fillna(
        {"hedge_count": 0}
    )


def build_features(
    traces: DataFrame, hedge_terms: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one feature row per trace. Deduplicates after feature extraction to avoid shuffling text."""
    return (
        with_features(traces, hedge_terms)
        .select("trace_id", *passthrough_columns, *FEATURES)
        .distinct()
    )


def labelled(traces: DataFrame) -> DataFrame:
    """Return successful, labelled traces with ``is_hallucination`` renamed to ``label``."""
    labelled_traces = traces.filter("status = 'ok' and is_hallucination is not null")
    return labelled_traces.withColumnRenamed("is_hallucination", "label")


def build_labelled_features(
    traces: DataFrame, hedge_terms: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the detector training data: one row of ``label`` and features per labelled trace."""
    return build_features(
        labelled(traces), hedge_terms, ["label", *passthrough_columns]
    )


def heuristic_score() -> Column:
    """Return a rule-based hallucination score that is high for low groundedness and many hedge terms."""
    return F.expr(
        f"1 - groundedness + {HEDGE_WEIGHT}D * least(hedge_count, {MAX_HEDGES})"
    )


def rounded_heuristic_score() -> Column:
    """Return the heuristic score rounded for ranking, so that floating-point error does not break ties."""
    return F.round(heuristic_score(), 9)
