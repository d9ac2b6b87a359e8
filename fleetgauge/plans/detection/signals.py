"""Exploratory analysis of the raw signals, and the baselines that a trained model must beat."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.draws import hash_to_fraction, lot
from fleetgauge.functions.text import jaccard, tokens
from fleetgauge.operators.joins import lookup_join, merge_by_group
from fleetgauge.operators.ranking import ranking_metrics
from fleetgauge.operators.sampling import fixed_size_sample
from fleetgauge.plans.detection import features
from fleetgauge.settings import SEED

GROUNDEDNESS_SAMPLE_SIZE = 3_000

OPERATING_POINT_COLUMNS = ("threshold", "precision", "recall", "f1")


def compute_daily_groundedness(traces: DataFrame, hedge_terms: DataFrame) -> DataFrame:
    """Compute mean groundedness and hedging rate of successful requests per day and model; needs no labels."""
    return (
        features.with_features(traces.filter("status = 'ok'"), hedge_terms)
        .groupBy("date", "model")
        .agg(
            F.expr("count(*) as traces"),
            F.expr("avg(groundedness) as avg_groundedness"),
            F.avg(features.heuristic_score()).alias("avg_heuristic"),
            F.expr("count_if(hedge_count > 0) / count(*) as hedged_rate"),
        )
    )


def compute_sampled_groundedness(
    traces: DataFrame, size: int = GROUNDEDNESS_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Estimate mean groundedness per model and regime from a fixed-size sample."""
    by = ["model", "regime"]
    successful = traces.filter("status = 'ok'").select(
        "trace_id", *by, "prompt", "response"
    )
    populations = successful.groupBy(*by).agg(
        F.expr("count(distinct trace_id) as population")
    )
    groundedness = F.avg(jaccard(tokens("prompt"), tokens("response"))).alias(
        "avg_groundedness"
    )
    means = (
        fixed_size_sample(successful, size, seed, by)
        .groupBy(*by)
        .agg(F.expr("count(*) as n"), groundedness)
    )
    return merge_by_group([populations, means], by)


def compute_hedge_term_usage(traces: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the frequency and hallucination-rate lift of each lexicon ``term`` in labelled responses."""
    labelled_traces = features.labelled(traces)
    response_terms = labelled_traces.select(
        "trace_id", "label", F.posexplode(tokens("response")).alias("position", "term")
    )
    hedges = lookup_join(response_terms, lexicon, ["term"], "left_semi")
    per_trace = hedges.groupBy("term", "trace_id", "label").agg(
        F.expr("count(distinct position) as uses")
    )
    usage = per_trace.groupBy("term").agg(
        F.expr("sum(uses) as occurrences"),
        F.expr("count(*) as traces"),
        F.expr("count_if(label) as hallucinated"),
    )
    prevalence = (
        labelled_traces.select("trace_id", "label")
        .distinct()
        .selectExpr("avg(int(label))")
        .scalar()
    )
    return (
        merge_by_group([lexicon, usage], ["term"])
        .fillna(0)
        .withColumn("halluc_rate", F.try_divide("hallucinated", "traces"))
        .withColumn("lift", F.try_divide("halluc_rate", prevalence))
    )


def evaluate_heuristic(traces: DataFrame, hedge_terms: DataFrame) -> DataFrame:
    """Compute the heuristic's ranking metrics and best operating point on all labelled traces."""
    examples = features.build_labelled_features(traces, hedge_terms).withColumn(
        "score", features.rounded_heuristic_score()
    )
    operating_point_exprs = (
        f"if(roc_auc is not null, {name}, null) as {name}"
        for name in OPERATING_POINT_COLUMNS
    )
    return ranking_metrics(examples).selectExpr(
        "n", "prevalence", *operating_point_exprs, "roc_auc", "avg_precision"
    )


def random_score(seed: int = SEED) -> Column:
    """Return a uniform pseudo-random score that is independent of the trace's content."""
    return hash_to_fraction(lot("random score", seed))


def evaluate_random_baseline(traces: DataFrame, seed: int = SEED) -> DataFrame:
    """Compute ranking metrics for random scores on the labelled traces."""
    examples = (
        features.labelled(traces)
        .select("trace_id", "label")
        .distinct()
        .withColumn("score", random_score(seed))
    )
    return ranking_metrics(examples).select(
        "n", "positives", "prevalence", "roc_auc", "avg_precision"
    )
