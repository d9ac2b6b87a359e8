"""Drift detection for embeddings from an external encoder. The source text is not required."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import with_date
from fleetgauge.operators.stability import in_baseline
from fleetgauge.operators.svd import dense_leading_vector
from fleetgauge.plans.drift.numeric import get_baseline_days, compute_column_drift
from fleetgauge.settings import BASELINE_FRACTION
from fleetgauge.sources.scratch import checkpoint

VECTOR_DIMENSIONS = 16


def compute_vector_drift(
    trace_vectors: DataFrame,
    dimensions: int = VECTOR_DIMENSIONS,
    baseline_fraction: float = BASELINE_FRACTION,
) -> DataFrame:
    """Compute the daily drift of the vectors' projection onto the baseline's leading singular vector.

    Vectors with the wrong dimension or with null elements cannot be projected and are dropped.
    """
    valid_vectors = trace_vectors.filter(
        f"size(embedding) = {dimensions} and forall(embedding, x -> x is not null)"
    )
    vectors = checkpoint(
        with_date(valid_vectors)
        .select("trace_id", "date", "embedding")
        .dropDuplicates(["trace_id"])
    )
    baseline = get_baseline_days(vectors, baseline_fraction)
    leading_vector = dense_leading_vector(
        vectors.filter(in_baseline(baseline)), "embedding", dimensions
    )
    projection = F.expr(
        " + ".join(
            f"{loading!r}D * embedding[{i}]"
            for i, loading in enumerate(leading_vector.tolist())
        )
    )
    return compute_column_drift(
        vectors.withColumn("score", projection), "score", baseline
    )
