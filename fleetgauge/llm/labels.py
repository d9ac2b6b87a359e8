"""Aggregate and sample human document labels for training the quality filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.draws import hash_to_fraction
from fleetgauge.operators.sampling import SHORTLIST_FACTOR, SHORTLIST_SPARE


def majority_vote_labels(labels: DataFrame, *label_cols: str) -> DataFrame:
    """Resolve each 0/1 label column to one boolean per ``doc_id`` by majority vote.

    The result is null if the vote is tied, all values are null or the column is missing.
    """
    means = [
        F.avg(F.col(name).cast("double") if name in labels.columns else F.lit(None))
        for name in label_cols
    ]
    votes = [
        F.when(mean != 0.5, mean > 0.5).alias(name)
        for name, mean in zip(label_cols, means)
    ]
    return (
        labels.filter("doc_id is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(*votes)
    )


def sample_by_hash(df: DataFrame, sample_size: int, salt: str, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` rows by hashing ``doc_id``, independently of partitioning.

    Rows are counted and prefiltered so that tasks emit only a small candidate set, regardless of input size.
    """
    sample_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), "doc_id")
    fraction = (SHORTLIST_FACTOR * sample_size + SHORTLIST_SPARE) / max(df.count(), 1)
    return (
        df.filter(hash_to_fraction(sample_hash) <= fraction)
        .orderBy(sample_hash)
        .limit(sample_size)
    )
