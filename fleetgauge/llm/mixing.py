"""Mix sources to target weights by upsampling and downsampling their documents.

Each source's sampling rate is derived from its total word count. A document is emitted ``floor(rate)``
times, plus once more if a uniform value hashed from its id is below the fractional part of the rate.
Everything is a DataFrame expression, and no step shuffles a whole source into a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import WORD_PATTERN, deduplicate_documents, text_or_empty
from fleetgauge.operators.joins import lookup_join
from fleetgauge.settings import SEED
from fleetgauge.sources.scratch import checkpoint

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
WeightingFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mixture:
    """Configuration for how many words each source contributes to the mix.

    A total of ``budget`` times the corpus word count is allocated by weight. Each source is capped at
    ``most_repeats`` times its own word count, and the excess is redistributed among the others.

    Sampling variance can leave a source with a few long documents far from its target, so each source is
    sampled with ``draws`` seeds and the closest result is used. Set ``draws`` to 1 for plain sampling.
    """

    weigh: WeightingFunction
    budget: float = 1.0
    most_repeats: float = 4.0
    draws: int = 32
    seed: int = SEED


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingFunction:
    """Assign weights by source name, falling back to ``default``. A None key matches the null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightingFunction:
    """Assign weights round-robin to the sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        partitioned = checkpoint(
            sources.repartitionByRange(order).withColumn("part", F.spark_partition_id())
        )
        row_counts = dict(partitioned.groupBy("part").count().collect())
        offsets = list(
            accumulate(
                (row_counts.get(part, 0) for part in range(max(row_counts, default=0))),
                initial=0,
            )
        )
        rank = (
            F.lit(offsets)[F.col("part")]
            + F.row_number().over(Window.partitionBy("part").orderBy(order))
            - 1
        )
        return partitioned.withColumn(
            "weight", F.lit([*map(float, weights)])[rank % len(weights)]
        ).drop("part")

    return assign_weights


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the number of copies of each document in the mix, without shuffling any text.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``rate`` and ``copies``.
    Null is treated as a separate source, and null text has zero words. Sources with no words or no weight
    get zero copies. Documents are never split, regardless of length. Rows are deduplicated by id, rows
    with a null id are dropped, empty input gives empty output, and other columns are ignored. The result
    is deterministic and independent of partitioning.
    """
    word_counts = _count_document_words(
        deduplicate_documents(docs.select("doc_id", "text", "source"))
    )
    joined = lookup_join(
        word_counts,
        _compute_source_rates(word_counts, mixture),
        ["source"],
        "inner",
        row_weight=2,
    )
    copies = _copy_count(F.col("rate"), F.col("draw"), mixture.seed)
    return joined.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each document, with all of its columns, the number of times given by :func:`plan_mix`."""
    docs = deduplicate_documents(docs)
    rates = _compute_source_rates(_count_document_words(docs), mixture).select(
        "source", "rate", "draw"
    )
    packed = docs.select("doc_id", "source", F.struct("*").alias("row"))
    joined = lookup_join(packed, rates, ["source"], "inner", row_weight=2)
    copies = _copy_count(F.col("rate"), F.col("draw"), mixture.seed).cast("int")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select(
        "row.*"
    )


def _count_document_words(docs: DataFrame) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return checkpoint(docs.select("doc_id", "source", word_count.alias("size")))


def _copy_count(rate: Column, draw: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(f"mix:{seed}"), draw, F.col("doc_id").cast("long")), 11
        )
        / 2.0**53
    )
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")


def _compute_source_rates(word_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute and checkpoint each source's ``source_size``, ``target``, ``rate`` and best ``draw``."""
    totals = checkpoint(
        word_counts.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = checkpoint(mixture.weigh(totals))
    target = _target_word_count(sources, mixture)
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        F.lit(float(mixture.most_repeats)),
    )
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )

    def compute_draw_error(draw: int) -> Column:
        sampled_words = F.sum(
            F.col("size") * _copy_count(F.col("rate"), F.lit(draw), mixture.seed)
        )
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("miss"),
            F.lit(draw).alias("draw"),
        )

    best_draw = F.array_min(F.array(*map(compute_draw_error, range(mixture.draws))))[
        "draw"
    ]
    joined = lookup_join(word_counts, rates, ["source"], "inner", row_weight=2)
    return checkpoint(joined.groupBy(*rates.columns).agg(best_draw.alias("draw")))


def _target_word_count(sources: DataFrame, mixture: Mixture) -> Column:
    """Compute targets by water-filling: raise the words per unit of weight until no new source hits its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(mixture.most_repeats)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        next_level = (
            (mixture.budget * total_words - mixture.most_repeats * capped_words)
            / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_level <= level:
            return F.least(weight * level, cap)
        level = next_level
