"""Quality rules: fixed thresholds for obvious defects, and an isolation forest for the rest.

The forest uses the same kind of statistics as hand-written rules, but needs no per-feature
threshold. It scores how easily random splits isolate a document, and the rejection threshold on that
score is tuned on labelled rows.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_uppercase, punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import byte_class, slice_text_batches
from fleetgauge.llm.corpus import document_texts
from fleetgauge.llm.isolation_forest import IsolationForest
from fleetgauge.llm.labels import majority_vote_labels, sample_by_hash
from fleetgauge.settings import SEED
from fleetgauge.sources.scratch import checkpoint

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

STATISTICS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by repeated n-grams, including the first occurrence
    "n_top_word",  # occurrences of the most frequent word
    "n_capitals",
    "n_punctuation",
)

# Number of score bins between 0 and 1 in the threshold search.
THRESHOLD_STEPS = 10_000

_SCORING_BATCH_SIZE = 512

# Every byte except whitespace and UTF-8 continuation bytes starts a code point in a word.
_WORD_CHARACTERS = 1 - byte_class(whitespace + "".join(map(chr, range(0x80, 0xC0))))
_BYTE_CLASSES = np.array(
    [_WORD_CHARACTERS, *map(byte_class, (SYMBOLS, ascii_uppercase, punctuation))]
)


@dataclass(frozen=True)
class QualityRules:
    """Fixed rule thresholds and isolation forest hyperparameters."""

    least_words: int = 20
    most_repeated_percent: int = 30
    trees: int = 200
    points_per_tree: int = (
        64  # kept small so that clusters of similar anomalies do not mask each other
    )
    most_fitted_rows: int = (
        20_000  # maximum number of labelled documents used to fit the forest
    )
    seed: int = SEED


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute statistics and a keep flag per document, training on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Returns ``doc_id``, the ``STATISTICS``, ``base_failed`` (a fixed rule is violated), ``anomaly_score``,
    ``threshold`` and ``kept``. The threshold minimises classification errors over all labelled documents
    that pass the fixed rules. If no threshold reduces the error, or there are fewer than two such
    documents, it is null and only the fixed rules apply.

    Ties go to the highest threshold. A null text has no words and fails, and long texts are not
    truncated. Rows are deduplicated by id and rows with a null id are dropped. Empty input gives empty
    output. Null labels and other columns are ignored.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.least_words) | (
        100 * n_repeat_words > rules.most_repeated_percent * n_words
    )
    stats_df = checkpoint(
        document_texts(docs).mapInArrow(_compute_batch_statistics, schema)
    ).withColumn("base_failed", base_failed)
    labelled_df = checkpoint(
        stats_df.filter(~base_failed).join(
            majority_vote_labels(labels, "quality").dropna(), "doc_id"
        )
    )

    score = _anomaly_score(labelled_df, rules)
    threshold = F.lit(
        _find_best_threshold(labelled_df.select("quality", score.alias("score")))
    ).cast("double")
    scored_df = stats_df.withColumns({"anomaly_score": score, "threshold": threshold})
    return scored_df.withColumn(
        "kept", F.expr("not base_failed and (anomaly_score >= threshold) is not true")
    )


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STATISTICS`` of one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars, n_symbols, n_capitals, n_punct = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), None, 256
    )
    n_dup_lines = len(lines) - len(set(lines))
    n_top_word = max(Counter(words).values(), default=0)
    return (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        n_top_word,
        n_capitals,
        n_punct,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 2**22):
        stats = np.array(
            [
                text_statistics(text)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ],
            np.int64,
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **dict(zip(STATISTICS, stats.T))}
        )


def _feature_vector() -> Column:
    """Build ratio features, so that length alone is not anomalous. Repetition is covered by a fixed rule."""
    ratios = [
        ("word_chars", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_punctuation", "word_chars"),
        ("n_top_word", "n_words"),
    ]
    return F.array(
        *(
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in ratios
        )
    )


def _anomaly_score(labelled_df: DataFrame, rules: QualityRules) -> Column:
    sample_df = sample_by_hash(
        labelled_df, rules.most_fitted_rows, "forest", rules.seed
    ).select(_feature_vector())
    # Deduplicate feature vectors, or a heavily duplicated low-quality document would look normal.
    points = np.array(sorted({tuple(features) for (features,) in sample_df.collect()}))
    if len(points) < 2:
        return F.lit(None).cast("double")
    forest = IsolationForest.fit(points, rules.trees, rules.points_per_tree, rules.seed)

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        feature_matrix = features.flatten().to_numpy().reshape(len(features), -1)
        batches = np.array_split(
            feature_matrix, -(-len(feature_matrix) // _SCORING_BATCH_SIZE)
        )
        return pa.array(np.concatenate([forest.score(batch) for batch in batches]))

    return score(_feature_vector())


def _find_best_threshold(scored_df: DataFrame) -> float | None:
    """Return the rejection threshold that reduces errors most, midway between neighbouring score bins."""
    gain = F.sum(F.when(F.col("quality"), -1).otherwise(1))
    bins = (
        scored_df.dropna()
        .groupBy(F.floor(F.col("score") * THRESHOLD_STEPS))
        .agg(gain)
        .collect()
    )
    if not bins:
        return None
    bins, gains = np.array(sorted(bins, reverse=True)).T
    best_idx = int(np.argmax(np.cumsum(gains)))
    if gains[: best_idx + 1].sum() <= 0:
        return None
    lower_bound = bins[best_idx + 1] + 1 if best_idx + 1 < len(bins) else bins[best_idx]
    return float(bins[best_idx] + lower_bound) / 2 / THRESHOLD_STEPS
