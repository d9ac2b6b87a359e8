"""A semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses a document's terms and the other its metadata. In each round, both score the whole
corpus, and each one's high-confidence predictions become pseudo-labels for the other. Finally, both
are calibrated on held-out labels and their log odds are combined.

Feature extraction, scoring and sampling run in Spark over all documents. Only the training examples,
whose number is bounded by the config, are collected to the driver for fitting.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import run_starts, slice_text_batches
from fleetgauge.llm.corpus import short_lived_shuffles
from fleetgauge.llm.document_views import build_document_views
from fleetgauge.llm.labels import majority_vote_labels, sample_by_hash
from fleetgauge.llm.sparse_models import LinearModel, SparseRows, TelltaleTerms
from fleetgauge.operators.joins import union_by_name
from fleetgauge.settings import SEED
from fleetgauge.sources.scratch import checkpoint, stored_copy

VIEWS = ("content", "metadata")

# Every Nth labelled document is held out for calibration.
HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sample limits and hyperparameters for co-training."""

    most_labelled_rows: int = (
        10_000  # maximum number of labelled documents used for fitting
    )
    exchanges: int = 2
    examples_per_exchange: int = (
        1_000  # maximum pseudo-labels each view passes to the other per round
    )
    confidence: float = (
        0.9  # minimum probability for a prediction to become a pseudo-label
    )
    pseudo_label_weight: float = 0.3  # sample weight, relative to 1 for a human label
    penalty: float = 0.03
    seed: int = SEED


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, binary ``quality`` and optional binary ``toxic``) and score every document.

    Returns ``doc_id``, each view's probability of good quality (``content_score``, ``metadata_score``),
    the combined ``quality_score``, ``is_toxic`` and ``kept``. Toxicity shows only in a document's terms,
    so its indicator terms are learned from the content view alone. Toxic documents are never ``kept``.

    A score of at least 0.5 counts as good quality. Unless both classes are labelled, every score is 1.
    Null text is treated as empty, long text is not truncated, and a null source or language is a separate
    category. Rows are deduplicated by id, rows with a null id are dropped, and empty input gives empty
    output. Null labels and other columns are ignored.
    """
    spark = docs.sparkSession
    with short_lived_shuffles(spark), stored_copy(
        spark, build_document_views(docs)
    ) as views:
        doc_labels = checkpoint(
            majority_vote_labels(labels, "quality", "toxic").join(
                views, "doc_id", "left_semi"
            )
        )
        labelled, toxic_terms = _prepare_training_data(
            views,
            sample_by_hash(
                doc_labels, config.most_labelled_rows, "labels", config.seed
            ),
        )

        num_positive = _label_array(labelled).sum()
        if 0 < num_positive < len(labelled):
            prior = math.log(num_positive / (len(labelled) - num_positive))
            models = _co_train(
                views,
                labelled,
                doc_labels.filter("quality is not null").select("doc_id"),
                config,
            )
        else:
            prior, models = 0.0, {}
        scores = checkpoint(_score(views, models, toxic_terms))

    def sigmoid_expr(log_odds: str) -> str:
        return f"1 / (1 + exp(-({log_odds})))"

    # Both views' log odds include the prior, so subtract it once to avoid double counting.
    combined_log_odds = f"content + metadata - ({prior!r}D)"
    return scores.selectExpr(
        "doc_id",
        *(f"{sigmoid_expr(view)} as {view}_score" for view in VIEWS),
        f"{sigmoid_expr(combined_log_odds)} as quality_score",
        "is_toxic",
        f"{combined_log_odds} >= 0 and not is_toxic as kept",
    )


def _prepare_training_data(
    views: DataFrame, labels: DataFrame
) -> tuple[pa.Table, TelltaleTerms]:
    """Collect a bounded labelled sample and return its quality examples and fitted toxicity indicator terms."""
    sample = _deduplicate_by_family(_collect_views(views, labels))
    toxicity_examples = sample.select(["content", "toxic"]).drop_null()
    toxic_terms = TelltaleTerms.fit(
        toxicity_examples["content"], _label_array(toxicity_examples, "toxic")
    )
    return sample.select([*VIEWS, "quality"]).drop_null(), toxic_terms


def _co_train(
    views: DataFrame,
    labelled: pa.Table,
    labelled_ids: DataFrame,
    config: CoTrainingConfig,
) -> dict[str, LinearModel]:
    """Run the co-training rounds and return a calibrated classifier for each view."""
    is_held_out = np.arange(len(labelled)) % HOLDOUT_MODULUS == HOLDOUT_MODULUS - 1
    held_out = labelled.filter(is_held_out)
    train = labelled.filter(~is_held_out)
    examples = {view: train.select([view, "quality"]) for view in VIEWS}

    def fit(view: str) -> LinearModel:
        sample_weights = np.where(
            np.arange(len(examples[view])) < len(train), 1.0, config.pseudo_label_weight
        )
        features = SparseRows.in_parts(examples[view][view])
        return LinearModel.fit(
            features, _label_array(examples[view]), sample_weights, config.penalty
        )

    models = {view: fit(view) for view in VIEWS}
    for iteration in range(config.exchanges):
        unlabelled = checkpoint(
            _score(views, models).join(labelled_ids, "doc_id", "left_anti")
        )
        pseudo_labels = checkpoint(
            _sample_pseudo_labels(
                unlabelled, _label_array(labelled).mean(), config, iteration
            )
        )
        collected = _collect_views(views, pseudo_labels)
        for view in VIEWS:
            new_examples = collected.filter(
                pc.not_equal(collected["teacher"], view)
            ).select([view, "quality"])
            examples[view] = pa.concat_tables(
                [examples[view], new_examples], promote_options="default"
            )
            models[view] = fit(view)
        labelled_ids = labelled_ids.union(pseudo_labels.select("doc_id"))
    return {
        view: models[view].calibrated(
            SparseRows.in_parts(held_out[view]), _label_array(held_out)
        )
        for view in VIEWS
    }


def _sample_pseudo_labels(
    scores: DataFrame, positive_rate: float, config: CoTrainingConfig, iteration: int
) -> DataFrame:
    """Sample each view's high-confidence predictions by hash, matching the class balance of the human labels."""
    min_log_odds = math.log(config.confidence / (1 - config.confidence))
    samples = []
    for view in VIEWS:
        for quality, fraction, sign in (
            (True, positive_rate, 1),
            (False, 1 - positive_rate, -1),
        ):
            size = math.floor(fraction * config.examples_per_exchange)
            sample = sample_by_hash(
                scores.filter(sign * F.col(view) >= min_log_odds),
                size,
                f"{view}:{iteration}",
                config.seed,
            )
            samples.append(
                sample.select(
                    "doc_id",
                    F.lit(view).alias("teacher"),
                    F.lit(quality).alias("quality"),
                )
            )
    return union_by_name(samples)


def _score(
    views: DataFrame,
    models: dict[str, LinearModel],
    toxic_terms: TelltaleTerms | None = None,
) -> DataFrame:
    """Compute each document's toxicity flag and per-view log odds of good quality (infinite without models)."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2**20, "content"):
            features = {view: SparseRows.unpack(batch[view]) for view in VIEWS}
            default_log_odds = np.full(len(batch), np.inf)
            log_odds = {
                view: (
                    models[view].log_odds(features[view])
                    if models
                    else default_log_odds
                )
                for view in VIEWS
            }
            is_toxic = (
                toxic_terms.are_in(features["content"])
                if toxic_terms
                else np.zeros(len(batch), bool)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **log_odds, "is_toxic": is_toxic}
            )

    return views.mapInArrow(
        score_batches, "doc_id long, content double, metadata double, is_toxic boolean"
    )


def _collect_views(views: DataFrame, sample: DataFrame) -> pa.Table:
    """Collect the views of a bounded sample of documents to the driver, in deterministic order."""
    collected = views.join(F.broadcast(sample), "doc_id").toArrow()
    return collected.sort_by([("family", "ascending"), ("doc_id", "ascending")])


def _deduplicate_by_family(sample: pa.Table) -> pa.Table:
    """Keep one row per ``family``. Duplicates would count as independent evidence and leak into the holdout set."""
    return sample.take(run_starts(sample["family"].to_numpy()))


def _label_array(examples: pa.Table, label_col: str = "quality") -> np.ndarray:
    return examples[label_col].to_numpy().astype(np.int64)
