"""Detector releases: linear models on the raw features, each with a go-live timestamp."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import accumulate
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.confusion import confusion_counts, confusion_rates
from fleetgauge.functions.literals import create_literal_df, struct_array
from fleetgauge.operators import ranking
from fleetgauge.operators.joins import merge_by_group
from fleetgauge.operators.logistic import LogisticModel, sigmoid
from fleetgauge.operators.running import with_bucket_index
from fleetgauge.plans.detection.features import FEATURES
from fleetgauge.sources.schemas import DETECTOR_RELEASES_SCHEMA
from fleetgauge.sources.scratch import checkpoint
from fleetgauge.sources.tables import read_table

# A row of the ``detector_releases`` table.
Release = Mapping[str, Any]


def read_releases(spark: SparkSession, data_dir: str) -> list[Release]:
    """Read the manually maintained list of releases from ``data_dir``."""
    return [
        row.asDict()
        for row in read_table(spark, data_dir, "detector_releases").collect()
    ]


def as_release(
    detector: LogisticModel, release_id: int, live_from: datetime, threshold: float
) -> Release:
    """Convert a fitted detector to a release record with unscaled weights for serving."""
    intercept, weights = detector.unscaled()
    release = {
        "release_id": release_id,
        "live_from": live_from,
        "threshold": threshold,
        "intercept": intercept,
    }
    return release | {f"w_{feature}": weight for feature, weight in weights.items()}


def get_live_release(releases: Sequence[Release], as_of: datetime) -> Release | None:
    """Return the release with the highest ID that has gone live by ``as_of``, or None."""
    return max(
        (release for release in releases if release["live_from"] <= as_of),
        key=itemgetter("release_id"),
        default=None,
    )


def append_releases(
    releases: Sequence[Release], new_releases: Sequence[Release]
) -> list[Release]:
    """Return ``releases`` followed by ``new_releases``, which are assigned the next sequential IDs."""
    first_id = max((release["release_id"] for release in releases), default=0) + 1
    return [
        *releases,
        *(
            {**release, "release_id": release_id}
            for release_id, release in enumerate(new_releases, first_id)
        ),
    ]


def get_upcoming_releases(
    releases: Sequence[Release], as_of: datetime
) -> list[Release]:
    """Return the releases newer than the one live at ``as_of``, in ascending ID order."""
    live_release = get_live_release(releases, as_of)
    upcoming = (
        release
        for release in releases
        if not live_release or release["release_id"] > live_release["release_id"]
    )
    return sorted(upcoming, key=itemgetter("release_id"))


def score_when_live(featured: DataFrame, releases: Sequence[Release]) -> DataFrame:
    """Add ``release_id``, ``score`` and ``flagged`` using the release live at ``ts``, or nulls if none is.

    This is only a projection, so it works on both streaming and batch DataFrames.
    """
    sorted_releases = sorted(releases, key=itemgetter("live_from"))
    live_releases = accumulate(
        sorted_releases,
        lambda *candidates: max(candidates, key=itemgetter("release_id")),
    )
    go_live_times = struct_array(sorted_releases, DETECTOR_RELEASES_SCHEMA)["live_from"]
    return (
        with_bucket_index(
            featured, "launched", F.col("ts"), go_live_times, len(sorted_releases)
        )
        .withColumn(
            "release",
            F.get(
                struct_array(live_releases, DETECTOR_RELEASES_SCHEMA),
                F.expr("launched - 1"),
            ),
        )
        .withColumns(
            {
                "release_id": F.col("release.release_id"),
                "score": sigmoid(_release_logit()),
            }
        )
        .withColumn("flagged", F.expr("score >= release.threshold"))
        .drop("launched", "release")
    )


def compare_releases(examples: DataFrame, releases: Sequence[Release]) -> DataFrame:
    """Compute each release's confusion counts, rates and ranking metrics on labelled features."""
    by = ["release_id"]
    release_examples = examples.withColumn(
        "release", F.explode(struct_array(releases, DETECTOR_RELEASES_SCHEMA))
    )
    logits = release_examples.select(
        "release.release_id",
        "release.threshold",
        "label",
        _release_logit().alias("score"),
    )
    label_counts = checkpoint(ranking.count_labels_by_score(logits, [*by, "threshold"]))

    flagged = sigmoid(F.col("score")) >= F.col("threshold")
    counts = label_counts.groupBy(*by).agg(
        *confusion_counts(flagged, F.col("positives"), F.col("negatives"))
    )
    metrics = ranking.summarise_curve(
        ranking.threshold_curve(label_counts, by), by
    ).select(*by, "roc_auc", "avg_precision")
    release_ids = create_literal_df(
        examples.sparkSession, releases, DETECTOR_RELEASES_SCHEMA
    ).select(*by)
    return (
        merge_by_group([release_ids, counts, metrics], by)
        .fillna(0, ["tp", "fp", "fn", "tn"])
        .withColumns(confusion_rates())
        .select(
            *counts.columns, "precision", "recall", "f1", "roc_auc", "avg_precision"
        )
    )


def _release_logit() -> Column:
    return F.expr(
        " + ".join(
            ["release.intercept", *(f"release.w_{name} * {name}" for name in FEATURES)]
        )
    )
