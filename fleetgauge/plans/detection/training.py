"""Training, persistence and scoring for the hallucination classifier."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import week_start
from fleetgauge.functions.literals import create_literal_df
from fleetgauge.operators.logistic import (
    LogisticModel,
    fit_logistic,
    fit_logistic_per_key,
)
from fleetgauge.operators.ranking import ranking_metrics
from fleetgauge.operators.sampling import stratified_holdout
from fleetgauge.plans.detection.features import (
    FEATURES,
    build_features,
    build_labelled_features,
)
from fleetgauge.session import run_concurrently
from fleetgauge.settings import SEED, TEST_FRACTION
from fleetgauge.sources import files
from fleetgauge.sources.day_table import DayTable
from fleetgauge.sources.files import join_path
from fleetgauge.sources.reports import Report
from fleetgauge.sources.schemas import build_schema
from fleetgauge.sources.scratch import cached, checkpoint
from fleetgauge.sources.tables import empty_dataframe

DETECTOR = Report(
    "detector.json",
    "feature string, feature_mean double, feature_std double, coefficient double",
)

# Lower bound on a trace's predicted hallucination probability.
PROBABILITY_FLOOR = 1e-6

_INTERCEPT = "intercept"
_SAVED = "_SAVED"


def save_detector(
    spark: SparkSession, model: LogisticModel | None, folder: str
) -> DataFrame:
    """Write each feature's scaling and coefficient, plus an intercept row; no rows if ``model`` is None."""
    rows = []
    if model:
        rows += zip(model.features, model.means, model.deviations, model.coefficients)
        rows.append((_INTERCEPT, None, None, model.intercept))
    schema = DETECTOR.schema
    return DETECTOR.publish(
        create_literal_df(
            spark, (dict(zip(schema.names, row)) for row in rows), schema
        ),
        folder,
    )


def load_detector(spark: SparkSession, folder: str) -> LogisticModel | None:
    """Load the model written by :func:`save_detector`, or return None if it wrote no rows."""
    rows = {row.feature: row for row in DETECTOR.read(spark, folder).collect()}
    if not rows:
        return None
    intercept = rows.pop(_INTERCEPT).coefficient
    return LogisticModel(*zip(*rows.values()), intercept)


def train_detector(traces: DataFrame, hedge_terms: DataFrame, folder: str) -> DataFrame:
    """Fit the detector on all labelled traces, save it to ``folder`` and return the saved rows."""
    return save_detector(
        traces.sparkSession,
        fit_logistic(build_labelled_features(traces, hedge_terms), FEATURES),
        folder,
    )


def score_unlabelled(
    traces: DataFrame, hedge_terms: DataFrame, folder: str
) -> DataFrame:
    """Score unlabelled successful traces with the detector in ``folder``; write scores partitioned by date."""
    spark = traces.sparkSession
    scores = DayTable(
        spark,
        join_path(folder, "scores"),
        build_schema(trace_id="long", model="string", score="double"),
    )
    if detector := load_detector(spark, folder):
        unlabelled = traces.filter("status = 'ok' and is_hallucination is null")
        score = F.greatest(detector.probability(), F.lit(PROBABILITY_FLOOR))
        scores.replace(
            build_features(unlabelled, hedge_terms, ["date", "model"]).withColumn(
                "score", score
            )
        )
    else:
        scores.replace(empty_dataframe(spark, scores.schema))
    return scores.read()


def score_holdout(
    traces: DataFrame,
    hedge_terms: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit on the train split; return every labelled trace with its ``split_name`` and, for test rows, a ``score``."""
    split = stratified_holdout(
        checkpoint(build_labelled_features(traces, hedge_terms)), test_fraction, seed
    )
    detector = fit_logistic(split.filter("split_name = 'train'"), FEATURES)
    score = F.when(
        F.expr("split_name = 'test'"), detector and detector.probability()
    ).cast("double")
    return split.select(
        "trace_id",
        F.col("label").alias("is_hallucination"),
        "split_name",
        score.alias("score"),
    )


def run_weekly_backtest(
    traces: DataFrame, hedge_terms: DataFrame, folder: str
) -> DataFrame:
    """Run an expanding-window backtest: evaluate each week with a detector trained on all earlier weeks.

    Each week's detector is saved as a separate version in ``folder``; saved versions are not retrained.
    """
    examples = checkpoint(
        build_labelled_features(
            traces.withColumn("week_start", week_start()), hedge_terms, ["week_start"]
        )
    )
    train_sizes = _find_trainable_weeks(examples)
    detectors = _load_or_train_weekly_detectors(examples, list(train_sizes), folder)

    def lookup_by_week(values: dict, data_type: str) -> Column:
        cases = (
            F.when(F.col("week_start") == week, value) for week, value in values.items()
        )
        return F.coalesce(*cases, F.lit(None)).cast(data_type)

    score = lookup_by_week(
        {week: detector.probability() for week, detector in detectors.items()}, "double"
    )
    scored = examples.filter(F.col("week_start").isin(list(detectors))).withColumn(
        "score", score
    )
    metrics = ranking_metrics(scored, ["week_start"]).withColumn(
        "n_train", lookup_by_week(train_sizes, "long")
    )
    return metrics.selectExpr(
        "week_start", "n_train", "n as n_test", "prevalence", "roc_auc", "avg_precision"
    )


def get_version_path(folder: str, week: date) -> str:
    """Return the path of the detector version for ``week``."""
    return join_path(folder, "weekly_detectors", week.isoformat())


def _find_trainable_weeks(examples: DataFrame) -> dict[date, int]:
    """Return the training set size for each week whose earlier examples include both classes."""
    weekly_counts = examples.groupBy("week_start").agg(
        F.count("*"), F.count_if("label")
    )
    train_sizes = {}
    train_size = 0
    train_positives = 0
    for week, size, positives in sorted(weekly_counts.collect()):
        if 0 < train_positives < train_size:
            train_sizes[week] = train_size
        train_size = train_size + size
        train_positives = train_positives + positives
    return train_sizes


def _load_or_train_weekly_detectors(
    examples: DataFrame, weeks: Sequence[date], folder: str
) -> dict[date, LogisticModel]:
    """Load the saved versions, then fit and save the missing ones, sharing passes over the examples."""
    spark = examples.sparkSession
    saved_weeks = [
        week
        for week in weeks
        if files.exists(spark, join_path(get_version_path(folder, week), _SAVED))
    ]
    detectors = {
        week: load_detector(spark, get_version_path(folder, week))
        for week in saved_weeks
    }

    def save_version(week: date) -> None:
        save_detector(spark, detectors[week], get_version_path(folder, week))
        files.write_marker(spark, join_path(get_version_path(folder, week), _SAVED))

    if missing_weeks := [week for week in weeks if week not in detectors]:
        with cached(
            examples.filter(F.col("week_start") < max(missing_weeks)).drop("trace_id")
        ) as history:
            training_sets = history.withColumn(
                "version", F.explode(F.lit(missing_weeks))
            ).filter("week_start < version")
            detectors |= fit_logistic_per_key(training_sets, FEATURES, "version")
        run_concurrently(
            spark, *(partial(save_version, week) for week in missing_weeks)
        )
    return detectors
