"""Tests for the hallucination classifier: model fitting, holdout evaluation, and scoring and retraining jobs."""

import math
from datetime import timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from fleetgauge.operators.logistic import fit_logistic
from fleetgauge.operators.sampling import stratified_holdout
from fleetgauge.plans.detection import queries, training
from fleetgauge.plans.detection.features import FEATURES
from tests.support import brute_force
from tests.support.compare import assert_same_rows, data_files
from tests.support.stops import stopped_at
from tests.support.tables import HEDGES, at, make_df, make_trace, write_tables


@pytest.fixture(scope="module")
def labelled(odd):
    return brute_force.labelled(odd["traces"])


def fit_reference_classifier(traces):
    return brute_force.ReferenceLogisticRegression(
        *brute_force.build_features_and_labels(traces, HEDGES)
    )


def get_week_start(trace):
    return trace["ts"].date() - timedelta(days=trace["ts"].weekday())


def test_fit_matches_mllib_on_the_same_objective(spark):
    rng = np.random.default_rng(5)
    inputs = rng.normal([0, 40], [1, 9], (900, 2))
    labels = rng.random(900) < 1 / (1 + np.exp(2 - 1.5 * inputs[:, 0]))
    model = fit_logistic(
        make_df(spark, a=inputs[:, 0], b=inputs[:, 1], label=labels), ["a", "b"]
    )

    scaled = (inputs - inputs.mean(axis=0)) / inputs.std(axis=0)
    sample_weights = 450 / np.where(labels, labels.sum(), (~labels).sum())
    train_df = make_df(
        spark, x=scaled.tolist(), label=labels * 1.0, w=sample_weights
    ).withColumn("features", array_to_vector("x"))
    mllib_model = LogisticRegression(
        weightCol="w", regParam=1 / 900, standardization=False, tol=1e-12
    ).fit(train_df)
    assert [model.intercept, *model.coefficients] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-5
    )


def test_fit_handles_separable_labels_outliers_and_constant_features(spark):
    inputs = np.column_stack(
        [np.append(np.arange(199.0), 1e6), np.arange(200) >= 190, np.full(200, 0.1)]
    )
    labels = np.arange(200) >= 190
    model = fit_logistic(
        make_df(spark, **dict(zip("abc", inputs.T)), label=labels), list("abc")
    )
    assert [*model.coefficients, model.intercept] == pytest.approx(
        brute_force.ReferenceLogisticRegression(inputs, labels).coefficients
    )
    assert (model.deviations[2], model.coefficients[2]) == (0, 0)


def test_coefficients_match_reference_before_and_after_reload(
    spark, labelled, odd_dir, out
):
    reference = fit_reference_classifier(labelled)
    expected = list(
        zip(
            [*FEATURES, "intercept"],
            [*reference.means, None],
            [*reference.deviations, None],
            reference.coefficients,
        )
    )
    assert_same_rows(
        queries.detector_coefficients(spark, odd_dir, out).collect(), expected, 1e-7
    )
    assert training.load_detector(spark, out).coefficients == pytest.approx(
        reference.coefficients[:-1]
    )


def test_holdout_scores_use_model_fitted_on_training_split_only(
    spark, labelled, odd_dir
):
    rows = sorted(queries.detector_holdout_scores(spark, odd_dir).collect())
    is_holdout = np.array([row.split_name == "test" for row in rows])
    inputs, labels = brute_force.build_features_and_labels(labelled, HEDGES)
    expected = brute_force.ReferenceLogisticRegression(
        inputs[~is_holdout], labels[~is_holdout]
    ).probabilities(inputs)
    assert is_holdout.sum() == math.ceil(0.3 * len(labelled))
    assert [row.score for row in rows] == pytest.approx(
        list(np.where(is_holdout, expected, None))
    )


def test_unlabelled_traces_are_scored_and_partitioned_by_date(
    spark, odd, labelled, odd_dir, out
):
    successful = [
        trace
        for trace in brute_force.deduplicate_traces(odd["traces"])
        if trace["status"] == "ok"
    ]
    unlabelled = [trace for trace in successful if trace["is_hallucination"] is None]
    scores = fit_reference_classifier(labelled).probabilities(
        brute_force.build_features_and_labels(unlabelled, HEDGES)[0]
    )
    expected = [
        (trace["trace_id"], trace["model"], max(score, 1e-6))
        for trace, score in zip(unlabelled, scores)
    ]
    assert_same_rows(
        queries.score_unlabelled_traces(spark, odd_dir, out).collect(), expected, 1e-7
    )
    assert len(data_files(f"{out}/scores")) == len(
        {trace["ts"].date() for trace in unlabelled}
    )


def test_rescoring_removes_stale_scores_from_fully_labelled_partitions(
    spark, tmp_path, out
):
    base_traces = [
        make_trace(1),
        make_trace(2, is_hallucination=True, response="surely"),
        make_trace(3, is_hallucination=None),
    ]
    for label, unlabelled_ids in ((None, [3, 4]), (False, [3])):
        data_dir = write_tables(
            tmp_path / str(label),
            traces=[*base_traces, make_trace(4, ts=at(1), is_hallucination=label)],
        )
        scored_rows = queries.score_unlabelled_traces(spark, data_dir, out).collect()
        assert sorted(row.trace_id for row in scored_rows) == unlabelled_ids


def test_weekly_retraining_uses_prior_weeks_and_rerun_trains_only_missing_weeks(
    spark, labelled, odd_dir, out
):
    expected = []
    for week in sorted({get_week_start(trace) for trace in labelled})[1:]:
        train_traces = [trace for trace in labelled if get_week_start(trace) < week]
        inputs, labels = brute_force.build_features_and_labels(
            [trace for trace in labelled if get_week_start(trace) == week], HEDGES
        )
        scores = fit_reference_classifier(train_traces).probabilities(inputs)
        metrics = (brute_force.roc_auc, brute_force.average_precision)
        metric_values = [
            metric(scores, labels) if 0 < labels.mean() < 1 else None
            for metric in metrics
        ]
        expected.append(
            (week, len(train_traces), len(labels), labels.mean(), *metric_values)
        )

    with stopped_at(training, "save_detector", call=3):
        queries.weekly_detector_retraining(spark, odd_dir, out)
    with mock.patch.object(
        training, "save_detector", wraps=training.save_detector
    ) as mock_save:
        assert_same_rows(
            queries.weekly_detector_retraining(spark, odd_dir, out).collect(), expected
        )
    assert mock_save.call_count == 1
