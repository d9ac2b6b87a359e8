"""Tests that results are unchanged after executors lose all cached blocks and shuffle files."""

from unittest import mock

import pytest

from fleetgauge.operators import lanczos, logistic, svd
from fleetgauge.plans.detection.queries import detector_holdout_scores
from fleetgauge.plans.drift.queries import (
    daily_response_sample,
    response_drift_job,
    response_drift_scores,
)
from fleetgauge.plans.metrics.queries import metrics_by_model
from tests.support.compare import assert_same_rows
from tests.support.stops import simulate_executor_loss


@pytest.mark.parametrize(
    ("query", "operator", "one_pass"),
    [
        (response_drift_scores, lanczos, "_with_image"),
        (response_drift_job, svd, "_gram_times"),
        (detector_holdout_scores, logistic, "_loss_derivatives"),
    ],
)
def test_fit_recovers_from_executor_loss_between_iterations(
    spark, brief_dir, query, operator, one_pass
):
    original_step = getattr(operator, one_pass)

    def run_step_with_executor_loss(*args):
        if mock_step.call_count == 2:
            simulate_executor_loss(spark)
        return original_step(*args)

    with mock.patch.object(
        operator, one_pass, side_effect=run_step_with_executor_loss
    ) as mock_step:
        recovered_rows = query(spark, brief_dir).collect()
    assert mock_step.call_count > 2
    assert_same_rows(recovered_rows, query(spark, brief_dir).collect(), 1e-7)


@pytest.mark.parametrize(
    ("query", "options"),
    [(metrics_by_model, {}), (daily_response_sample, {"per_day": 20})],
)
def test_recomputed_result_is_unchanged_after_executor_loss(
    spark, brief_dir, query, options
):
    result_df = query(spark, brief_dir, **options)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)
