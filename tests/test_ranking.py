"""Tests for exact ranking metrics and the error bounds of their approximations."""

import numpy as np
import pytest

from fleetgauge.operators.ranking import ranking_metrics
from fleetgauge.plans.detection import queries, queries_sql, scorers
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import make_df


def test_metrics_match_brute_force_on_tied_scores(spark):
    rng = np.random.default_rng(2)
    labels = rng.random(800) < 0.2
    scores = np.round(rng.normal(labels * 1.0), 1)
    metrics = ranking_metrics(make_df(spark, score=scores, label=labels)).first()
    assert metrics.roc_auc == pytest.approx(brute_force.roc_auc(scores, labels))
    assert metrics.avg_precision == pytest.approx(
        brute_force.average_precision(scores, labels)
    )
    assert metrics.threshold == max(
        np.unique(scores),
        key=lambda threshold: brute_force.f1_at_threshold(threshold, scores, labels),
    )


def test_f1_ties_resolve_to_lowest_threshold(spark):
    metrics = ranking_metrics(
        make_df(spark, score=[4.0, 3.0, 2.0, 1.0], label=[True, False, False, True])
    ).first()
    assert (metrics.threshold, metrics.f1) == (1, 2 / 3)


@pytest.mark.parametrize(
    ("prevalence", "spread"), [(0.3, 1.0), (0.002, 1.0), (0.2, 1e-9)]
)
def test_estimates_are_within_tolerance_for_rare_positives_and_narrow_score_ranges(
    spark, prevalence, spread
):
    rng = np.random.default_rng(3)
    labels = rng.random(60_000) < prevalence
    scores = 0.5 + spread * np.where(
        rng.random(60_000) < 0.33, 0.7, rng.normal(labels * 2.0)
    )
    examples_df = make_df(spark, scorer=["only"] * 60_000, score=scores, label=labels)
    exact = ranking_metrics(examples_df).first()
    estimate = scorers.estimate_ranking_metrics(examples_df).first()
    assert (estimate.n, estimate.positives) == (60_000, labels.sum())
    assert estimate.roc_auc == pytest.approx(exact.roc_auc, abs=0.001)
    assert estimate.avg_precision == pytest.approx(exact.avg_precision, abs=0.003)
    assert brute_force.f1_at_threshold(
        estimate.threshold, scores, labels
    ) == pytest.approx(exact.f1, abs=0.003)


def test_estimates_are_exact_with_few_positives(spark, odd_dir):
    columns = "scorer, n, positives, roc_auc, avg_precision"
    _, exact = run_sql(
        f"select {columns} from ({queries_sql.SCORER_RANKING_METRICS})", odd_dir
    )
    estimates = queries.approx_ranking_metrics(spark, odd_dir).collect()
    assert_same_rows([row[:5] for row in estimates], exact)
    assert all((row.threshold is None) == (row.roc_auc is None) for row in estimates)


def test_random_baseline_performs_at_chance_and_is_reproducible(spark, sample_dir):
    metrics = queries.random_scorer_baseline(spark, sample_dir).first()
    assert metrics.n == len(
        brute_force.labelled(brute_force.read_stored_rows(sample_dir, "traces"))
    )
    assert metrics.roc_auc == pytest.approx(0.5, abs=2 / metrics.positives**0.5)
    assert metrics.avg_precision == pytest.approx(
        metrics.prevalence, abs=1 / metrics.positives**0.5
    )
    assert (
        queries.random_scorer_baseline(spark, sample_dir).first().roc_auc
        == metrics.roc_auc
    )
    assert (
        queries.random_scorer_baseline(spark, sample_dir, seed=5).first().roc_auc
        != metrics.roc_auc
    )
