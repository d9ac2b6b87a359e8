"""Tests for the population stability index (PSI) and KL divergence on distributions with a known shift."""

from datetime import date, timedelta

import numpy as np
import pytest

from fleetgauge.operators import stability
from fleetgauge.plans.drift.numeric import compute_column_drift
from fleetgauge.plans.drift.queries import vector_drift_timeline
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

DAYS = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(60)]


@pytest.mark.parametrize(
    ("days", "in_baseline"), [(1, 1), (2, 2), (7, 2), (8, 3), (15, 6), (60, 24)]
)
def test_baseline_is_first_40_percent_of_days_with_two_day_minimum(
    spark, days, in_baseline
):
    assert stability.baseline_days(DAYS[:days][::-1]) == DAYS[:in_baseline]
    assert stability.baseline_end_dates(
        make_df(spark, date=DAYS[:days] * 2), []
    ).first() == (DAYS[in_baseline - 1],)


def test_psi_is_zero_on_baseline_and_increases_with_shift(spark):
    rng = np.random.default_rng(4)
    shifts = [0, 0, 0.4, 1, 2]
    df = make_df(
        spark, date=np.repeat(DAYS[:5], 5_000), x=rng.normal(np.repeat(shifts, 5_000))
    )
    timeline = sorted(compute_column_drift(df, "x", DAYS[:1]).collect())
    psi_values = [row.psi for row in timeline]
    assert psi_values[0] == 0
    assert psi_values == sorted(set(psi_values))
    assert all(0 <= row.kl <= row.psi for row in timeline)
    assert [(row.watch, row.alert) for row in timeline[1:4]] == [
        (False, False),
        (True, False),
        (False, True),
    ]


def test_duplicate_edges_leave_empty_bins_and_ties_go_to_upper_bin(spark):
    profile = stability.baseline_profile(
        make_df(spark, value=[0] * 90 + [5] * 11)
    ).first()
    assert profile.edges == [0] * 8 + [5]
    assert profile.baseline_shares == [1e-6] * 8 + [90 / 101, 11 / 101]


def test_vector_drift_matches_dense_reference(spark, odd_dir):
    vectors = brute_force.deduplicate_traces(
        brute_force.read_stored_rows(odd_dir, "trace_vectors")
    )
    valid_vectors = [
        row
        for row in vectors
        if len(row["embedding"] or []) == 16 and None not in row["embedding"]
    ]
    matrix = np.array([row["embedding"] for row in valid_vectors])
    is_baseline = brute_force.baseline_mask(valid_vectors)
    projections = matrix @ np.linalg.svd(matrix[is_baseline]).Vh[0]
    expected = brute_force.drift_timeline(
        valid_vectors, projections * np.sign(projections[is_baseline].mean())
    )
    assert_same_rows(vector_drift_timeline(spark, odd_dir).collect(), expected)
