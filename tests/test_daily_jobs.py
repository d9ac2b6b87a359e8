"""Tests that scheduled incremental jobs match a full refresh and recompute only changed partitions."""

import random
from unittest import mock

import pytest

from fleetgauge.operators.tfidf import TfidfModel
from fleetgauge.plans.drift import daily_check
from fleetgauge.plans.drift.queries import daily_drift_check, model_response_drift
from fleetgauge.plans.ingest.landing import merge_feed
from fleetgauge.plans.ingest.queries import cold_tier_lifecycle
from fleetgauge.plans.metrics import usage
from fleetgauge.plans.metrics.queries import daily_rollup_refresh
from fleetgauge.plans.metrics.queries_sql import DAILY_ROLLUP_REFRESH
from fleetgauge.sources.derived import get_day_versions
from fleetgauge.sources.trace_store import get_or_create_store
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows, data_files
from tests.support.stops import stopped_at
from tests.support.tables import (
    append_parquet_file,
    at,
    make_delivery,
    make_table_df,
    make_trace,
    write_tables,
)

BOAT_VOCABULARY = ("sail", "keel", "mast", "Río")
STAR_VOCABULARY = ("orbit", "comet", "sail")


def make_response_traces(day, vocabulary, model="small", first_id=0):
    """Build one day of traces with responses sampled from a vocabulary, plus one null and one without words."""
    rng = random.Random(day + first_id)
    texts = [
        None,
        " ? ",
        *(" ".join(rng.choices(vocabulary, k=rng.randrange(5, 12))) for _ in range(30)),
    ]
    return [
        make_trace(first_id + 100 * day + i, ts=at(day), model=model, response=text)
        for i, text in enumerate(texts)
    ]


def compute_expected_scores(traces):
    return brute_force.text_scores(
        [trace["response"] for trace in traces], brute_force.baseline_mask(traces)
    )


def get_rewritten_partitions(before, after):
    return sorted(
        partition.removeprefix("date=")
        for partition in after
        if after[partition] != before.get(partition)
    )


def test_rollups_apply_corrections_and_retain_expired_partitions(spark, tmp_path, out):
    unchanged_traces = [
        make_trace(1, ts=at(0), tenant=None),
        make_trace(2, ts=at(0), latency_ms=None),
        make_trace(3, ts=at(2), tenant=""),
    ]
    store = get_or_create_store(
        spark,
        write_tables(
            tmp_path / "start", traces=[*unchanged_traces, make_trace(4, ts=at(1))]
        ),
        out,
    )
    daily_rollup_refresh(spark, out, out)
    files_before = data_files(f"{out}/daily_rollups")

    feed = [
        make_delivery(1, 4, ts=at(2), latency_ms=9.0),
        make_delivery(2, 5, ts=at(3)),
    ]
    merge_feed(
        make_table_df(spark, "request_feed", feed),
        make_table_df(spark, "fleet_models"),
        out,
    )
    store.hot.retire(at(0).date())
    full_history_dir = write_tables(tmp_path / "end", traces=unchanged_traces + feed)
    assert_matches_sql(
        daily_rollup_refresh(spark, out, out), DAILY_ROLLUP_REFRESH, full_history_dir
    )
    assert get_rewritten_partitions(
        files_before, data_files(f"{out}/daily_rollups")
    ) == ["2026-01-02", "2026-01-03", "2026-01-04"]


def test_rollups_include_archived_partitions_and_their_late_arriving_traces(
    spark, tmp_path, out
):
    stored_traces = [
        make_trace(1, ts=at(0)),
        make_trace(1, ts=at(0)),
        make_trace(2, ts=at(1)),
        make_trace(3, ts=at(2)),
    ]
    cold_tier_lifecycle(
        spark, write_tables(tmp_path / "start", traces=stored_traces), out, hot_days=1
    )
    late_deliveries = [make_delivery(1, 4, ts=at(0))]
    merge_feed(
        make_table_df(spark, "request_feed", late_deliveries),
        make_table_df(spark, "fleet_models"),
        out,
    )
    full_history_dir = write_tables(
        tmp_path / "end", traces=stored_traces + late_deliveries
    )
    assert_matches_sql(
        daily_rollup_refresh(spark, out, out), DAILY_ROLLUP_REFRESH, full_history_dir
    )


def test_rollups_of_unpartitioned_table_recompute_only_days_in_new_files(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "data", traces=[make_trace(1, ts=at(0)), make_trace(2, ts=at(1))]
    )
    daily_rollup_refresh(spark, data_dir, out)
    with mock.patch.object(usage, "daily_rollups") as mock_rollups:
        assert daily_rollup_refresh(spark, data_dir, out).count() == 6
    mock_rollups.assert_not_called()

    versions_before = get_day_versions(spark, data_dir)
    append_parquet_file(data_dir, "traces", [make_trace(3, ts=at(1))])
    assert [
        day
        for day, version in get_day_versions(spark, data_dir).items()
        if version != versions_before[day]
    ] == [at(1).date()]


def test_drift_check_reuses_initial_baseline_for_later_days(spark, tmp_path, out):
    baseline_traces = make_response_traces(0, BOAT_VOCABULARY) + make_response_traces(
        1, BOAT_VOCABULARY
    )
    data_dir = write_tables(
        tmp_path / "data", traces=baseline_traces + baseline_traces[:9]
    )
    assert daily_drift_check(spark, data_dir, out).isEmpty()

    append_parquet_file(
        data_dir, "traces", make_response_traces(2, BOAT_VOCABULARY)[:20]
    )
    with stopped_at(TfidfModel, "save", after=True):
        daily_drift_check(spark, data_dir, out)
    assert daily_check.read_baseline_end_date(spark, out) is None
    assert [row.n for row in daily_drift_check(spark, data_dir, out).collect()] == [
        32,
        32,
        20,
    ]
    files_before = data_files(f"{out}/daily_drift")

    later_traces = make_response_traces(2, BOAT_VOCABULARY) + make_response_traces(
        3, STAR_VOCABULARY
    )
    append_parquet_file(data_dir, "traces", later_traces)
    with mock.patch.object(TfidfModel, "fit") as mock_fit:
        timeline = daily_drift_check(spark, data_dir, out).collect()
    mock_fit.assert_not_called()
    expected = brute_force.drift_timeline(
        baseline_traces + later_traces,
        compute_expected_scores(baseline_traces + later_traces),
    )
    assert_same_rows(timeline, [(*row, at(1).date()) for row in expected], 1e-5)
    assert timeline[-1].alert
    assert get_rewritten_partitions(files_before, data_files(f"{out}/daily_drift")) == [
        "2026-01-03",
        "2026-01-04",
    ]


def test_model_drift_uses_shared_projection_and_per_model_bins(spark, tmp_path):
    stable_traces = [
        trace
        for day in range(3)
        for trace in make_response_traces(day, BOAT_VOCABULARY)
    ]
    drifted_traces = [
        trace
        for day in range(3)
        for trace in make_response_traces(
            day, STAR_VOCABULARY if day == 2 else BOAT_VOCABULARY[:3], "large", 1_000
        )
    ]
    new_model_traces = make_response_traces(2, BOAT_VOCABULARY, "late", 2_000)
    traces = stable_traces + drifted_traces + new_model_traces
    scores = iter(compute_expected_scores(traces))
    expected = [
        (model_traces[0]["model"], *row, False)
        for model_traces in (stable_traces, drifted_traces)
        for row in brute_force.drift_timeline(
            model_traces, [next(scores) for _ in model_traces]
        )
    ]
    actual = model_response_drift(
        spark, write_tables(tmp_path, traces=traces + traces[:9])
    ).collect()
    assert_same_rows([row for row in actual if row.model != "late"], expected, 1e-5)

    (new_model_row,) = (row for row in actual if row.model == "late")
    assert (new_model_row.n, new_model_row.psi, new_model_row.alert) == (
        32,
        None,
        False,
    )
    assert new_model_row.score_mean == pytest.approx(sum(scores) / 32, rel=1e-5)


def test_high_volume_days_are_not_sampled(spark, tmp_path):
    traces = [
        make_trace(i, ts=at(i % 3), response=BOAT_VOCABULARY[i % 4])
        for i in range(9_600)
    ]
    data_dir = write_tables(tmp_path, traces=traces[:50])
    for offset in range(40):
        append_parquet_file(data_dir, "traces", traces[offset::40])
    for job in (daily_drift_check, model_response_drift):
        assert [row.n for row in job(spark, data_dir).collect()] == [3_200] * 3
