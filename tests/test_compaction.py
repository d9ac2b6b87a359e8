"""Tests for trace store compaction: output file layout and protection against data loss on failure."""

import math
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from fleetgauge.functions.calendar import with_date
from fleetgauge.plans.ingest.queries import compact_trace_store
from fleetgauge.plans.ingest.upkeep import archive_expired_days
from fleetgauge.sources.day_table import DayTable
from fleetgauge.sources.trace_store import trace_store
from tests.support.compare import assert_same_rows, data_files
from tests.support.stops import stopped_at
from tests.support.tables import at, make_table_df, make_trace

# Three date partitions: one with varied timestamps, one with only duplicates, and one with a single row.
TRACES = [make_trace(i, ts=at(0, minutes=i * 7 % 50)) for i in range(95)] + [
    make_trace(100, ts=at(1))
] * 31
TRACES.append(make_trace(200, ts=at(2), total_tokens=None, cost_usd=None))


@pytest.fixture
def store(spark, out):
    fragmented_store = trace_store(spark, out)
    for batch in range(3):
        fragmented_store.hot.append(
            with_date(make_table_df(spark, "traces", TRACES[batch::3]))
        )
    return fragmented_store


def test_compaction_writes_target_file_count_in_time_order_and_is_idempotent(
    spark, store, out
):
    rows = store.read().collect()
    files_before = data_files(store.path)
    with stopped_at(DayTable, "_publish"):
        compact_trace_store(spark, out, rows_per_file=10)
    assert_same_rows(store.read().collect(), rows, tolerance=0)

    totals = sorted(compact_trace_store(spark, out, rows_per_file=10).collect())
    files_after = data_files(store.path)
    assert_same_rows(store.read().collect(), rows, tolerance=0)
    assert [
        (row.traces, row.distinct_traces, row.tokens, row.files_after) for row in totals
    ] == [
        (95, 95, 95 * 150, 10),
        (31, 1, 31 * 150, 4),
        (1, 1, None, 1),
    ]
    for paths in files_after.values():
        ts_by_file = sorted(pq.read_table(path)["ts"].to_pylist() for path in paths)
        assert len(ts_by_file) == math.ceil(sum(map(len, ts_by_file)) / 10) and all(
            0 < len(timestamps) <= 10 for timestamps in ts_by_file
        )
        assert all(
            prev_ts <= next_ts
            for prev_ts, next_ts in pairwise(
                ts for timestamps in ts_by_file for ts in timestamps
            )
        )
    assert files_after["date=2026-01-03"] == files_before["date=2026-01-03"]

    assert all(
        row.files_before == row.files_after
        for row in compact_trace_store(spark, out, 10).collect()
    )
    assert data_files(store.path) == files_after


def test_cold_partitions_are_compacted_in_place(spark, store, out):
    archive_expired_days(store, hot_days=2)
    store.append(
        with_date(make_table_df(spark, "traces", [make_trace(300)])), [at(0).date()]
    )
    file_counts = [
        (row.files_before, row.files_after)
        for row in sorted(compact_trace_store(spark, out).collect())
    ]
    assert file_counts == [(2, 1), (3, 1), (1, 1)]
    assert store.cold.read().count() == 96


def test_failed_validation_preserves_original_files(spark, store, out, monkeypatch):
    files_before = data_files(store.path)
    original_stage = DayTable._stage
    monkeypatch.setattr(
        DayTable,
        "_stage",
        lambda table, df, days: original_stage(table, df.filter("trace_id != 5"), days),
    )
    with pytest.raises(RuntimeError, match="compacted copy of 2026-01-01"):
        compact_trace_store(spark, out)
    assert data_files(store.path) == files_before and store.read().count() == len(
        TRACES
    )


def test_compaction_requires_a_trace_store(spark, brief_dir):
    with pytest.raises(FileNotFoundError, match="no trace store"):
        compact_trace_store(spark, brief_dir)
