"""Tests that store maintenance does not shuffle traces that are already partitioned correctly."""

from unittest import mock

import pyarrow.parquet as pq

from fleetgauge.functions.calendar import collect_distinct_dates
from fleetgauge.operators import joins
from fleetgauge.plans.ingest import labels, upkeep
from fleetgauge.sources import day_table
from fleetgauge.sources.trace_store import get_or_create_store
from tests.support.compare import assert_same_rows, data_files, plan_of
from tests.support.tables import at, make_table_df, make_trace, write_tables

# Five traces on each of four days, in descending timestamp order within each day.
TRACES = [
    make_trace(10 * day + i, ts=at(day, minutes=-i))
    for day in range(4)
    for i in range(5)
]


def spy_on_partitioned_writer():
    return mock.patch.object(
        day_table, "partitioned_writer", wraps=day_table.partitioned_writer
    )


def assert_sorted_files(table):
    for paths in data_files(table.path).values():
        for path in paths:
            timestamps = pq.ParquetFile(path).read(["ts"])["ts"].to_pylist()
            assert timestamps == sorted(timestamps)


def test_initial_load_shuffles_traces_only_for_the_write(spark, tmp_path, out):
    with spy_on_partitioned_writer() as writer_spy:
        store = get_or_create_store(
            spark,
            write_tables(tmp_path / "data", traces=TRACES + TRACES[:3]),
            out,
            drop_copies=True,
        )
    assert ") Exchange" not in plan_of(writer_spy.call_args.args[0])
    assert sorted(row.trace_id for row in store.read().collect()) == [
        trace["trace_id"] for trace in TRACES
    ]


def test_archiving_expired_days_does_not_shuffle(spark, tmp_path, out):
    store = get_or_create_store(
        spark, write_tables(tmp_path / "data", traces=TRACES), out
    )
    rows_before = store.read().collect()
    with spy_on_partitioned_writer() as writer_spy:
        assert len(upkeep.archive_expired_days(store, hot_days=1)) == 3
    writer_spy.assert_not_called()
    assert_same_rows(store.read().collect(), rows_before, tolerance=0)
    assert_sorted_files(store.cold)


def test_merge_reviews_shuffles_only_days_whose_updates_exceed_broadcast_limit(
    spark, tmp_path, out, monkeypatch
):
    store = get_or_create_store(
        spark, write_tables(tmp_path / "data", traces=TRACES), out
    )
    for module in (joins, labels):
        monkeypatch.setattr(module, "BROADCAST_ROWS", 3)
    flagged_ids = [0, 1, 10, 20, 21, 22, 23, 30, 31]
    reviews = [
        {"review_id": i, "trace_id": i, "reviewed_at": at(9), "verdict": True}
        for i in flagged_ids
    ]
    shuffled_days = []
    original_writer = day_table.partitioned_writer

    def writer_spy(df, *args):
        shuffled_days.extend(collect_distinct_dates(df))
        return original_writer(df, *args)

    monkeypatch.setattr(day_table, "partitioned_writer", writer_spy)
    labels.merge_reviews(make_table_df(spark, "trace_reviews", reviews), out)
    assert shuffled_days == [at(2).date()]
    expected = [
        (trace["trace_id"], trace["trace_id"] in flagged_ids) for trace in TRACES
    ]
    assert (
        sorted(store.read().select("trace_id", "is_hallucination").collect())
        == expected
    )
    assert_sorted_files(store.hot)
