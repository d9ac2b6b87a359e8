"""Tests that incremental loads, reruns and retries after a failure produce the same store."""

from pathlib import Path

import pytest

from fleetgauge.functions.calendar import with_date
from fleetgauge.plans.ingest import labels, landing, queries, queries_sql, upkeep
from fleetgauge.plans.ingest.cubes import UsageCubes
from fleetgauge.plans.ingest.layouts import TenantStore
from fleetgauge.sources.day_table import DayTable
from fleetgauge.sources.schemas import REQUEST_FEED_SCHEMA
from fleetgauge.sources.trace_store import get_or_create_store, read_traces, trace_store
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    plan_of,
    run_sql,
)
from tests.support.stops import stopped_at
from tests.support.tables import (
    append_parquet_file,
    at,
    make_delivery,
    make_fleet_model,
    make_table_df,
    make_trace,
    write_tables,
)


def merge_deliveries(spark, deliveries, folder):
    feed_df = make_table_df(spark, "request_feed", deliveries)
    return landing.merge_feed(feed_df, make_table_df(spark, "fleet_models"), folder)


def collect_trace_tiers(store):
    return sorted(store.read_with_tier().select("trace_id", "tier").collect())


def get_changed_days(before, after):
    return sorted(
        int(partition[-2:])
        for partition in after
        if after[partition] != before.get(partition)
    )


def test_landing_processes_each_delivery_exactly_once_after_failure(
    spark, brief, brief_dir, out
):
    with stopped_at(DayTable, "append"):
        queries.land_traces(spark, brief_dir, out)
    with stopped_at(DayTable, "append", after=True):
        queries.land_traces(spark, brief_dir, out)
    queries.land_traces(spark, brief_dir, out)
    files_before = data_files(f"{out}/traces")

    landed_df = queries.land_traces(spark, brief_dir, out)
    assert_matches_sql(landed_df, queries_sql.LAND_TRACES, brief_dir)
    assert data_files(f"{out}/traces") == files_before
    assert_matches_sql(
        queries.feed_quarantine(spark, brief_dir, out),
        queries_sql.FEED_QUARANTINE,
        brief_dir,
    )
    quarantined_df = spark.read.parquet(f"{out}/quarantine")
    assert quarantined_df.columns == [*REQUEST_FEED_SCHEMA.names, "reason"]
    assert landed_df.count() + quarantined_df.count() == len(brief["request_feed"])


def test_merging_out_of_order_batches_matches_full_feed(spark, brief, brief_dir, out):
    store = get_or_create_store(spark, brief_dir, out, drop_copies=True)
    feed = sorted(brief["request_feed"], key=lambda delivery: delivery["delivery_id"])
    merge_deliveries(spark, feed[130:260], out)
    with stopped_at(DayTable, "_publish"):
        merge_deliveries(spark, feed[260:], out)
    merge_deliveries(spark, feed[:130], out)
    columns, expected = run_sql(queries_sql.UPSERT_FEED_INTO_STORE, brief_dir)
    assert_same_rows(landing.with_origin(store).select(columns).collect(), expected)


def test_merge_rewrites_only_changed_partitions(spark, out):
    store = trace_store(spark, out)
    store.hot.write(
        with_date(
            make_table_df(
                spark,
                "traces",
                [make_trace(day, ts=at(day - 1)) for day in range(1, 7)],
            )
        )
    )
    files_before = data_files(store.path)
    feed = [
        make_delivery(1, 1, ts=at(0)),
        make_delivery(2, 2, ts=at(1), errored=True),
        make_delivery(3, 3, ts=at(3)),
        make_delivery(4, 5, ts=at(4), model=None),
        make_delivery(5, 9, ts=at(8)),
    ]
    merge_deliveries(spark, feed, out)
    assert get_changed_days(files_before, data_files(store.path)) == [2, 3, 4, 9]
    assert {row.trace_id: row.date.day for row in store.read().collect()} == {
        1: 1,
        2: 2,
        3: 4,
        4: 4,
        5: 5,
        6: 6,
        9: 9,
    }
    assert store.read().count() == 7


def test_labels_are_independent_of_review_arrival_order(spark, brief, brief_dir, out):
    store = get_or_create_store(spark, brief_dir, out, drop_copies=True)
    rows_before = store.read().drop("is_hallucination").collect()
    batches = [
        make_table_df(spark, "trace_reviews", brief["trace_reviews"][start::2])
        for start in (1, 0)
    ]
    with stopped_at(DayTable, "rewrite"):
        labels.merge_reviews(batches[0], out)
    for reviews_df in (*batches, batches[0]):
        labels.merge_reviews(reviews_df, out)

    assert_matches_sql(
        labels.get_label_history(store), queries_sql.MERGE_REVIEW_LABELS, brief_dir
    )
    assert_same_rows(
        store.read().drop("is_hallucination").collect(), rows_before, tolerance=0
    )


def test_unmatched_reviews_are_stored_without_duplicates(spark, tmp_path, out):
    reviews = [
        {"review_id": i, "trace_id": i, "reviewed_at": at(1), "verdict": True}
        for i in (1, 2, 2)
    ]
    data_dir = write_tables(
        tmp_path / "data", traces=[make_trace(1)], trace_reviews=reviews
    )
    for _ in range(2):
        assert queries.merge_review_labels(spark, data_dir, out).collect() == [
            (1, False, True, 1)
        ]
    assert [
        row.review_id for row in labels.unmatched_reviews(spark, out).read().collect()
    ] == [2]


def test_rebuild_rewrites_one_partition_and_recovers_from_failure(
    spark, brief_dir, out
):
    store = get_or_create_store(spark, brief_dir, out)
    files_before = data_files(store.path)
    queries.rebuild_day_partition(spark, brief_dir, out, day=at(7).date())
    assert data_files(store.path) == files_before

    with stopped_at(DayTable, "_publish", after=True):
        queries.rebuild_day_partition(spark, brief_dir, out)
    rebuilt_df = queries.rebuild_day_partition(spark, brief_dir, out)
    assert_matches_sql(rebuilt_df, queries_sql.REBUILD_DAY_PARTITION, brief_dir)
    assert get_changed_days(files_before, data_files(store.path)) == [10]


def test_archiving_preserves_all_rows_even_when_interrupted(spark, brief_dir, out):
    store = trace_store(spark, out)
    expected = read_traces(spark, brief_dir).collect()
    with stopped_at(DayTable, "retire", call=3):
        queries.cold_tier_lifecycle(spark, brief_dir, out)
    assert_same_rows(store.read().collect(), expected, tolerance=0)

    assert_matches_sql(
        queries.cold_tier_lifecycle(spark, brief_dir, out),
        queries_sql.COLD_TIER_LIFECYCLE,
        brief_dir,
    )
    assert_same_rows(store.read().collect(), expected, tolerance=0)
    assert store.hot.retired_folders() == [
        store.hot.folder_of(day) for day in sorted(store.cold.days())
    ]
    assert upkeep.archive_expired_days(store) == []


def test_late_traces_append_to_their_partition_tier_without_rewrites(spark, out):
    store = merge_deliveries(
        spark, [make_delivery(1, 1), make_delivery(2, 2, ts=at(40))], out
    )
    upkeep.archive_expired_days(store)
    files_before = set(Path(out).rglob("date=*/*.parquet"))
    merge_deliveries(spark, [make_delivery(3, 3), make_delivery(4, 4, ts=at(40))], out)
    assert collect_trace_tiers(store) == [
        (1, "cold"),
        (2, "hot"),
        (3, "cold"),
        (4, "hot"),
    ]
    files_after = set(Path(out).rglob("date=*/*.parquet"))
    assert files_before < files_after and len(files_after - files_before) == 2


@pytest.mark.parametrize(
    ("stopped_before", "found_meanwhile"), [(1, [1, 2, 3]), (2, [2, 2, 3])]
)
def test_retried_cross_tier_merge_stores_each_trace_once(
    spark, out, stopped_before, found_meanwhile
):
    store = merge_deliveries(
        spark,
        [
            make_delivery(1, 1),
            make_delivery(2, 2, ts=at(40)),
            make_delivery(3, 3, ts=at(40)),
        ],
        out,
    )
    upkeep.archive_expired_days(store)
    updates = [make_delivery(4, 1, ts=at(40)), make_delivery(5, 2)]
    with stopped_at(DayTable, "rewrite", call=stopped_before):
        merge_deliveries(spark, updates, out)
    assert [trace_id for trace_id, _ in collect_trace_tiers(store)] == found_meanwhile
    assert collect_trace_tiers(merge_deliveries(spark, updates, out)) == [
        (1, "hot"),
        (2, "cold"),
        (3, "hot"),
    ]


def test_cold_partitions_rebuild_in_place_and_return_to_hot_when_within_retention(
    spark, out
):
    store = merge_deliveries(
        spark, [make_delivery(1, 1), make_delivery(2, 2, ts=at(40))], out
    )
    upkeep.archive_expired_days(store)
    upkeep.rebuild_day(
        store,
        at(0).date(),
        make_table_df(spark, "fleet_models", [make_fleet_model("small", 1e4, 0.0, 1)]),
    )
    assert store.cold.read().first().cost_usd == 1
    upkeep.archive_expired_days(
        merge_deliveries(spark, [make_delivery(3, 2, ts=at(1))], out)
    )
    assert (
        collect_trace_tiers(store) == [(1, "hot"), (2, "hot")]
        and store.cold.days() == set()
    )


def test_partition_stays_hot_when_cold_copy_fails_verification(spark, out, monkeypatch):
    store = merge_deliveries(
        spark, [make_delivery(1, 1), make_delivery(2, 2, ts=at(40))], out
    )
    monkeypatch.setattr(
        DayTable,
        "rewrite",
        lambda table, df, days: table.write(df.replace("north", "nort")),
    )
    with pytest.raises(RuntimeError, match="cold copy of 2026-01-01"):
        upkeep.archive_expired_days(store)
    assert store.hot.read().count() == 2


def test_reviews_apply_to_traces_that_arrive_or_succeed_later(spark, out):
    merge_deliveries(
        spark, [make_delivery(1, 1, errored=True), make_delivery(2, 3)], out
    )
    reviews = [
        {"review_id": 10 * i, "trace_id": i, "reviewed_at": at(1), "verdict": True}
        for i in (1, 2, 3)
    ]
    labels.merge_reviews(make_table_df(spark, "trace_reviews", reviews), out)
    for _ in range(2):
        store = merge_deliveries(
            spark,
            [
                make_delivery(3, 1, flagged=None),
                make_delivery(4, 2),
                make_delivery(5, 3, errored=True),
            ],
            out,
        )
        history = sorted(labels.get_label_history(store).collect())
        assert history == [
            (1, None, True, 10),
            (2, False, True, 20),
            (3, False, False, None),
        ]


def test_store_syncs_with_source_table_and_preserves_merged_changes(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "data",
        traces=[make_trace(1), make_trace(2), make_trace(3, ts=at(40))],
    )
    queries.store_layout_summary(spark, data_dir, out)
    store = merge_deliveries(
        spark, [make_delivery(1, 2, ts=at(40)), make_delivery(2, 9)], out
    )
    review = {"review_id": 1, "trace_id": 1, "reviewed_at": at(1), "verdict": True}
    upkeep.archive_expired_days(
        labels.merge_reviews(make_table_df(spark, "trace_reviews", [review]), out)
    )
    files_before = data_files(store.path)

    append_parquet_file(data_dir, "traces", [make_trace(4)])
    summary = queries.store_layout_summary(spark, data_dir, out).first()
    assert collect_trace_tiers(store) == [
        (1, "cold"),
        (2, "hot"),
        (3, "hot"),
        (4, "cold"),
        (9, "cold"),
    ]
    assert store.read().filter("is_hallucination").select("trace_id").collect() == [
        (1,)
    ]
    assert data_files(store.path) == files_before
    active_files = (
        files_before["date=2026-02-10"] + data_files(store.cold.path)["date=2026-01-01"]
    )
    assert (summary.total_traces, summary.n_files) == (5, len(active_files))
    assert summary.bytes == sum(path.stat().st_size for path in active_files)


def test_cube_refresh_recovers_from_failure_and_daily_matches_hourly_rollup(
    spark, brief_dir, out
):
    with stopped_at(UsageCubes, "_recompute", call=2):
        queries.hourly_cube_refresh(spark, brief_dir, out)
    assert_matches_sql(
        queries.hourly_cube_refresh(spark, brief_dir, out),
        queries_sql.HOURLY_CUBE_REFRESH,
        brief_dir,
    )
    sums = "sum(traces), sum(failures), sum(tokens), sum(cost_usd)"
    rollup_sql = f"select model, tenant, {sums}, hour_start::date from ({queries_sql.HOURLY_CUBE_REFRESH}) group by all"
    assert_same_rows(
        UsageCubes(spark, out).daily.read().collect(), run_sql(rollup_sql, brief_dir)[1]
    )


def test_cube_refresh_clears_emptied_partitions_and_skips_unchanged_ones(spark, out):
    cubes = UsageCubes(spark, out)
    cubes.start_from(
        merge_deliveries(
            spark, [make_delivery(1, 1, ts=at(0)), make_delivery(2, 2, ts=at(1))], out
        )
    )
    files_before = data_files(cubes.hourly.path)
    cubes.apply_feed(
        make_table_df(spark, "request_feed", [make_delivery(3, 1, ts=at(2))]),
        make_table_df(spark, "fleet_models"),
    )
    assert get_changed_days(files_before, data_files(cubes.hourly.path)) == [1, 3]
    for cube in (cubes.hourly, cubes.daily):
        assert sorted((row.date.day, row.traces) for row in cube.read().collect()) == [
            (2, 1),
            (3, 1),
        ]


def test_tenant_maps_to_one_bucket_and_reads_use_partition_pruning(
    spark, brief, brief_dir, out
):
    totals_df = queries.tenant_bucketed_store(spark, brief_dir, out, buckets=3)
    _, expected = run_sql(
        "select ts::date, tenant, count(*), sum(cost_usd) from traces group by all",
        brief_dir,
    )
    assert_same_rows(totals_df.drop("tenant_bucket").collect(), expected)
    tenant_buckets = totals_df.select("tenant", "tenant_bucket").distinct().collect()
    assert len(tenant_buckets) == len(dict(tenant_buckets)) and set(
        dict(tenant_buckets).values()
    ) == {0, 1, 2}

    reopened_store = TenantStore.open(spark, f"{out}/traces_by_tenant")
    for tenant in ("north", "", None):
        tenant_df = reopened_store.read_tenant(tenant)
        assert tenant_df.count() == sum(
            trace["tenant"] == tenant for trace in brief["traces"]
        )
        (partition_filters,) = (
            line
            for line in plan_of(tenant_df).splitlines()
            if line.startswith("PartitionFilters")
        )
        assert f"= {dict(tenant_buckets)[tenant]})" in partition_filters
