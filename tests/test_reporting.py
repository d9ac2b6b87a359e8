"""End-to-end tests for reporting pipelines: output files and resuming after a failure."""

from pathlib import Path
from unittest import mock

import pandas as pd
import pytest

from fleetgauge.plans.audits import validation
from fleetgauge.plans.audits.queries import dataset_validation_suite
from fleetgauge.plans.drift import monitor
from fleetgauge.plans.ingest import queries as ingest
from fleetgauge.plans.metrics import queries_sql as metrics_sql
from fleetgauge.plans.metrics import reports
from fleetgauge.plans.reporting import (
    full_report,
    nightly,
    panels,
    publishing,
    queries,
    queries_sql,
)
from fleetgauge.sources.day_table import DayTable
from fleetgauge.sources.schemas import MissingColumnsError
from fleetgauge.sources.trace_store import LAYOUT_REPORT, trace_store
from tests.support.compare import assert_matches_sql
from tests.support.stops import stopped_at
from tests.support.tables import (
    append_parquet_file,
    at,
    make_delivery,
    make_table_df,
    make_trace,
    write_tables,
)

ROLLUP_STATEMENTS = {
    reports.OVERVIEW_REPORT: metrics_sql.FLEET_OVERVIEW,
    reports.BY_MODEL_REPORT: metrics_sql.METRICS_BY_MODEL,
    reports.BY_DAY_REPORT: metrics_sql.METRICS_BY_DAY,
    reports.BY_TENANT_REPORT: metrics_sql.TENANT_CHARGEBACK,
    reports.BY_MODEL_DAY_REPORT: metrics_sql.LATENCY_BY_MODEL_DAY,
    reports.THROUGHPUT_REPORT: metrics_sql.THROUGHPUT_SUMMARY,
    reports.SCORECARD_REPORT: metrics_sql.MODEL_SCORECARD,
    reports.FLEET_REPORT: metrics_sql.FLEET_QUALITY_ROLLUP,
}


@pytest.fixture(scope="module")
def report_run(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("report")
    summary = queries.full_report_run(
        spark, odd_dir, str(output_dir), eval_sample=300, drift_per_day=12
    ).first()
    return summary, str(output_dir / "reports")


@pytest.mark.parametrize("report", ROLLUP_STATEMENTS, ids=lambda report: report.name)
def test_written_rollup_matches_reference_sql(spark, odd_dir, report_run, report):
    assert_matches_sql(
        report.read(spark, report_run[1]), ROLLUP_STATEMENTS[report], odd_dir
    )


def test_report_files_are_sorted_and_readable_by_pandas(report_run):
    def read_with_pandas(report):
        return pd.concat(
            map(
                pd.read_csv,
                sorted(Path(report_run[1], report.file_name).glob("part-*")),
            )
        )

    assert len(list(Path(report_run[1]).iterdir())) == 14
    assert (
        read_with_pandas(reports.BY_TENANT_REPORT)
        .cost_usd.dropna()
        .is_monotonic_decreasing
    )
    assert read_with_pandas(reports.BY_DAY_REPORT).date.is_monotonic_increasing
    assert read_with_pandas(monitor.TIMELINE_REPORT).date.is_monotonic_increasing


def test_tiles_summarize_unpartitioned_table_without_writing_a_store(
    spark, brief, brief_dir, out
):
    with mock.patch.object(
        DayTable, "_publish", side_effect=AssertionError("wrote a store")
    ):
        queries.dashboard_tiles(spark, brief_dir, out)
    num_days = len({trace["ts"].date() for trace in brief["traces"]})
    assert (
        panels.TILES.read(spark, out).collect()[-1].caption
        == f"{num_days} daily partitions, 0.00 GB of Parquet"
    )


def test_store_lifecycle_from_landing_to_publishing(spark, tmp_path, out):
    feed = [
        make_delivery(1, 1),
        make_delivery(2, 2),
        make_delivery(3, 3, ts=at(1)),
        make_delivery(4, 4, ts=at(40)),
    ]
    review = {"review_id": 7, "trace_id": 2, "reviewed_at": at(2), "verdict": True}
    data_dir = write_tables(
        tmp_path / "data", request_feed=feed, trace_reviews=[review]
    )
    ingest.land_traces(spark, data_dir, out)
    ingest.merge_review_labels(spark, data_dir, out)
    ingest.cold_tier_lifecycle(spark, data_dir, out)
    append_parquet_file(
        data_dir, "trace_reviews", [review | {"review_id": 8, "trace_id": 3}]
    )
    ingest.merge_review_labels(spark, data_dir, out)
    append_parquet_file(data_dir, "request_feed", [make_delivery(5, 1, ts=at(40))])
    assert ingest.upsert_feed_into_store(spark, data_dir, out).count() == 4
    assert [
        day.traces
        for day in queries.land_report_and_publish(spark, data_dir, out).collect()
    ] == [1, 1, 2]

    append_parquet_file(data_dir, "request_feed", [make_delivery(6, 5, ts=at(41))])
    assert [
        day.traces
        for day in queries.land_report_and_publish(spark, data_dir, out).collect()
    ] == [1, 1, 2, 1]
    stored_df = trace_store(spark, out).read_with_tier()
    assert sorted(
        stored_df.select("trace_id", "tier", "is_hallucination").collect()
    ) == [
        (trace_id, "cold" if trace_id in (2, 3) else "hot", trace_id in (2, 3))
        for trace_id in range(1, 6)
    ]
    layout = LAYOUT_REPORT.read(spark, out).first()
    active_files = [
        path
        for path in Path(out).rglob("date=*/*.parquet")
        if not (path.parent / "_RETIRED").exists()
    ]
    assert (layout.total_traces, layout.n_partitions, layout.n_files) == (
        5,
        4,
        len(active_files),
    )


def test_nightly_run_resumes_and_ingests_traces_arriving_after_their_reviews(
    spark, brief, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "data", **brief | {"request_feed": brief["request_feed"][::2]}
    )
    with stopped_at(nightly, "publish_layout"):
        queries.tiered_store_nightly_run(spark, data_dir, out)
    append_parquet_file(data_dir, "request_feed", brief["request_feed"][1::2])
    result_df = queries.tiered_store_nightly_run(spark, data_dir, out)
    assert_matches_sql(result_df, queries_sql.TIERED_STORE_NIGHTLY_RUN, data_dir)
    overview = reports.OVERVIEW_REPORT.read(spark, f"{out}/reports").first()
    assert (
        overview.total_traces
        == LAYOUT_REPORT.read(spark, out).first().total_traces
        == result_df.count()
    )
    assert full_report.TIMINGS_REPORT.read(spark, f"{out}/reports").count() == 11


def test_publishing_resumes_without_rerunning_completed_stages(spark, odd_dir, out):
    with pytest.raises(RuntimeError, match="needs 'land'"):
        queries.land_report_and_publish(spark, odd_dir, out, stage="report")
    assert queries.land_report_and_publish(spark, odd_dir, out, stage="land").isEmpty()

    with mock.patch.object(
        publishing, "land_feed", side_effect=AssertionError("landed again")
    ):
        with stopped_at(panels, "tiles"):
            queries.land_report_and_publish(spark, odd_dir, out)
        daily_df = queries.land_report_and_publish(
            spark, "no input is needed any more", out
        )
    assert_matches_sql(daily_df, queries_sql.LAND_REPORT_AND_PUBLISH, odd_dir)

    panels_dir = f"{out}/panels"
    assert (
        panels.TILES.read(spark, panels_dir)
        .first()
        .caption.startswith(f"{daily_df.count()} daily partitions")
    )
    assert panels.SPEND.read(spark, panels_dir).count() == 4
    assert panels.DETECTOR_HISTOGRAM.read(spark, panels_dir).count() == 2 * 39
    assert panels.DRIFT.read(spark, panels_dir).where("is_first_alert").count() == 1
    assert (
        panels.DETECTOR_CURVE.read(spark, panels_dir)
        .where("is_operating_point")
        .count()
        == 1
    )
    cutover_flags = [
        day.is_cutover
        for day in panels.LATENCY_BANDS.read(spark, panels_dir)
        .orderBy("date")
        .collect()
    ]
    assert cutover_flags == [index == 40 for index in range(daily_df.count())]

    run = publishing.PublishingRun(spark, odd_dir, out)
    run.run_stage("land")
    assert [run.has_finished(stage) for stage in publishing.STAGES] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("stored_as", ["traces.parquet", "traces/date=2026-01-01"])
def test_validation_error_lists_missing_columns(spark, tmp_path, stored_as):
    traces_df = make_table_df(spark, "traces", [make_trace(1)]).drop("regime", "tenant")
    traces_df.write.parquet(str(tmp_path / stored_as))
    for table_name in ("fleet_models", "tenant_roster"):
        append_parquet_file(tmp_path, table_name, [])
    with pytest.raises(MissingColumnsError, match="tenant, regime"):
        dataset_validation_suite(spark, str(tmp_path))


def test_validation_writes_rollup_checks(spark, odd_dir, out):
    dataset_validation_suite(spark, odd_dir, out)
    checks = sorted(validation.ROLLUP_REPORT.read(spark, out).collect())
    assert checks == [
        ("percentiles_out_of_order", 0, True),
        ("rollups_off_total", 0, True),
    ]
