"""Tests for dashboards served from cubes: exact totals and approximate percentiles without scanning raw traces."""

from collections import defaultdict

import numpy as np
import pytest

from fleetgauge.functions.calendar import DateRange
from fleetgauge.plans.reporting import panels
from fleetgauge.plans.reporting.dashboard_cubes import PANEL_KEYS, DashboardCubes
from fleetgauge.plans.reporting.queries import dashboards_from_cubes
from tests.support.compare import data_files
from tests.support.tables import append_parquet_file, at, make_trace, write_tables


def test_every_panel_has_exact_totals_and_percentiles_within_rank_error(
    spark, brief, tmp_path, out
):
    latencies = (
        np.random.default_rng(0).lognormal(7, 1, 20_000).astype(np.float32).tolist()
    )
    traces = brief["traces"] + [
        make_trace(i, ts=at(i % 3, i % 5), latency_ms=ms)
        for i, ms in enumerate(latencies, 10**6)
    ]
    groups = defaultdict(list)
    for trace in traces:
        dimensions = {
            "date": trace["ts"].date(),
            "model": trace["model"],
            "tenant": trace["tenant"],
        }
        for panel, group_keys in PANEL_KEYS.items():
            groups[
                panel,
                *(
                    value if key in group_keys else None
                    for key, value in dimensions.items()
                ),
            ].append(trace)

    panel_rows = dashboards_from_cubes(
        spark, write_tables(tmp_path / "data", traces=traces), out
    ).collect()
    assert len(panel_rows) == len(groups)
    for row in panel_rows:
        non_null = {
            column: [
                trace[column] for trace in groups[row[:4]] if trace[column] is not None
            ]
            for column in make_trace(0)
        }
        sums = [
            sum(non_null[column]) if non_null[column] else None
            for column in ("total_tokens", "cost_usd")
        ]
        flag_columns = [
            non_null[column]
            for column in ("is_error", "is_timeout", "is_hallucination")
        ]
        assert row[4:10] == pytest.approx(
            (
                len(non_null["ts"]),
                *sums,
                *(np.mean(flags) if flags else None for flags in flag_columns),
            )
        )
        values = np.array(non_null["latency_ms"], np.float32)
        if not len(values):
            assert row[10:] == (None,) * 4
            continue
        rank_tolerance = 0.005 * len(values) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[10:13]):
            assert (
                (values < estimate).sum() + 1 - rank_tolerance
                <= quantile * len(values)
                <= (values <= estimate).sum() + rank_tolerance
            )
        if row.halluc_rate is not None:
            score_components = [
                1 - row.halluc_rate,
                1 - row.error_rate - row.timeout_rate,
                2_000 / max(row.p99_ms, 2_000),
            ]
            assert row.quality_score == pytest.approx(
                np.dot([0.45, 0.35, 0.20], score_components), abs=5.1e-5
            )


def test_rebuilds_only_changed_partitions_and_serves_date_range_from_cubes(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "data", traces=[make_trace(day, ts=at(day)) for day in range(3)]
    )
    cubes = DashboardCubes(spark, out)
    cubes.refresh(data_dir)
    file_snapshots = [
        data_files(f"{out}/{cube_name}") for cube_name in ("hourly", "daily")
    ]
    append_parquet_file(
        data_dir, "traces", [make_trace(9, ts=at(1), model="large", latency_ms=3_000.0)]
    )
    cubes.refresh(data_dir)
    for files_before, cube_name in zip(file_snapshots, ("hourly", "daily")):
        files_after = data_files(f"{out}/{cube_name}")
        assert [
            partition
            for partition in files_after
            if files_after[partition] != files_before[partition]
        ] == ["date=2026-01-02"]

    publish_dir = f"{out}/served"
    panels_df = cubes.publish(publish_dir, DateRange(first_day=at(1).date()))
    assert panels_df.filter("panel = 'overview'").first().traces == 3
    assert [
        (tile.display, tile.caption)
        for tile in panels.TILES.read(spark, publish_dir).take(4)
    ] == [
        ("3", "2 daily partitions"),
        ("450", "prompt + completion"),
        ("$0", "0.00 GB of Parquet"),
        ("3.0s", "p50 250 ms"),
    ]
    assert dict(
        panels.SPEND.read(spark, publish_dir).select("model", "cost_position").collect()
    ) == {"large": 1, "small": 2}
    assert [
        row.p99_s
        for row in sorted(panels.LATENCY_BANDS.read(spark, publish_dir).collect())
    ] == [3, 0.25]


def test_empty_input_produces_no_panels(spark, empty_dir):
    assert dashboards_from_cubes(spark, empty_dir).isEmpty()
