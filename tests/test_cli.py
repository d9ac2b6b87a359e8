"""Tests for CLI argument parsing and help output."""

from datetime import date

import pytest

from fleetgauge import cli
from fleetgauge.functions.calendar import DateRange
from fleetgauge.streaming.runner import Pace


@pytest.mark.parametrize(
    ("command", "arguments"),
    [
        (
            "rebuild_day_partition --day 2026-03-01",
            {"output_dir": None, "day": date(2026, 3, 1)},
        ),
        (
            "metrics_by_day --last-day 2026-03-01",
            {"period": DateRange(None, date(2026, 3, 1))},
        ),
        (
            "stream_hourly_cube --output-dir out --files-per-batch 2",
            {"output_dir": "out", "pace": Pace(2)},
        ),
        ("stratified_split --test-fraction 0.5", {"test_fraction": 0.5, "seed": 1234}),
    ],
)
def test_options_map_to_job_parameters(command, arguments):
    assert (
        cli.get_job_arguments(
            cli.build_parser().parse_args([*command.split(), "--data-dir", "in"])
        )
        == arguments
    )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.jobs())
