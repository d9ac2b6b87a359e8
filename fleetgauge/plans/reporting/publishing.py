"""Resumable pipeline from raw deliveries to dashboard tables, in three stages: land, report, publish."""

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.calendar import collect_distinct_dates
from fleetgauge.plans.detection import evaluation, scorers
from fleetgauge.plans.drift import monitor
from fleetgauge.plans.ingest.landing import land_feed
from fleetgauge.plans.metrics import reports, rollups
from fleetgauge.plans.reporting import panels
from fleetgauge.plans.reporting.full_report import publish_report
from fleetgauge.session import run_concurrently
from fleetgauge.sources import files
from fleetgauge.sources.files import join_path
from fleetgauge.sources.reports import Report
from fleetgauge.sources.tables import (
    file_listing_checksum,
    read_table,
    list_table_files,
    get_table_path,
)
from fleetgauge.sources.trace_store import LAYOUT_REPORT, trace_store

STAGES = ("land", "report", "publish")

# Data derived from the price list, saved so that panels can be built from reports alone.
LISTED_MODELS = Report("listed_models.csv", "model string, display_order int")
WATCHED_BY_DAY = Report("watched_by_day.csv", "date date, watched_p99_ms double")

# Source tables read by each stage. The report stage also reads the trace store.
_INPUT_TABLES = {
    "land": ("request_feed", "fleet_models"),
    "report": ("fleet_models", "hedge_terms"),
    "publish": (),
}


@dataclass(frozen=True)
class PublishingRun:
    """A pipeline run that reads ``data_dir`` and writes its store, reports, panels and stage markers to ``folder``."""

    spark: SparkSession
    data_dir: str
    folder: str

    @property
    def report_folder(self) -> str:
        return join_path(self.folder, "reports")

    @property
    def panel_folder(self) -> str:
        return join_path(self.folder, "panels")

    def resume(self) -> None:
        """Run every stage that is incomplete or whose inputs have changed since it last ran."""
        for stage in STAGES:
            if not self.has_finished(stage):
                self.run_stage(stage)

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it is already complete, and invalidate all downstream stages."""
        if stage not in STAGES:
            raise ValueError(
                f"there is no stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        stage_index = STAGES.index(stage)
        if unfinished := [
            upstream
            for upstream in STAGES[:stage_index]
            if not self.has_finished(upstream)
        ]:
            raise RuntimeError(
                f"stage {stage!r} needs {unfinished[0]!r} to finish first"
            )
        for stale_stage in reversed(STAGES[stage_index:]):
            files.write_marker(self.spark, self._marker(stale_stage))
        input_versions = self._input_versions(stage)
        {"land": self._land, "report": self._report, "publish": self._publish}[stage]()
        files.write_marker(self.spark, self._marker(stage), json.dumps(input_versions))

    def has_finished(self, stage: str) -> bool:
        """Return whether the stage is complete and up to date with its inputs.

        Inputs deleted since the stage ran are treated as unchanged.
        """
        marker_json = files.read_marker(self.spark, self._marker(stage))
        return (
            bool(marker_json)
            and self._input_versions(stage).items() <= json.loads(marker_json).items()
        )

    def _input_versions(self, stage: str) -> dict[str, int | None]:
        existing = (
            name
            for name in _INPUT_TABLES[stage]
            if files.exists(self.spark, get_table_path(self.data_dir, name))
        )
        listings = {
            name: list_table_files(self.spark, self.data_dir, name) for name in existing
        }
        if stage == "report":
            listings["store"] = trace_store(self.spark, self.folder).data_files()
        return {
            name: listing.select(file_listing_checksum()).first()[0]
            for name, listing in listings.items()
        }

    def _marker(self, stage: str) -> str:
        return join_path(self.folder, "_stages", stage)

    def _land(self) -> None:
        feed, fleet_models = (
            read_table(self.spark, self.data_dir, name)
            for name in ("request_feed", "fleet_models")
        )
        land_feed(feed, fleet_models, self.folder)

    def _report(self) -> None:
        traces = trace_store(self.spark, self.folder).read()
        fleet_models = read_table(self.spark, self.data_dir, "fleet_models")
        run_concurrently(
            self.spark,
            lambda: publish_report(
                traces,
                read_table(self.spark, self.data_dir, "hedge_terms"),
                self.report_folder,
            ),
            lambda: WATCHED_BY_DAY.publish(
                rollups.watched_by_day(traces, fleet_models), self.report_folder
            ),
            lambda: LISTED_MODELS.publish(fleet_models, self.report_folder),
        )

    def _publish(self) -> None:
        def read(report: Report) -> DataFrame:
            return report.read(self.spark, self.report_folder)

        by_day = read(reports.BY_DAY_REPORT)
        cutover = panels.get_cutover_day(
            collect_distinct_dates(by_day),
            read(monitor.SUMMARY_REPORT).first().cutover_day_index,
        )
        tables = {
            panels.TILES: panels.tiles(
                read(reports.OVERVIEW_REPORT),
                LAYOUT_REPORT.read(self.spark, self.folder),
            ),
            panels.DAILY: panels.convert_ms_to_seconds(by_day).orderBy("date"),
            panels.SPEND: panels.model_spend(
                read(reports.BY_MODEL_REPORT), read(LISTED_MODELS)
            ),
            panels.LATENCY_BANDS: panels.latency_bands(
                by_day, read(WATCHED_BY_DAY), cutover
            ),
            panels.DRIFT: panels.with_drift_bands(
                read(monitor.TIMELINE_REPORT), cutover
            ),
            panels.DETECTOR_CURVE: panels.detector_curve(
                read(evaluation.CURVE), read(evaluation.METRICS)
            ),
            panels.DETECTOR_HISTOGRAM: scorers.compute_score_histograms(
                read(evaluation.SCORES), by=()
            ),
        }
        run_concurrently(
            self.spark,
            *(
                partial(panel.publish, df, self.panel_folder)
                for panel, df in tables.items()
            ),
        )
