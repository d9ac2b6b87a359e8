"""Entry points for auditing a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans.audits import findings, validation
from fleetgauge.sources.scratch import new_scratch_path
from fleetgauge.sources.tables import read_with_inferred_schema, read_table
from fleetgauge.sources.trace_store import read_traces, read_traces_with_stored_columns


def dataset_validation_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all checks, write their reports and return the table-level results."""
    report_dir = output_dir or new_scratch_path(spark, "validation")
    lookup_tables = (
        read_table(spark, data_dir, name) for name in ("fleet_models", "tenant_roster")
    )
    validation.validate_dataset(
        read_traces_with_stored_columns(spark, data_dir), *lookup_tables, report_dir
    )
    return validation.TABLE_REPORT.read(spark, report_dir)


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the model, day and tenant rollups against the fleet totals."""
    return validation.reconcile_rollups(read_traces(spark, data_dir))


def schema_and_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column presence and null counts in the current and legacy trace tables."""
    legacy_traces = read_with_inferred_schema(spark, data_dir, "legacy_traces")
    return findings.profile_nulls(
        {
            "traces": read_traces_with_stored_columns(spark, data_dir),
            "legacy_traces": legacy_traces,
        }
    )


def duplicate_trace_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traces stored more than once, with the extra cost added by their duplicates."""
    return findings.find_duplicate_traces(read_traces(spark, data_dir))


def cost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traces whose billed cost differs from the list price or cannot be checked."""
    return findings.find_cost_mismatches(
        read_traces(spark, data_dir), read_table(spark, data_dir, "fleet_models")
    )


def cost_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed and list-price costs of a small uniform sample for manual review."""
    return findings.spot_check_costs(
        read_traces(spark, data_dir), read_table(spark, data_dir, "fleet_models")
    )


def derived_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored traces whose totals, status, timeout latency, label or regime violate the ingestion rules."""
    return findings.find_rule_violations(read_traces(spark, data_dir))


def tenant_roster_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic from tenants missing from the roster, and listed tenants with no traffic."""
    return findings.find_roster_mismatches(
        read_traces(spark, data_dir), read_table(spark, data_dir, "tenant_roster")
    )
