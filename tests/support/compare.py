"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import math
from importlib import import_module
from pathlib import Path

import duckdb

from fleetgauge.cli import jobs

# Reference SQL keyed by job name. Jobs without a SQL statement are omitted.
SQL_BY_JOB = {
    name: statement
    for name, job in jobs().items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


def run_sql(statement, data_dir):
    """Run a statement in DuckDB against the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df, statement, data_dir):
    columns, rows = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def assert_same_rows(actual, expected, tolerance=1e-9):
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        rows_match = all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def data_files(folder):
    """Return a table's Parquet files by date partition. Every write generates new file names."""
    return {
        partition.name: sorted(partition.rglob("*.parquet"))
        for partition in Path(folder).glob("date=*")
    }


def plan_of(df):
    """Return the DataFrame's formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _order(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected
