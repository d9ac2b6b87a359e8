"""Tests for date-partitioned tables, report files and scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.calendar import with_date
from fleetgauge.plans.ingest.queries import store_layout_summary
from fleetgauge.sources import files, scratch
from fleetgauge.sources.day_table import DayTable
from fleetgauge.sources.reports import Report
from fleetgauge.sources.schemas import TRACES_SCHEMA, MissingColumnsError
from fleetgauge.sources.trace_store import get_or_create_store, read_traces, trace_store
from fleetgauge.streaming.batch_table import BatchTable
from tests.support.compare import assert_same_rows, data_files
from tests.support.odd_fleet import TENANTS
from tests.support.sessions import PLAIN_SHUFFLE_CONF, session_settings
from tests.support.stops import stopped_at
from tests.support.tables import at, make_df, make_table_df, make_trace

DAYS = [at(day).date() for day in range(3)]


@pytest.fixture
def store(spark, out):
    """Return a hot-tier table with traces 0 to 5, two in each of three daily partitions."""
    table = trace_store(spark, out).hot
    table.write(
        with_date(
            make_table_df(
                spark, "traces", [make_trace(i, ts=at(i // 2)) for i in range(6)]
            )
        )
    )
    return table


def ids(df):
    return sorted(row.trace_id for row in df.collect())


def test_store_round_trips_through_sorted_zstd_files_and_reports_layout(
    spark, brief, brief_dir, out
):
    summary = store_layout_summary(spark, brief_dir, out).first()
    assert_same_rows(
        read_traces(spark, out).collect(),
        read_traces(spark, brief_dir).collect(),
        tolerance=0,
    )

    paths = [
        path
        for partition_files in data_files(f"{out}/traces").values()
        for path in partition_files
    ]
    for parquet_file in map(pq.ParquetFile, paths):
        timestamps = parquet_file.read(["ts"])["ts"].to_pylist()
        assert timestamps == sorted(timestamps)
        assert parquet_file.schema_arrow.names == TRACES_SCHEMA.names
        assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"

    days = sorted({trace["ts"].date() for trace in brief["traces"]})
    total_bytes = sum(path.stat().st_size for path in paths)
    span_days = (days[-1] - days[0]).days + 1
    assert summary == (
        len(brief["traces"]),
        days[0],
        days[-1],
        span_days,
        len(days),
        len(paths),
        total_bytes,
        total_bytes / 1e9,
    )
    (summary_file,) = Path(out, "store_summary.json").glob("part-*")
    assert {"path", "elapsed_s", "rows_per_s"} < json.loads(
        summary_file.read_text()
    ).keys()


def test_partition_of_duplicate_rows_is_written_by_multiple_tasks(spark, out):
    duplicates_df = with_date(make_table_df(spark, "traces", [make_trace(1)] * 4_000))
    with session_settings(spark, PLAIN_SHUFFLE_CONF):
        trace_store(spark, out).hot.write(duplicates_df.repartition(8))
    (paths,) = data_files(f"{out}/traces").values()
    assert max(pq.ParquetFile(path).metadata.num_rows for path in paths) <= 1_000


def test_write_evaluates_input_once(spark, store, out):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = with_date(
        make_table_df(
            spark, "traces", [make_trace(i, ts=at(i)) for i in range(2)]
        ).mapInArrow(count_rows, TRACES_SCHEMA)
    )
    store.replace(df)
    assert (row_counter.value, ids(store.read())) == (2, [0, 1])
    BatchTable(spark, f"{out}/batches", TRACES_SCHEMA).write(df, batch_id=0)
    assert row_counter.value == 4


def test_write_rejects_missing_columns(store):
    with pytest.raises(MissingColumnsError, match="status, regime"):
        store.write(store.read().drop("regime", "status"))


def test_rewrite_changes_only_target_partitions_and_allows_empty_ones(spark, store):
    files_before = data_files(store.path)
    store.rewrite(store.read().filter("trace_id = 2"), DAYS[:2])
    assert ids(store.read()) == ids(spark.read.parquet(store.path)) == [2, 4, 5]
    assert data_files(store.path)["date=2026-01-03"] == files_before["date=2026-01-03"]
    assert not list(Path(store.path, "_staging").iterdir())


def test_interrupted_partition_rewrite_loses_no_data(spark, store):
    with stopped_at(DayTable, "_publish"):
        store.rewrite(store.read().filter("trace_id in (1, 3)"), DAYS[:2])
    # Worst-case failure: the partition's old rows are deleted but the new rows are not yet published.
    make_table_df(spark, "traces", []).write.parquet(
        store.folder_of(DAYS[0]), "overwrite"
    )

    assert ids(store.read()) == [1, 3, 4, 5]
    with pytest.raises(RuntimeError, match="interrupted rewrite"):
        store.rewrite(store.read(), DAYS)
    store.finish_rewrites()
    assert ids(store.read()) == ids(spark.read.parquet(store.path)) == [1, 3, 4, 5]


def test_upsert_updates_existing_keys_and_inserts_new_ones(spark, store):
    store.upsert(
        with_date(
            make_table_df(
                spark,
                "traces",
                [make_trace(0, tenant="south"), make_trace(9, ts=at(7))],
            )
        ),
        ["trace_id"],
    )
    assert ids(store.read()) == [0, 1, 2, 3, 4, 5, 9]
    assert ids(store.read().filter("tenant = 'south'")) == [0]


def test_store_is_reloaded_only_if_initial_load_was_incomplete(
    spark, brief, brief_dir, store, out, tmp_path
):
    assert get_or_create_store(spark, brief_dir, out).read().count() == 6
    with stopped_at(DayTable, "copy"):
        get_or_create_store(spark, brief_dir, str(tmp_path))
    assert get_or_create_store(spark, brief_dir, str(tmp_path)).read().count() == len(
        brief["traces"]
    )


def test_externally_written_store_is_read_by_column_name(spark, tmp_path):
    partition_dir = tmp_path / "traces" / "date=2026-01-01"
    partition_dir.mkdir(parents=True)
    narrow_columns = {
        "user_id": pa.array([7], pa.int32()),
        "ts": pa.array([at(0)], pa.timestamp("ms")),
        "trace_id": [1],
    }
    pq.write_table(pa.table(narrow_columns), partition_dir / "data.parquet")
    row = read_traces(spark, str(tmp_path)).first()
    assert (row.trace_id, row.ts, row.user_id, row.topic, row.date) == (
        1,
        at(0),
        7,
        None,
        DAYS[0],
    )


@pytest.mark.parametrize("file_name", ["names.csv", "names.json"])
def test_reports_round_trip_values_and_overwrite_on_rerun(spark, out, file_name):
    names = [
        *TENANTS,
        " ",
        '"',
        '""',
        "a\r\nb",
        "a\rb",
        "\t",
        "\\",
        '\\"',
        "\\N",
        "name",
        "NaN",
        "ほ🙂",
        "\uffff",
    ]
    df = make_df(
        spark, name=names, amount=[None, *(1e-9 / i for i in range(1, len(names)))]
    )
    report = Report(file_name, "name string, amount double")
    report.publish(df.withColumn("name", F.lit("earlier")), out)
    assert_same_rows(report.publish(df, out).collect(), df.collect(), tolerance=0)


def test_scratch_path_uses_configured_shared_folder():
    session = make_stub_session(
        "yarn", {scratch.SHARED_FOLDER_SETTING: "hdfs:///shared"}
    )
    assert scratch.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")


def test_cluster_requires_configured_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_stub_session("local-cluster[2,1,1024]", {}))


def test_stored_copy_is_deleted_on_context_exit(spark):
    with scratch.stored_copy(spark, spark.range(3)) as copy_df:
        assert copy_df.count() == 3
    assert not any(files.exists(spark, path) for path in copy_df.inputFiles())


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)
