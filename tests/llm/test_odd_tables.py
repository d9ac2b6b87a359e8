"""Test every operator on empty tables, duplicate and null IDs, and conflicting column names."""

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from fleetgauge.llm import queries
from fleetgauge.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_labelled_texts,
    write_corpus,
)
from tests.support.compare import assert_same_rows, plan_of
from tests.support.sessions import session_settings
from tests.support.stops import simulate_executor_loss

PER_DOCUMENT_QUERIES = [
    queries.repeated_bytes,
    queries.repeated_passages,
    queries.document_fingerprints,
    queries.near_duplicates,
    queries.secret_findings,
    queries.source_mix,
    queries.quality_scores,
    queries.quality_rule_verdicts,
]

CONFLICTING_COLUMN_NAMES = "count size row spans kept start end blob shard cell rate copies target pool quality toxic content".split()


@pytest.fixture(scope="module")
def tidy_and_messy(tmp_path_factory):
    """Clean and dirty data directories that contain the same documents."""
    labelled_texts = make_labelled_texts(120)
    texts = (
        [text for text, _, _ in labelled_texts.values()]
        + [labelled_texts[0][0]] * 130
        + ["token=madeup", *EDGE_CASE_TEXTS]
    )
    labels = [
        (doc_id, int(is_good), int(is_toxic))
        for doc_id, (_, is_good, is_toxic) in labelled_texts.items()
    ]
    pairs = list(enumerate(texts))

    def get_source(doc_id):
        return ["a", "b", None][(doc_id or 0) % 3]

    dirty_table = make_document_table(
        [(None, texts[5]), (3, ""), *pairs[::-1], *pairs[::2], *[pairs[7]] * 200],
        get_source,
    )
    for name in CONFLICTING_COLUMN_NAMES:
        dirty_table = dirty_table.append_column(
            name, pa.repeat("clash", len(dirty_table))
        )
    return (
        write_corpus(
            tmp_path_factory.mktemp("tidy"),
            make_document_table(pairs, get_source),
            labels,
        ),
        write_corpus(
            tmp_path_factory.mktemp("messy"),
            dirty_table,
            [*labels, *labels, (None, 0, 1), (1, None, None)],
        ),
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_results_are_unchanged_with_dirty_input_and_broadcast_disabled(
    spark, tidy_and_messy, query, monkeypatch
):
    clean_dir, dirty_dir = tidy_and_messy
    expected = query(spark, clean_dir).collect()
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        },
    ):
        assert_same_rows(query(spark, dirty_dir).collect(), expected)


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicates, queries.packed_pieces]
)
def test_results_are_unchanged_by_executor_loss_after_each_step(
    spark, tidy_and_messy, query, monkeypatch
):
    def with_executor_loss(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    baseline_df = query(spark, tidy_and_messy[0])
    expected = baseline_df.collect()
    dataframe_cls = type(baseline_df)
    for cls, method_name in (
        (dataframe_cls, "checkpoint"),
        (dataframe_cls, "collect"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
    actual_df = query(spark, tidy_and_messy[0])
    for _ in range(2):
        assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, queries.url_verdicts, queries.packed_pieces]
)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, make_document_table({}))).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.document_fingerprints,
        queries.secret_findings,
        queries.source_mix,
    ],
)
def test_native_expression_operators_need_no_python_workers(
    spark, tidy_and_messy, query, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    result_df = query(spark, tidy_and_messy[0])
    result_df.collect()
    assert "Cartesian" not in plan_of(result_df) and "NestedLoop" not in plan_of(
        result_df
    )
