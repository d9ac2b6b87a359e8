"""Tests for how text processing is partitioned across Spark tasks. All text data is synthetic."""

import re

import numpy as np
import pytest

from fleetgauge.operators import lanczos, svd, tfidf
from fleetgauge.operators.tfidf import TfidfModel, count_terms
from fleetgauge.plans.drift import attribution
from fleetgauge.plans.drift import queries as drift
from fleetgauge.sources import day_table
from fleetgauge.sources.trace_store import read_traces
from fleetgauge.streaming import queries as streams
from tests.support import brute_force
from tests.support.compare import assert_same_rows, plan_of
from tests.support.sessions import (
    PLAIN_SHUFFLE_CONF,
    get_max_rows_per_task,
    session_settings,
)
from tests.support.tables import (
    append_parquet_file,
    at,
    make_delivery,
    make_trace,
    write_tables,
)

ONE_SHUFFLE_PARTITION = {"spark.sql.shuffle.partitions": "1"}
UNHASHED_JOBS = [
    drift.baseline_leading_component,
    drift.drift_alert_attribution,
    drift.response_drift_scores,
    streams.stream_response_drift_scores,
    drift.prompt_drift_timeline,
]


@pytest.fixture(scope="module")
def many_files_dir(spark, tmp_path_factory):
    """Write more files than there are cores, with all 400 traces of the two baseline days in the first file."""
    texts = dict.fromkeys(["prompt", "response"], "sail keel mast rope " * 5)
    baseline = [make_trace(i, ts=at(i % 2), **texts) for i in range(400)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("many-files"), traces=baseline + baseline[:5]
    )
    for i in range(spark.sparkContext.defaultParallelism + 3):
        append_parquet_file(
            data_dir, "traces", [make_trace(1_000 + i, ts=at(2 + i % 3))]
        )
    return data_dir


@pytest.mark.parametrize("job", UNHASHED_JOBS)
def test_matrix_multiplication_parallelism_scales_with_block_count(
    spark, many_files_dir, monkeypatch, job
):
    def check_partitioning(state, blocks_df, *args):
        assert blocks_df.count() > 50
        assert get_max_rows_per_task(blocks_df) <= 12
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(lanczos, "BLOCK_CELLS", 50)
    monkeypatch.setattr(lanczos, "_with_image", check_partitioning)
    with session_settings(spark, ONE_SHUFFLE_PARTITION), pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        job(spark, many_files_dir)


@pytest.fixture
def rare_terms_dir(tmp_path, monkeypatch):
    """Write 400 traces that span several tasks, each with a term too rare for the broadcast vocabulary."""
    monkeypatch.setattr(tfidf, "COMMON_TERMS", 40)
    monkeypatch.setattr(tfidf, "TASK_TEXT_BYTES", 5_000)
    traces = [
        make_trace(i, ts=at(i % 2), response="sail keel mast rope " * 5 + f"knot{i}")
        for i in range(400)
    ]
    return write_tables(tmp_path, traces=traces)


def test_slice_scoring_preserves_text_parallelism_with_large_vocabulary(
    spark, rare_terms_dir, monkeypatch
):
    def check_partitioning(scores_df):
        assert get_max_rows_per_task(scores_df) <= 80
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(attribution, "checkpoint", check_partitioning)
    with session_settings(spark, ONE_SHUFFLE_PARTITION), pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        drift.drift_alert_attribution(spark, rare_terms_dir)


def test_response_scoring_preserves_text_parallelism_with_large_vocabulary(
    spark, rare_terms_dir
):
    texts = [
        row.response
        for row in read_traces(spark, rare_terms_dir).orderBy("trace_id").collect()
    ]
    with session_settings(spark, ONE_SHUFFLE_PARTITION):
        scores_df = drift.response_drift_scores(spark, rare_terms_dir)
        assert get_max_rows_per_task(scores_df) <= 80
        scores = [row.score for row in sorted(scores_df.collect())]
    assert scores == pytest.approx(brute_force.text_scores(texts, np.ones(400, bool)))


def test_backlog_scoring_parallelism_scales_with_text_size(
    spark, tmp_path, monkeypatch
):
    original_score = TfidfModel.score
    max_task_rows = []

    def score_spy(model, documents_df):
        max_task_rows.append(get_max_rows_per_task(documents_df))
        return original_score(model, documents_df)

    response = "sail keel mast rope " * 5
    backlog = [make_delivery(i, i % 3, response=response) for i in range(400)]
    data_dir = write_tables(
        tmp_path, traces=[make_trace(0, response=response)], request_feed=backlog
    )
    monkeypatch.setattr(tfidf, "TASK_TEXT_BYTES", 5_000)
    monkeypatch.setattr(TfidfModel, "score", score_spy)
    rows = sorted(streams.stream_response_drift_scores(spark, data_dir).collect())
    assert rows == [(i, i % 3, pytest.approx(1)) for i in range(400)]
    assert max(max_task_rows) <= 80


@pytest.mark.parametrize(("by", "flood"), [([], ""), (["tenant"], " zz")])
def test_rare_term_join_parallelism_scales_with_term_count(
    spark, monkeypatch, by, flood
):
    def make_corpus(suffix):
        columns = [
            "id as trace_id",
            "if(id % 2 = 0, null, 'a') as tenant",
            f"concat('knot', id, '{suffix}') as text",
        ]
        return count_terms(
            spark.range(1_000, numPartitions=10).selectExpr(*columns), "text"
        )

    expected_df = (
        TfidfModel.fit(make_corpus(""), by)
        .weights(make_corpus(flood))
        .select("trace_id", "term", "df", "weight")
    )
    monkeypatch.setattr(tfidf, "COMMON_TERMS", 1)
    monkeypatch.setattr(tfidf, "TASK_RARE_TERMS", 200, raising=False)
    model = TfidfModel.fit(make_corpus(""), by)
    with session_settings(spark, PLAIN_SHUFFLE_CONF | ONE_SHUFFLE_PARTITION):
        assert get_max_rows_per_task(model._look_up(make_corpus(flood))) <= 500
        assert_same_rows(
            model.weights(make_corpus(flood)).select(expected_df.columns).collect(),
            expected_df.collect(),
        )


def test_matrix_multiplication_caps_blocks_per_task_and_does_not_reshuffle_them(
    spark, many_files_dir, monkeypatch
):
    original_with_image = lanczos._with_image

    def check_partitioning(state, blocks_df, num_tasks):
        assert blocks_df.count() > 50
        assert get_max_rows_per_task(blocks_df) <= lanczos.TASK_BLOCKS
        assert not re.search(
            r"\(block#.*ENSURE_REQUIREMENTS",
            plan_of(original_with_image(state, blocks_df, num_tasks)),
        )
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(lanczos, "BLOCK_CELLS", 50)
    monkeypatch.setattr(lanczos, "_with_image", check_partitioning)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        drift.prompt_drift_timeline(spark, many_files_dir)


def test_fit_persists_at_most_ten_bytes_per_hashed_count(spark, tmp_path, monkeypatch):
    def get_rdd_sizes():
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def check_storage_size(documents_df, by):
        (num_entries,) = documents_df.selectExpr("sum(size(term_counts))").first()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        assert (
            0
            < sum(
                size
                for rdd_id, size in get_rdd_sizes().items()
                if rdd_id not in sizes_before
            )
            <= 10 * num_entries
        )
        raise RuntimeError("stopped for the test")

    response = " ".join(f"knot{i}" for i in range(100))
    data_dir = write_tables(
        tmp_path,
        traces=[make_trace(i, ts=at(i % 3), response=response) for i in range(300)],
    )
    sizes_before = get_rdd_sizes()
    monkeypatch.setattr(TfidfModel, "fit", check_storage_size)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        drift.daily_drift_check(spark, data_dir)


def test_gram_product_aggregation_parallelism_scales_with_value_count(
    spark, monkeypatch
):
    all_ones_exprs = [
        "sequence(0L, 399L) as columns",
        "array_repeat(1D, 400) as weights",
    ]
    matrix_df = spark.range(10, numPartitions=10).selectExpr(*all_ones_exprs)
    original_to_arrow = type(matrix_df).toArrow
    max_task_rows = []

    def to_arrow_spy(sums_df):
        max_task_rows.append(get_max_rows_per_task(sums_df))
        return original_to_arrow(sums_df)

    monkeypatch.setattr(svd, "MAX_UNSUMMED_VALUES", 0)
    monkeypatch.setattr(svd, "TASK_VALUES", 500, raising=False)
    monkeypatch.setattr(type(matrix_df), "toArrow", to_arrow_spy)
    with session_settings(spark, ONE_SHUFFLE_PARTITION):
        gram_product = svd._gram_times(matrix_df, 10, np.arange(400), np.ones((400, 1)))
    np.testing.assert_array_equal(gram_product, np.full((400, 1), 4_000))
    assert max(max_task_rows) <= 80


def test_embedding_write_parallelism_scales_with_data_size(
    spark, tmp_path, monkeypatch, out
):
    data_dir = write_tables(
        tmp_path,
        traces=[
            make_trace(i, ts=at(i % 2), response="sail keel mast") for i in range(400)
        ],
    )
    monkeypatch.setattr(tfidf, "TASK_TEXT_BYTES", 1_500)
    monkeypatch.setattr(day_table, "TASK_ROWS", 50, raising=False)
    with session_settings(spark, ONE_SHUFFLE_PARTITION):
        rows = drift.response_embeddings(spark, data_dir, out).collect()
    assert sorted(row.trace_id for row in rows) == list(range(400))
    rows_per_file = (
        spark.read.parquet(f"{out}/embeddings")
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in rows_per_file) <= 80
