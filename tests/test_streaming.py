"""Tests that streaming queries match their batch results despite out-of-order input and a mid-run restart."""

import random
from pathlib import Path

import numpy as np
import pytest

from fleetgauge.plans.ingest.queries_sql import FEED_QUARANTINE, LAND_TRACES
from fleetgauge.plans.metrics.queries_sql import MODEL_SCORECARD
from fleetgauge.sources.trace_store import trace_store
from fleetgauge.streaming import queries, queries_sql, review_match, runner
from fleetgauge.streaming.runner import Pace
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.stops import stopped_at
from tests.support.tables import append_parquet_file, at, make_trace, write_tables

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def run_roughly(spark, brief, tmp_path, out):
    """Stream tables in three randomly ordered parts, restarting after the second is written but not committed."""

    def run_with_restart(query, *streamed_tables):
        data_dir = tmp_path / "data"
        shuffled = {
            name: random.Random(name).sample(brief[name], len(brief[name]))
            for name in streamed_tables
        }
        write_tables(
            data_dir, **brief | {name: rows[0::3] for name, rows in shuffled.items()}
        )
        for name, rows in shuffled.items():
            append_parquet_file(data_dir, name, rows[1::3])
        with stopped_at(runner.StreamJob, "_hand_over", call=2, after=True):
            query(spark, str(data_dir), out, ONE_FILE_PER_BATCH)

        for name, rows in shuffled.items():
            append_parquet_file(data_dir, name, rows[2::3])
        if "traces" not in streamed_tables:
            # These traces would change the baseline if the stream refitted it on restart.
            append_parquet_file(
                data_dir,
                "traces",
                [
                    make_trace(5_000 + i, completion_tokens=1, response="nova")
                    for i in range(500)
                ],
            )
        return query(spark, str(data_dir), out, ONE_FILE_PER_BATCH)

    return run_with_restart


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (queries.stream_hourly_cube, ["traces"]),
        (queries.stream_inline_scoring, ["traces"]),
        (queries.stream_requests_per_minute, ["request_feed"]),
        (queries.stream_drift_alerts, ["request_feed"]),
        (queries.stream_score_review_match, ["score_log", "trace_reviews"]),
    ],
)
def test_stream_matches_batch_result(run_roughly, brief_dir, query, streamed):
    assert_matches_sql(
        run_roughly(query, *streamed),
        getattr(queries_sql, query.__name__.upper()),
        brief_dir,
    )


def test_streaming_ingest_produces_same_store_as_batch_ingest(
    spark, run_roughly, brief_dir, out
):
    run_roughly(queries.stream_land_traces, "request_feed")
    assert_matches_sql(trace_store(spark, out).read(), LAND_TRACES, brief_dir)
    invalid_df = (
        spark.read.parquet(f"{out}/quarantine")
        .filter("reason != 'superseded'")
        .select("delivery_id", "reason")
    )
    statement = f"select delivery_id, reason from ({FEED_QUARANTINE}) where reason != 'superseded'"
    assert_matches_sql(invalid_df, statement, brief_dir)


def test_streamed_responses_are_scored_without_refitting_model(run_roughly, brief):
    traces = brute_force.deduplicate_traces(brief["traces"])
    feed = brief["request_feed"]
    is_baseline = np.append(brute_force.baseline_mask(traces), [False] * len(feed))
    scores = brute_force.text_scores(
        [row["response"] for row in traces + feed], is_baseline
    )[len(traces) :]
    expected = [
        (delivery["delivery_id"], delivery["trace_id"], score)
        for delivery, score in zip(feed, scores)
    ]
    assert_same_rows(
        run_roughly(queries.stream_response_drift_scores, "request_feed").collect(),
        expected,
        1e-7,
    )


def test_streaming_scorecard_has_exact_rates_and_approximate_p99(
    run_roughly, brief_dir
):
    scorecards = run_roughly(queries.stream_model_scorecard, "traces").collect()
    _, expected_rates = run_sql(
        f"select model, traces, columns('.*_rate') from ({MODEL_SCORECARD})", brief_dir
    )
    assert_same_rows([row[:5] for row in scorecards], expected_rates)

    statement = "select model, list(latency_ms) from traces where latency_ms is not null group by all"
    latencies_by_model = dict(run_sql(statement, brief_dir)[1])
    assert [row[5:] for row in scorecards if row.model not in latencies_by_model] == [
        (None, None, "F")
    ]
    for row in (row for row in scorecards if row.model in latencies_by_model):
        values = np.array(latencies_by_model[row.model])
        rank_tolerance = 0.005 * len(values) + 1
        assert (
            (values < row.p99_ms).sum() + 1 - rank_tolerance
            <= 0.99 * len(values)
            <= (values <= row.p99_ms).sum() + rank_tolerance
        )
        score_components = [
            1 - row.halluc_rate,
            1 - row.error_rate - row.timeout_rate,
            2_000 / max(row.p99_ms, 2_000),
        ]
        assert row.quality_score == round(
            np.dot([0.45, 0.35, 0.20], score_components), 4
        )


def test_counts_millions_of_pairs_for_one_trace_without_materializing_them(spark):
    base_df = spark.range(4_000).selectExpr(
        "id", "1L as trace_id", "make_dt_interval(0, 0, 0, id) as delay"
    )
    scores_df = base_df.selectExpr(
        "trace_id",
        "'fine' as scorer",
        "id / 4000 as score",
        "timestamp_ntz'2026-01-01' + delay as scored_at",
    )
    reviews_df = base_df.selectExpr(
        "trace_id",
        "id as review_id",
        "id < 1000 as verdict",
        "timestamp_ntz'2026-01-02' + delay as reviewed_at",
    )
    pairs_df = review_match.matched_pairs(
        review_match.union_score_and_review_events(scores_df, reviews_df)
    )
    assert pairs_df.count() == 8_000
    assert review_match.compute_daily_precision(pairs_df).first()[2:] == (
        2_000_000,
        6_000_000,
        2_000_000,
        6_000_000,
        0.25,
        0.5,
    )


def test_get_reviews_for_score_returns_matched_reviews(spark, tmp_path, out):
    timestamps = [at(0, 11), at(0), at(3), at(3), at(3, minutes=1)]
    reviews = [
        {"review_id": i, "trace_id": 1, "reviewed_at": ts, "verdict": i > 2}
        for i, ts in enumerate(timestamps)
    ]
    ignored_reviews = [
        reviews[1],
        reviews[1] | {"review_id": 8, "trace_id": 2},
        reviews[1] | {"review_id": 9, "verdict": None},
    ]
    score = {"trace_id": 1, "scorer": "s", "score": 0.9, "scored_at": at(0)}
    data_dir = write_tables(
        tmp_path / "data", score_log=[score], trace_reviews=reviews + ignored_reviews
    )
    assert queries.stream_score_review_match(spark, data_dir, out).first()[2:4] == (
        1,
        2,
    )
    assert sorted(
        row.review_id
        for row in review_match.get_reviews_for_score(spark, out, 1, at(0)).collect()
    ) == [1, 2, 3]


@pytest.mark.parametrize(
    "query", [queries.stream_hourly_cube, queries.stream_inline_scoring]
)
def test_deduplication_does_not_use_state_store(spark, tmp_path, out, query):
    assert (
        query(
            spark, write_tables(tmp_path / "data", traces=[make_trace(1)] * 2), out
        ).count()
        == 1
    )
    assert not list(Path(out, "_progress").glob("*/state"))


def test_rejects_missing_table_or_trace_store_as_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        queries.stream_model_scorecard(spark, str(tmp_path / "nowhere"))
    (tmp_path / "traces").mkdir()
    with pytest.raises(FileNotFoundError, match="a store cannot be streamed"):
        queries.stream_hourly_cube(spark, str(tmp_path))
