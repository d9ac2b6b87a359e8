"""Tests for text embeddings and drift against a dense linear algebra reference on the same rows."""

from datetime import date

import numpy as np
import pytest

from fleetgauge.functions.text import HASH_BUCKETS
from fleetgauge.operators import lanczos, svd, tfidf
from fleetgauge.operators.tfidf import TfidfModel, count_terms
from fleetgauge.plans.drift import monitor, queries, text
from fleetgauge.settings import CUTOVER_DATE
from fleetgauge.sources.trace_store import read_traces
from tests.support import brute_force
from tests.support.compare import assert_same_rows, data_files
from tests.support.sessions import (
    PLAIN_SHUFFLE_CONF,
    get_max_rows_per_task,
    session_settings,
)
from tests.support.tables import at, make_df, make_trace, write_tables


@pytest.fixture(params=["broadcast vocabulary", "shuffled vocabulary"])
def any_vocabulary(request, monkeypatch):
    if request.param == "shuffled vocabulary":
        monkeypatch.setattr(tfidf, "COMMON_TERMS", 40)
        monkeypatch.setattr(lanczos, "BLOCK_CELLS", 500)


@pytest.fixture(scope="module")
def traces(odd):
    return brute_force.deduplicate_traces(odd["traces"])


def compute_expected_scores(traces, column, floor=1e-6):
    return brute_force.text_scores(
        [trace[column] for trace in traces], brute_force.baseline_mask(traces), floor
    )


def compute_baseline_svd(traces):
    is_baseline = brute_force.baseline_mask(traces)
    matrix, terms = brute_force.tfidf_matrix(
        [trace["response"] for trace in traces], is_baseline
    )
    is_baseline_term = matrix[is_baseline].any(axis=0)
    return (
        np.linalg.svd(matrix[is_baseline][:, is_baseline_term], full_matrices=False),
        np.array(terms)[is_baseline_term],
    )


def corpus(spark, texts, hashed=False, **columns):
    return count_terms(
        make_df(spark, trace_id=list(range(len(texts))), text=texts, **columns),
        "text",
        hashed,
    )


def test_hashing_preserves_total_term_counts(spark, traces, odd_dir):
    rows = sorted(queries.hashed_term_counts(spark, odd_dir).collect())
    assert [row.trace_id for row in rows] == [trace["trace_id"] for trace in traces]
    vectors_by_term_counts = {}
    for row, trace in zip(rows, traces):
        counts = brute_force.term_counts(trace["response"])
        assert row.n_terms == sum(row.counts) == counts.total()
        assert row.buckets == sorted(set(row.buckets)) and all(
            0 <= bucket < HASH_BUCKETS for bucket in row.buckets
        )
        assert (
            vectors_by_term_counts.setdefault(frozenset(counts.items()), row[2:])
            == row[2:]
        )


def test_leading_component_matches_dense_svd(spark, traces, odd_dir):
    decomposition, terms = compute_baseline_svd(traces)
    expected = [
        (term, abs(loading), decomposition.S[0])
        for term, loading in zip(terms, decomposition.Vh[0])
    ]
    assert_same_rows(
        queries.baseline_leading_component(spark, odd_dir).collect(), expected, 1e-7
    )


@pytest.mark.usefixtures("any_vocabulary")
def test_scores_match_dense_reference_and_are_equal_for_identical_texts(
    spark, traces, odd_dir
):
    rows = sorted(queries.response_drift_scores(spark, odd_dir).collect())
    trace_ids = [trace["trace_id"] for trace in traces]
    days = [trace["ts"].date() for trace in traces]
    expected = list(
        zip(
            trace_ids,
            days,
            brute_force.baseline_mask(traces),
            compute_expected_scores(traces, "response"),
        )
    )
    assert_same_rows(rows, expected, 1e-7)
    scored_texts = {(trace["response"], row.score) for trace, row in zip(traces, rows)}
    assert len(scored_texts) == len(dict(scored_texts))


def test_prompt_timeline_matches_dense_reference(spark, traces, odd_dir):
    expected = brute_force.drift_timeline(
        traces, compute_expected_scores(traces, "prompt", floor=1e-12)
    )
    assert_same_rows(
        queries.prompt_drift_timeline(spark, odd_dir).collect(), expected, 1e-7
    )


def test_drift_timeline_is_computed_independently_per_tenant(spark, traces, odd_dir):
    expected = []
    for tenant in {trace["tenant"] for trace in traces}:
        tenant_traces = [trace for trace in traces if trace["tenant"] == tenant]
        baseline_days = {
            trace["ts"].date()
            for trace, is_baseline in zip(
                tenant_traces, brute_force.baseline_mask(tenant_traces)
            )
            if is_baseline
        }
        tenant_timeline = brute_force.drift_timeline(
            tenant_traces, compute_expected_scores(tenant_traces, "response")
        )
        expected += [
            (tenant, *row, row[0] in baseline_days, row[1] >= 100)
            for row in tenant_timeline
        ]
    assert_same_rows(
        queries.tenant_response_drift(spark, odd_dir).collect(), expected, 1e-4
    )


@pytest.mark.parametrize("common_terms", [tfidf.COMMON_TERMS, 2])
def test_grouped_fit_handles_single_document_tied_components_and_empty_vocabulary(
    spark, monkeypatch, common_terms
):
    monkeypatch.setattr(tfidf, "COMMON_TERMS", common_terms)
    texts = ["aa bb", "aa", "bb", "?", "aa", "aa bb", "aa cc"]
    documents_df = corpus(
        spark, texts, tenant=["one", "tied", "tied", "mute", None, None, None]
    )
    rows = (
        TfidfModel.fit_embedding(documents_df, ["tenant"])
        .score(documents_df)
        .orderBy("trace_id")
        .collect()
    )
    expected = [
        1,
        0.5**0.5,
        0.5**0.5,
        0,
        *brute_force.text_scores(texts[4:], np.ones(3, bool)),
    ]
    assert [row.score for row in rows] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("limit", "lowered"), [("MAX_BASIS", 6), ("MAX_UNSUMMED_VALUES", 0)]
)
def test_svd_finds_leading_vector_when_size_limit_is_reached(
    spark, traces, monkeypatch, limit, lowered
):
    monkeypatch.setattr(svd, limit, lowered)
    texts = [trace["prompt"] for trace in traces[:60]]
    documents_df = corpus(spark, texts, hashed=True)
    rows = (
        TfidfModel.fit_embedding(documents_df)
        .score(documents_df)
        .orderBy("trace_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        brute_force.text_scores(texts, np.ones(60, bool)), abs=1e-8
    )


def test_skewed_out_of_vocabulary_term_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "COMMON_TERMS", 1)
    model = TfidfModel.fit(corpus(spark, ["aa bb", "aa cc"]))
    skewed_df = count_terms(
        spark.range(32_000, numPartitions=16).selectExpr(
            "id as trace_id", "'zz' as text"
        ),
        "text",
    )
    with session_settings(spark, PLAIN_SHUFFLE_CONF):
        assert get_max_rows_per_task(model._look_up(skewed_df)) <= 8_000


def test_prompt_scores_below_response_floor_are_preserved(spark, tmp_path):
    chained_prompts = ["aa"] * 60 + ["aa bb", "bb cc", "cc dd", "dd ee"]
    traces = [
        make_trace(i, ts=at(i % 2), prompt=prompt)
        for i, prompt in enumerate(chained_prompts)
    ]
    traces.append(make_trace(99, ts=at(2), prompt="dd"))
    last_score = sorted(
        queries.prompt_drift_timeline(
            spark, write_tables(tmp_path, traces=traces)
        ).collect()
    )[-1].score_mean
    assert 0 < last_score < 1e-6 and last_score == pytest.approx(
        compute_expected_scores(traces, "prompt", floor=0)[-1], rel=1e-3
    )


def test_attribution_computes_leave_one_slice_out_psi_for_drifting_days(
    spark, brief, brief_dir
):
    traces = brute_force.deduplicate_traces(brief["traces"])
    scores = compute_expected_scores(traces, "response")
    is_baseline = brute_force.baseline_mask(traces)
    compute_shares = brute_force.decile_shares(scores[is_baseline])

    def compute_psi(mask):
        actual = compute_shares(scores[mask])
        expected = compute_shares(scores[is_baseline])
        return float((actual - expected) @ np.log(actual / expected))

    expected = []
    for day in {trace["ts"].date() for trace in traces}:
        day_mask = np.array([trace["ts"].date() == day for trace in traces])
        for dimension in (
            ("model", "tenant", "topic", "user_id")
            if compute_psi(day_mask) >= 0.1
            else ()
        ):
            slice_values = np.array(
                [
                    None if trace[dimension] is None else str(trace[dimension])
                    for trace in traces
                ],
                object,
            )
            for value in set(slice_values[day_mask]):
                slice_mask = day_mask & (slice_values == value)
                remaining_mask = day_mask & (slice_values != value)
                remaining_psi = (
                    compute_psi(remaining_mask) if remaining_mask.any() else None
                )
                band = (
                    remaining_psi
                    if remaining_psi is None
                    else (
                        "alert"
                        if remaining_psi >= 0.25
                        else "watch" if remaining_psi >= 0.1 else "stable"
                    )
                )
                expected.append(
                    (
                        day,
                        dimension,
                        value,
                        slice_mask.sum(),
                        compute_psi(day_mask),
                        remaining_psi,
                        band,
                    )
                )
    assert_same_rows(
        queries.drift_alert_attribution(spark, brief_dir).collect(), expected, 1e-7
    )


def test_downsampled_drift_metrics_stay_within_error_bounds(spark, tmp_path):
    rng = np.random.default_rng(0)
    vocabulary = np.array("sail keel mast rope deck helm orbit comet".split())
    traces = [
        make_trace(
            10_000 * day + i,
            ts=at(day),
            response=" ".join(vocabulary[rng.integers(vocab_size, size=3 + i % 6)]),
        )
        for day, vocab_size in enumerate([6, 6, 6, 7])
        for i in range(4_500)
    ]
    actual = queries.response_drift_job(
        spark, write_tables(tmp_path, traces=traces)
    ).collect()
    for row, (_, _, mean, psi, kl, *_) in zip(
        actual,
        brute_force.drift_timeline(traces, compute_expected_scores(traces, "response")),
    ):
        assert (row.n, row.score_mean) == (3_000, pytest.approx(mean, rel=0.2))
        assert (
            abs(row.psi - psi) <= 0.03 + 0.3 * psi
            and abs(row.kl - kl) <= 0.03 + 0.3 * kl
        )
    assert [row.alert for row in actual] == [False, False, False, True]


def test_embedding_dimensions_beyond_baseline_rank_are_zero(spark):
    documents_df = corpus(spark, ["aa bb cc", "aa bb cc", "dd ee"], hashed=True)
    rows = (
        TfidfModel.fit_embedding(documents_df, dimensions=4)
        .embed(documents_df, 4)
        .orderBy("trace_id")
        .collect()
    )
    np.testing.assert_allclose(
        [row.embedding for row in rows], np.eye(4)[[0, 0, 1]], atol=1e-9
    )


def test_embeddings_span_leading_components_and_saved_model_reproduces_them(
    spark, traces, odd_dir, out
):
    rows = sorted(queries.response_embeddings(spark, odd_dir, out).collect())
    assert [row.is_baseline for row in rows] == list(brute_force.baseline_mask(traces))
    assert max(np.linalg.norm(row.embedding) for row in rows) <= 1

    baseline = np.array([row.embedding for row in rows if row.is_baseline])
    column_norms = np.linalg.norm(baseline, axis=0)
    np.testing.assert_allclose(
        column_norms, compute_baseline_svd(traces)[0].S[:8], rtol=0.02
    )
    np.testing.assert_allclose(
        baseline.T @ baseline / np.outer(column_norms, column_norms),
        np.eye(8),
        atol=1e-6,
    )

    assert len(data_files(f"{out}/embeddings")) == len(
        {trace["ts"].date() for trace in traces}
    )
    loaded_model = TfidfModel.load(spark, f"{out}/embedding_model")
    recomputed_df = loaded_model.embed(
        text.documents(
            read_traces(spark, odd_dir), "response", hashed=loaded_model.hashed
        ),
        8,
    )
    assert sorted(recomputed_df.collect()) == [
        (row.trace_id, row.embedding) for row in rows
    ]


def test_drift_job_approximates_unhashed_timeline(spark, traces, odd_dir):
    actual = queries.response_drift_job(spark, odd_dir).collect()
    expected = brute_force.drift_timeline(
        traces, compute_expected_scores(traces, "response")
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row.score_mean for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.05
    )


def test_drift_job_alerts_from_cutover_and_reports_it_in_summary(
    spark, sample_dir, out
):
    timeline = queries.response_drift_job(spark, sample_dir, out).collect()
    psi_before, psi_after = (
        [row.psi for row in timeline if (row.date < CUTOVER_DATE) == is_before]
        for is_before in (True, False)
    )
    assert max(psi_before) < 0.25 <= max(psi_after)
    assert np.mean(psi_after) > np.mean(psi_before) + 0.1

    summary = monitor.SUMMARY_REPORT.read(spark, out).first()
    assert (
        summary.first_alert_day
        == CUTOVER_DATE
        == timeline[summary.cutover_day_index].date
    )
    assert summary.n_alert_days == sum(row.alert for row in timeline)
    assert summary.baseline_days == [date(2026, 1, day) for day in range(1, 25)]
