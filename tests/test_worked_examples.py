"""Tests on small datasets with hand-computed results, independent of both the jobs and their reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from math import log

import pytest

from fleetgauge.plans.audits import queries as audits
from fleetgauge.plans.detection import queries as detection
from fleetgauge.plans.drift import queries as drift
from fleetgauge.plans.ingest import queries as ingest
from fleetgauge.plans.metrics import queries as metrics
from fleetgauge.plans.reporting import queries as reporting
from tests.support.compare import assert_same_rows
from tests.support.tables import at, make_delivery, release, make_trace, write_tables

DAY = [at(day).date() for day in range(8)]
COST = 0.00015

TIMED_OUT = {"status": "timeout", "is_timeout": True, "regime": "drift"}
ERRORED = {"status": "error", "is_error": True, "regime": "drift"}
OPERATIONS_TABLES = {
    "traces": [
        *[make_trace(1, latency_ms=100.0)] * 2,
        make_trace(
            2,
            tenant=None,
            latency_ms=300.0,
            is_hallucination=True,
            topic="stars",
            cost_usd=0.001,
            n_tool_calls=3,
        ),
        make_trace(
            3,
            ts=at(6),
            latency_ms=3000.0,
            regime="drift",
            is_hallucination=None,
            cost_usd=None,
            topic=None,
        ),
        make_trace(
            4,
            ts=at(7),
            latency_ms=5000.0,
            is_hallucination=True,
            prompt_tokens=None,
            **TIMED_OUT,
        ),
        make_trace(
            5,
            ts=at(7, seconds=59),
            model="other",
            tenant="south",
            latency_ms=None,
            total_tokens=1,
            **ERRORED,
        ),
    ],
    "legacy_traces": [make_trace(0, gateway="east")],
    "request_feed": [
        make_delivery(1, 1),
        make_delivery(
            2,
            1,
            ts=at(1),
            prompt_tokens=1,
            completion_tokens=99_999,
            timed_out=True,
            errored=True,
        ),
        make_delivery(3, 2, model="SMALL"),
        make_delivery(4, 9),
    ],
}
OPERATIONS_EXPECTED = {
    metrics.regime_rates: [
        ("baseline", 3, 0.0, 0.0, 1 / 3, 0.0, 0.0),
        ("drift", 3, 1 / 3, 1 / 3, 0.5, 1 / 3, 1 / 6),
    ],
    metrics.regime_tail_latency: [("small", 296.0, 3000.0, 3000 / 296, True)],
    metrics.rolling_latency_slo: [
        ("small", DAY[0], 3, 296.0, 0.0, 1.0),
        ("small", DAY[6], 4, 2919.0, 0.25, 2000 / 2919),
        ("small", DAY[7], 2, 4980.0, 1.0, 2000 / 4980),
    ],
    metrics.throughput_summary: [(2.0, 2.9, 3)],
    metrics.tenant_throughput: [
        ("north", 3, 1.0, 1.9, 2, at(0)),
        (None, 1, 1.0, 1.0, 1, at(0)),
        ("south", 1, 1.0, 1.0, 1, at(7)),
    ],
    metrics.topic_usage_by_regime: [
        ("baseline", "boats", False, 2, 2 / 3, 50.0, 0.0, 0.0),
        ("baseline", "stars", True, 1, 1 / 3, 50.0, 3.0, 1.0),
        ("drift", None, False, 1, 1 / 3, 50.0, 0.0, None),
        ("drift", "boats", False, 2, 2 / 3, 50.0, 0.0, 0.5),
    ],
    metrics.daily_model_scorecard: [
        (DAY[0], "small", 3, 296.0, 0.0, 0.0, 1 / 3, 0.85, "B", None),
        (DAY[6], "small", 1, 3000.0, 0.0, 0.0, None, None, "F", "B"),
        (DAY[7], "small", 1, 5000.0, 0.0, 1.0, 1.0, 0.08, "F", "F"),
        (DAY[7], "other", 1, None, 1.0, 0.0, 0.0, None, "F", None),
    ],
    metrics.fleet_quality_rollup: [
        (6, 0.0016, 0.5863 * 5 / 6, 0.5 * 5 / 6, "small", "other")
    ],
    metrics.metrics_report_job: [
        ("overview", None, 6, 751, 0.0016, 4920.0, 0.4),
        ("by_model", "small", 5, 750, 0.00145, 4920.0, 0.5),
        ("by_model", "other", 1, 1, COST, None, 0.0),
        ("by_day", "2026-01-01", 3, 450, 0.0013, 296.0, 1 / 3),
        ("by_day", "2026-01-07", 1, 150, None, 3000.0, None),
        ("by_day", "2026-01-08", 2, 151, 0.0003, 5000.0, 0.5),
        ("by_tenant", "north", 4, 600, 0.00045, 4940.0, 1 / 3),
        ("by_tenant", None, 1, 150, 0.001, 300.0, 1.0),
        ("by_tenant", "south", 1, 1, COST, None, 0.0),
    ],
    audits.cost_audit: [
        (2, "small", "mismatch", 0.001, COST),
        (3, "small", "missing_cost", None, COST),
        (4, "small", "missing_tokens", COST, None),
        (5, "other", "unpriced_model", COST, None),
    ],
    audits.derived_column_audit: [
        *((trace_id, "regime") for trace_id in (3, 4, 5)),
        (4, "timeout_latency"),
        (4, "label_on_failure"),
        (5, "total_tokens"),
    ],
    audits.duplicate_trace_ids: [(1, DAY[0], "north", 2, COST)],
    audits.rollup_reconciliation: [
        (rollup, num_groups, 6, 751, 0.0016, True)
        for rollup, num_groups in {
            "overview": 1,
            "by_model": 2,
            "by_day": 3,
            "by_tenant": 3,
        }.items()
    ],
    audits.tenant_roster_check: [
        (None, "unlisted", 1, 0.001),
        ("idle", "idle", 0, 0.0),
    ],
    audits.schema_and_null_profile: [
        ("traces", "tenant", True, True, 6, 1, 1 / 6),
        ("traces", "gateway", False, False, 6, 6, 1.0),
        ("legacy_traces", "tenant", True, True, 1, 0, 0.0),
        ("legacy_traces", "gateway", True, False, 1, 0, 0.0),
    ],
    ingest.merged_schema_read: [
        (DAY[0], 4, 3, 1, 1, 400, 200, 450, 0.00145),
        (DAY[6], 1, 1, 0, 1, 100, 50, 150, None),
        (DAY[7], 2, 2, 0, 2, 100, 100, 151, 0.0003),
    ],
    ingest.upsert_feed_into_store: [
        (1, DAY[1], "updated", "small", "timeout", 16_008, 0.032004),
        (2, DAY[0], "kept", "small", "ok", 150, 0.001),
        (3, DAY[6], "kept", "small", "ok", 150, None),
        (4, DAY[7], "kept", "small", "timeout", 150, COST),
        (5, DAY[7], "kept", "other", "error", 1, COST),
        (9, DAY[0], "inserted", "small", "ok", 150, COST),
    ],
    reporting.dashboard_tiles: [
        ("Total Traces", 6.0, "6"),
        ("Total Tokens", 751.0, "751"),
        ("Total Spend", 0.0016, "$0"),
        ("p99 Latency", 4920.0, "4.9s"),
        ("p50 Latency", 300.0, "300 ms"),
        ("Error rate", 1 / 6, "16.67%"),
        ("Timeout rate", 1 / 6, "16.67%"),
        ("Halluc rate", 0.4, "40.00%"),
        ("Tenants", 2.0, "2"),
        ("Models", 2.0, "2"),
    ],
    reporting.latency_band_panel: [
        (DAY[0], 0.1, 0.26, 0.296, None, False),
        (DAY[6], 3.0, 3.0, 3.0, None, False),
        (DAY[7], 5.0, 5.0, 5.0, None, False),
    ],
    reporting.model_spend_panel: [
        ("small", 1, 0.00145, 750, 1, 1),
        ("large", 2, None, None, 2, 2),
        ("late", 3, None, None, 3, 3),
        ("unused", 3, None, None, 4, 4),
    ],
}


def compute_divergences(actual, expected=(0.1,) * 10):
    """Return the PSI and KL divergence of the actual bin shares against the expected shares."""
    floored = [
        (max(a, 1e-6), max(e, 1e-6)) for a, e in zip(actual, expected, strict=True)
    ]
    return sum((a - e) * log(a / e) for a, e in floored), sum(
        a * log(a / e) for a, e in floored
    )


# The two baseline days contain the values 1 to 10, so each value falls in its own bin.
VALUES = [range(1, 6), range(6, 11), range(1, 11), [10, 10]]
SHARES = [
    [values.count(value) / len(values) for value in range(1, 11)] for values in VALUES
]
DRIFT_TABLES = {
    "traces": [
        make_trace(
            100 * day + i, ts=at(day), completion_tokens=value, latency_ms=float(value)
        )
        | {
            "prompt_tokens": None,
            "n_tool_calls": None,
            "regime": "drift" if day > 1 else "baseline",
        }
        | {"topic": "stars" if day == 3 else None if i > 4 else "boats"}
        | {"response": "the comet" if day > 1 else "The-boat, a" if value > 1 else None}
        for day, values in enumerate(VALUES)
        for i, value in enumerate(values)
    ]
}
METRICS = ("latency_ms", "completion_tokens")
DRIFT_EXPECTED = {
    drift.baseline_decile_edges: [
        (metric, decile, 10, 1 + 0.9 * decile)
        for metric in METRICS
        for decile in range(1, 10)
    ],
    drift.daily_bin_shares: [
        (
            metric,
            DAY[day],
            bin_index,
            VALUES[day].count(bin_index + 1),
            max(share, 1e-6),
            0.1,
            compute_divergences([share], [0.1])[0],
        )
        for metric in METRICS
        for day in range(4)
        for bin_index, share in enumerate(SHARES[day])
    ],
    drift.drift_alert_summary: [
        (
            metric,
            DAY[1],
            DAY[0],
            compute_divergences(SHARES[0])[0],
            3,
            0,
            [DAY[0], DAY[1], DAY[3]],
        )
        for metric in METRICS
    ],
    drift.model_latency_drift: [
        (
            "small",
            DAY[day],
            len(VALUES[day]),
            *compute_divergences(SHARES[day]),
            day != 2,
            False,
        )
        for day in range(4)
    ],
    reporting.drift_timeline_panel: [
        (
            DAY[day],
            len(VALUES[day]),
            mean,
            *compute_divergences(SHARES[day]),
            band,
            day == 0,
            False,
        )
        for day, (mean, band) in enumerate(
            [(3.0, "alert"), (8.0, "alert"), (5.5, "stable"), (10.0, "alert")]
        )
    ],
    drift.topic_mix_drift: [
        (
            DAY[day],
            len(VALUES[day]),
            *compute_divergences(shares, [1, 0, 0]),
            day > 1,
            False,
        )
        for day, shares in enumerate([[1, 0, 0], [1, 0, 0], [0.5, 0.5, 0], [0, 0, 1]])
    ],
    drift.baseline_idf: [
        (term, 9, 1 + log(11 / 10)) for term in ("the", "boat", "the boat")
    ],
    drift.emerging_response_terms: [
        ("comet", 1, 0, 12, compute_divergences([1], [0])[0], True),
        ("boat", 2, 9, 0, compute_divergences([0], [0.9])[0], False),
        ("the", 3, 9, 12, compute_divergences([1], [0.9])[0], True),
    ],
}

# The heuristic and the scorer both rank the labelled traces as 3, 2, 4, 1 (labels: true, false, true, false).
DETECTION_TABLES = {
    "traces": [
        *[make_trace(1, prompt="a b", response="a b")] * 2,
        make_trace(2, prompt="a b", response="a Surely"),
        make_trace(3, prompt="a b", response="a surely", is_hallucination=True),
        make_trace(
            4, prompt="a b", response="a b c", is_hallucination=True, regime="drift"
        ),
        make_trace(5, response="surely", **ERRORED),
    ],
    "score_log": [
        {"trace_id": trace_id, "scorer": "s", "score": score, "scored_at": at(0)}
        for trace_id, score in [
            (1, 0.1),
            (2, 0.6),
            (3, 1.0),
            (4, 0.3),
            (4, None),
            (5, 0.9),
            (99, 0.5),
        ]
    ],
    "detector_releases": [release(1, at(9), intercept=-1.0, w_hedge_count=2.0)],
}
DETECTION_EXPECTED = {
    detection.heuristic_detector_metrics: [
        (4, 0.5, 0.333333333, 2 / 3, 1.0, 0.8, 0.75, 5 / 6)
    ],
    detection.groundedness_by_model_day: [
        (DAY[0], "small", 5, 2 / 3, 1 / 3 + 0.03, 0.2)
    ],
    detection.hedge_term_usage: [
        ("surely", 1, 1, 1, 1.0, 2.0),
        *((term, 0, 0, 0, None, None) for term in ("so-they-say", "never-used")),
    ],
    detection.detector_release_comparison: [(1, 1, 0, 1, 2, 1.0, 0.5, 2 / 3, 0.75)],
    detection.scorer_best_threshold: [("s", 0.3, 2, 1, 0, 1, 2 / 3, 1.0, 0.8)],
    detection.scorer_pr_curve: [
        ("s", None, 0, 0, 1.0, 0.0),
        ("s", 1.0, 1, 0, 1.0, 0.5),
        ("s", 0.6, 1, 1, 0.5, 0.5),
        ("s", 0.3, 2, 1, 2 / 3, 1.0),
        ("s", 0.1, 2, 2, 0.5, 1.0),
    ],
    detection.scorer_ranking_metrics: [("s", 4, 2, 0.5, 0.75, 5 / 6, 5 / 3)],
    detection.scorer_metrics_by_slice: [
        ("s", "small", "baseline", 3, 1, 1.0, 1.0),
        ("s", "small", "drift", 1, 1, None, None),
    ],
    detection.threshold_carry_over: [
        ("s", "baseline", 1.0, 3, 1, 1.0, 1.0, 1.0),
        ("s", "drift", 1.0, 1, 0, 0.0, 0.0, 0.0),
    ],
    detection.score_histogram_panel: [
        (
            "s",
            label,
            bin_index,
            bin_index / 39,
            int(bin_index in nonempty_bins),
            19.5 * (bin_index in nonempty_bins),
        )
        for label, nonempty_bins in ((False, (3, 23)), (True, (11, 38)))
        for bin_index in range(39)
    ],
}

EXAMPLES = [
    (OPERATIONS_TABLES, OPERATIONS_EXPECTED),
    (DRIFT_TABLES, DRIFT_EXPECTED),
    (DETECTION_TABLES, DETECTION_EXPECTED),
]
EXPECTED = OPERATIONS_EXPECTED | DRIFT_EXPECTED | DETECTION_EXPECTED


@pytest.fixture(scope="module")
def running(spark, tmp_path_factory):
    def run_query(query, data_dir):
        result_df = query(spark, data_dir)
        is_profile = query is audits.schema_and_null_profile
        return (
            result_df.filter("column_name in ('tenant', 'gateway')")
            if is_profile
            else result_df
        ).collect()

    with ThreadPoolExecutor(6) as pool:
        cases = [
            (write_tables(tmp_path_factory.mktemp("worked"), **tables), expected)
            for tables, expected in EXAMPLES
        ]
        yield {
            query: pool.submit(run_query, query, data_dir)
            for data_dir, expected in cases
            for query in expected
        }


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_result(running, query):
    assert_same_rows(running[query].result(), EXPECTED[query])
