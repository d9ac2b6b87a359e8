"""A small synthetic fleet dataset covering the edge cases that the table schemas allow."""

import random
from datetime import datetime, timedelta

from tests.support.tables import HEDGES, at, make_delivery, make_trace

TENANTS = [
    "north",
    "north",
    "south",
    "North",
    "south ",
    "",
    None,
    'ø, "labs"',
    "two\nlines",
    "#1",
    "a\\b",
    "null",
]
KEYWORDS = {
    "boats": "sail keel mast hull deck río anchor".split(),
    "stars": "orbit comet звезда nova dwarf ほしぞら x_ray".split(),
    "bread": "yeast crust flour oven dough 42nd crumb".split(),
    None: "this that other thing".split(),
}
SEPARATORS = [" "] * 12 + [
    "  ",
    "\t",
    "\r\n",
    "\u00a0",
    "\u3000",
    ", ",
    "-",
    " a ",
    " 🙂 ",
]
EDGE_CASE_TEXTS = [None, "", " \t ", "?", "x", "Quota used up", "SURELY surely, surely"]
NULLABLE_COLUMNS = "user_id prompt_tokens completion_tokens total_tokens latency_ms cost_usd n_tool_calls".split()

# This local time does not exist in America/New_York because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 15)


def generate_edge_case_tables(days):
    """Return rows keyed by table name, with traffic on the given days of the year."""
    rng = random.Random(7)
    unique_traces = [_generate_trace(rng, days, trace_id) for trace_id in range(1, 601)]
    unique_traces += [
        make_trace(601, ts=DST_GAP_TIMESTAMP, regime="canary", status="cancelled"),
        make_trace(
            602,
            ts=at(44),
            model="silent",
            latency_ms=None,
            cost_usd=None,
            is_hallucination=None,
            tenant="mute",
        ),
        make_trace(
            603,
            prompt_tokens=2**31 - 1,
            completion_tokens=2**31 - 1,
            latency_ms=-5.0,
            n_tool_calls=-1,
        ),
        make_trace(
            604,
            completion_tokens=-3,
            is_error=True,
            is_timeout=True,
            response=" ".join(["keel mast"] * 3_000),
        ),
        make_trace(-605, ts=at(1, 0), user_id=2**40),
    ]
    traces = unique_traces + rng.choices(unique_traces, k=20) + [unique_traces[0]] * 300
    rng.shuffle(traces)
    scores, reviews = _generate_scores_and_reviews(rng, unique_traces)
    legacy_traces = [
        _generate_trace(rng, range(-3, 2), 900 + i)
        | {"gateway": rng.choice(["edge", None])}
        for i in range(30)
    ]
    vectors = [_generate_embedding_row(rng, trace) for trace in unique_traces[:400]]
    return {
        "traces": traces,
        "request_feed": [
            _generate_delivery(rng, days, delivery_id)
            for delivery_id in rng.sample(range(1, 401), 400)
        ],
        "legacy_traces": legacy_traces + legacy_traces[:2],
        "score_log": scores,
        "trace_reviews": reviews,
        "trace_vectors": vectors + vectors[:9],
    }


def _generate_text(rng, topic, extra_words=()):
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_TEXTS)
    words = rng.choices(
        KEYWORDS[topic] + ["the", "The", f"tk{rng.randrange(99)}"],
        k=rng.randrange(3, 14),
    )
    return "".join(word + rng.choice(SEPARATORS) for word in [*words, *extra_words])


def _generate_trace(rng, days, trace_id):
    day = rng.choice(days)
    topic = rng.choice(
        ["boats", "boats", "bread", None] if day < 40 else ["stars", "stars", "boats"]
    )
    status = "ok" if trace_id == 1 else rng.choice(["ok"] * 12 + ["error", "timeout"])
    is_hallucination = rng.random() < 0.25
    values = {
        "ts": at(day, rng.randrange(24), seconds=rng.uniform(0, 120)),
        "model": rng.choice(
            ["large", "small", "small", "unpriced"] + ["late"] * (day > 35)
        ),
        "tenant": rng.choice(TENANTS),
        "user_id": rng.randrange(25),
        "topic": topic,
        "prompt": _generate_text(rng, topic),
        "response": _generate_text(
            rng,
            "bread" if is_hallucination and rng.random() < 0.7 else topic,
            rng.choices(HEDGES[:2], k=rng.randrange(2 + 4 * is_hallucination)),
        ),
        "completion_tokens": rng.choice(
            [50, rng.randrange(1, 400 if day < 40 else 900)]
        ),
        "prompt_tokens": rng.choice([100, 100, rng.randrange(5, 500)]),
        "latency_ms": rng.choice([0.0, 30_000.0] + [rng.lognormvariate(6, 1)] * 30),
        "n_tool_calls": rng.choice([0] * 7 + [1, 3]),
        "status": status,
        "is_error": status == "error",
        "is_timeout": status == "timeout",
        "is_hallucination": (
            is_hallucination if trace_id == 1 or rng.random() < 0.85 else None
        ),
        "regime": "drift" if day >= 39 else "baseline",
    }
    return make_trace(
        trace_id,
        **values | {column: None for column in NULLABLE_COLUMNS if rng.random() < 0.04},
    )


def _generate_delivery(rng, days, delivery_id):
    trace_id = rng.choice([1, rng.randrange(560, 760), rng.randrange(560, 760)])
    values = _generate_trace(rng, days, trace_id)
    values |= {
        "received_at": values["ts"]
        + timedelta(seconds=rng.choice([-1, 2, 3_600, 3_601, 90_000])),
        "errored": rng.choice([False] * 5 + [True, None]),
        "timed_out": rng.choice([False] * 5 + [True, None]),
        "flagged": values["is_hallucination"],
    }
    edge_cases = [
        {"trace_id": None},
        {"ts": None},
        {"ts": DST_GAP_TIMESTAMP},
        {"model": None},
        {"model": "SMALL"},
        {"prompt_tokens": 3_000_000_000},
        {"completion_tokens": -1},
    ]
    for overrides in edge_cases:
        values |= overrides if rng.random() < 0.03 else {}
    return make_delivery(delivery_id, **values)


def _generate_scores_and_reviews(rng, traces):
    scores, reviews = [], []
    for trace in traces[:450] + [traces[0]] * 60 + [make_trace(9_999)]:
        raw_score = rng.gauss(0.65 if trace["is_hallucination"] else 0.35, 0.25)
        scored_at = trace["ts"] + timedelta(hours=rng.randrange(3))
        score_by_scorer = {
            "fine": raw_score,
            "coarse": min(max(round(raw_score * 4) / 4, 0.0), 1.0),
            'lazy, "one"': None,
        }
        if trace["is_hallucination"] is not None:
            score_by_scorer[
                "only-made-up" if trace["is_hallucination"] else "only-grounded"
            ] = round(raw_score, 1)
        scores += [
            {
                "trace_id": trace["trace_id"],
                "scorer": scorer,
                "score": score,
                "scored_at": scored_at,
            }
            for scorer, score in score_by_scorer.items()
        ]
        for _ in range(rng.randrange(3)):
            delay = timedelta(
                hours=rng.choice([0, 5, 5, 72]), microseconds=rng.choice([-1, 0, 0, 1])
            )
            verdict = rng.choice([trace["is_hallucination"]] * 4 + [True, False, None])
            ids = {
                "review_id": len(reviews) * 37 % 1_009,
                "trace_id": trace["trace_id"],
            }
            reviews.append(ids | {"reviewed_at": scored_at + delay, "verdict": verdict})
    return scores + scores[:30], reviews + reviews[:10]


def _generate_embedding_row(rng, trace):
    values = [rng.gauss(-0.4 if i < 4 else 0.0, 0.3) for i in range(16)]
    embedding = rng.choice(
        [values] * 30 + [None, [], values[:8], [0.0] * 16, [None, *values[1:]]]
    )
    return {"trace_id": trace["trace_id"], "ts": trace["ts"], "embedding": embedding}
