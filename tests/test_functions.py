"""Tests for column functions: text processing, grading, formatting and timestamp truncation."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions import display, text
from fleetgauge.functions.calendar import truncate_timestamp
from fleetgauge.functions.numeric import order_free_sum
from fleetgauge.functions.quality import grade, latency_health, with_quality
from tests.support import brute_force
from tests.support.odd_fleet import DST_GAP_TIMESTAMP
from tests.support.tables import make_df, make_table_df, make_trace

TEXTS = [
    None,
    "",
    " \t ",
    "a",
    " As-is  x_1 ÉTÉ, été\u3000ほし 🙂 4 42\r\nЁж ",
    "go go go stop go go",
]


def apply_column_function(spark, column_fn, values):
    return [
        row[0]
        for row in make_df(spark, value=values)
        .select(column_fn(F.col("value")))
        .collect()
    ]


def test_tokens_split_on_whitespace_and_preserve_case(spark):
    assert apply_column_function(spark, text.tokens, TEXTS) == [
        (value or "").split() for value in TEXTS
    ]


def test_terms_are_unigrams_and_bigrams_excluding_single_characters(spark):
    assert apply_column_function(spark, text.terms, ["As-is a DOG"]) == [
        ["as", "is", "dog", "as is", "is dog"]
    ]


def test_term_counts_match_brute_force(spark):
    term_counts = apply_column_function(spark, text.term_counts, TEXTS)
    assert term_counts == [
        sorted(brute_force.term_counts(value).items()) for value in TEXTS
    ]


def test_hashing_distributes_terms_uniformly(spark):
    numbers = " ".join(map(str, range(10, 8_010)))
    (term_counts,) = apply_column_function(
        spark, lambda column: text.term_counts(column, hashed=True), [numbers]
    )
    bin_counts = Counter(
        bucket * 8 // text.HASH_BUCKETS for bucket, tf in term_counts for _ in range(tf)
    )
    assert sorted(bin_counts) == list(range(8))
    assert all(1_800 < count < 2_200 for count in bin_counts.values())


def test_groundedness_is_jaccard_similarity_of_tokens(spark):
    prompts = ["a b c", "a b c", "a b c d", None, "a a"]
    responses = ["c b a", "x y z", "a b x y", " ", "A a"]
    pairs_df = make_df(spark, prompt=prompts, response=responses)
    similarities = pairs_df.select(
        text.jaccard(text.tokens("prompt"), text.tokens("response"))
    ).collect()
    assert [row[0] for row in similarities] == [1, 0, 1 / 3, 0, 1 / 2]


def test_empty_lexicon_has_no_matches(spark):
    assert apply_column_function(
        spark,
        lambda column: text.count_lexicon_matches(text.tokens(column), []),
        ["surely"],
    ) == [0]


def test_latency_health_is_capped_and_handles_zero(spark):
    assert apply_column_function(
        spark, latency_health, [0.0, 2_000.0, 8_000.0, None]
    ) == [1, 1, 0.25, None]


def test_grade_lower_bounds_are_inclusive(spark):
    assert apply_column_function(
        spark, grade, [0.9, 0.8999, 0.8, 0.7, 0.6, 0.5999, None]
    ) == list("ABBCDFF")


def test_grade_uses_rounded_score(spark):
    rates_df = make_df(
        spark,
        halluc_rate=[0.22231],
        error_rate=[0.0],
        timeout_rate=[0.0],
        p99_ms=[10.0],
    )
    assert with_quality(rates_df).select("quality_score", "grade").first() == (0.9, "A")


@pytest.mark.parametrize(
    ("style", "shown"),
    [
        (
            display.compact,
            {0: "0", 2.5: "2", 999.4: "999", 1_005: "1.00K", 1_015: "1.02K"},
        ),
        (display.compact, {3.4e6: "3.40M", 2e15: "2000000.00B"}),
        (display.dollars, {7_529.47: "$7.53K", 0.5: "$0", None: None}),
        (
            display.percent,
            {
                0.024: "2.40%",
                0.02405: "2.40%",
                0.02415: "2.42%",
                0: "0.00%",
                1: "100.00%",
            },
        ),
        (display.seconds, {5_250: "5.2s", 5_350: "5.4s", 20.0: "0.0s"}),
        (display.milliseconds, {312.5: "312 ms", 313.5: "314 ms", 12_345: "12345 ms"}),
    ],
)
def test_formatters_round_half_to_even(spark, style, shown):
    assert apply_column_function(spark, style, list(shown)) == list(shown.values())


def test_truncate_timestamp_handles_dst_gap_and_pre_epoch_values(spark):
    timestamps = [DST_GAP_TIMESTAMP, datetime(1969, 12, 31, 23, 59, 59)]
    hours = (
        make_table_df(spark, "traces", [make_trace(1, ts=ts) for ts in timestamps])
        .select(truncate_timestamp("hour"))
        .collect()
    )
    assert [row[0] for row in hours] == [
        ts.replace(minute=0, second=0) for ts in timestamps
    ]


def test_order_free_sum_is_identical_across_row_orders(spark):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 7) for _ in range(500)]
    sums = {
        apply_column_function(spark, order_free_sum, rng.sample(values, len(values)))[0]
        for _ in range(3)
    }
    assert list(sums) == [pytest.approx(sum(values), abs=1e-8)]
