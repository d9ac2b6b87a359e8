"""Tests for sampling and train/test splits: exact sizes, uniformity and seeded reproducibility."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.draws import lot
from fleetgauge.operators import sampling
from fleetgauge.plans.audits.queries import cost_spot_check
from fleetgauge.plans.detection.queries import (
    sampled_groundedness_estimate,
    stratified_split,
)
from fleetgauge.plans.detection.signals import compute_sampled_groundedness
from fleetgauge.plans.drift.queries import daily_response_sample
from fleetgauge.sources.trace_store import read_traces
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import at, make_df, make_trace, write_tables


@pytest.fixture
def lopsided(spark):
    """Return skewed groups: one large, one of exactly 50 rows, one small, and a null group of mostly duplicates."""
    names = ["large"] * 5_000 + ["exact"] * 50 + ["small"] * 7 + [None] * 3_001
    return make_df(spark, trace_id=[*range(5_058), *[7_000] * 3_000], name=names)


@pytest.mark.parametrize("shortlist_factor", [sampling.SHORTLIST_FACTOR, 0.1])
def test_sample_takes_lowest_random_keys_per_group_even_with_too_few_candidates(
    lopsided, monkeypatch, shortlist_factor
):
    monkeypatch.setattr(sampling, "SHORTLIST_FACTOR", shortlist_factor)
    monkeypatch.setattr(sampling, "SHORTLIST_SPARE", 0)
    keyed_pdf = (
        lopsided.withColumn("lot", lot("sample", 1)).toPandas().drop_duplicates()
    )
    expected = (
        keyed_pdf.sort_values("lot").groupby("name", dropna=False).head(50).trace_id
    )
    sample = sampling.fixed_size_sample(
        lopsided.repartition(5), 50, 1, ["name"]
    ).collect()
    assert sorted(row.trace_id for row in sample) == sorted(expected)
    assert Counter(row.name for row in sample) == {
        "large": 50,
        "exact": 50,
        "small": 7,
        None: 2,
    }


def test_sample_is_uniform_over_ids_and_varies_by_seed(spark):
    traces_df = spark.range(40_000).toDF("trace_id")
    first_ids, second_ids = (
        set(sampling.fixed_size_sample(traces_df, 4_000, seed).toPandas().trace_id)
        for seed in (1, 2)
    )
    assert all(
        330 < count < 470
        for count in Counter(trace_id // 4_000 for trace_id in first_ids).values()
    )
    assert 330 < len(first_ids & second_ids) < 470


@pytest.mark.parametrize(("n", "positives"), [(1, 1), (4, 2), (10, 1), (5_003, 611)])
def test_holdout_has_exact_size_and_preserves_label_ratio(spark, n, positives):
    examples_df = spark.range(n).select(
        F.col("id").alias("trace_id"), (F.col("id") < positives).alias("label")
    )
    holdout = (
        sampling.stratified_holdout(examples_df, 0.3, 1)
        .where("split_name = 'test'")
        .collect()
    )
    assert len(holdout) == math.ceil(3 * n / 10)
    assert abs(sum(row.label for row in holdout) - len(holdout) * positives / n) < 1


def test_rejects_invalid_sample_size_and_holdout_fraction(spark):
    with pytest.raises(ValueError, match="at least 1"):
        sampling.fixed_size_sample(spark.range(1), 0, 1)
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.stratified_holdout(spark.range(1), 1.0, 1)


def test_split_includes_each_labelled_trace_once_and_ignores_row_order(
    spark, odd, odd_dir
):
    split = stratified_split(spark, odd_dir, seed=3).collect()
    labelled = brute_force.labelled(odd["traces"])
    assert_same_rows(
        [row[:2] for row in split],
        [(trace["trace_id"], trace["is_hallucination"]) for trace in labelled],
    )
    reordered_df = make_df(
        spark,
        trace_id=[row[0] for row in split[::-1]],
        label=[row[1] for row in split[::-1]],
    )
    assert_same_rows(sampling.stratified_holdout(reordered_df, 0.3, 3).collect(), split)


def test_daily_sample_is_balanced(spark, odd, odd_dir):
    population_counts = Counter(
        trace["ts"].date() for trace in brute_force.deduplicate_traces(odd["traces"])
    )
    sample_counts = Counter(
        row.date for row in daily_response_sample(spark, odd_dir, per_day=10).collect()
    )
    assert sample_counts == {
        day: min(count, 10) for day, count in population_counts.items()
    }


def test_daily_sample_is_representative_and_independent_of_other_days(spark, tmp_path):
    traces = [
        make_trace(i, ts=at(0, min(i // 500, 9)), model="large" if i % 5 else "small")
        for i in range(12_000)
    ]
    single_day_dir = write_tables(tmp_path / "alone", traces=traces + traces[:2_000])
    multi_day_dir = write_tables(
        tmp_path / "among",
        traces=[make_trace(-i, ts=at(1)) for i in range(1, 4_000)] + traces[::-1],
    )
    single_day_ids, multi_day_ids = (
        sorted(
            row.trace_id
            for row in daily_response_sample(spark, data_dir)
            .where("trace_id >= 0")
            .collect()
        )
        for data_dir in (single_day_dir, multi_day_dir)
    )
    assert single_day_ids == multi_day_ids and len(set(single_day_ids)) == 3_000
    for column in ("ts", "model"):
        sample_counts, population_counts = Counter(
            traces[i][column] for i in single_day_ids
        ), Counter(trace[column] for trace in traces)
        assert all(
            abs(sample_counts[value] / 3_000 - count / 12_000) <= 0.05
            for value, count in population_counts.items()
        )


def test_spot_check_matches_model_distribution_and_recomputes_costs(spark, sample_dir):
    sample = cost_spot_check(spark, sample_dir).collect()
    traces = brute_force.deduplicate_traces(
        brute_force.read_stored_rows(sample_dir, "traces")
    )
    assert len({row.trace_id for row in sample}) == len(sample) == 5_000
    for model, count in Counter(trace["model"] for trace in traces).items():
        assert np.mean([row.model == model for row in sample]) == pytest.approx(
            count / len(traces), abs=0.02
        )

    prices = {
        record["model"]: record
        for record in brute_force.read_stored_rows(sample_dir, "fleet_models")
    }
    for row in sample:
        if row.model not in prices or None in (
            row.prompt_tokens,
            row.completion_tokens,
        ):
            assert (row.expected_cost_usd, row.agrees) == (None, None)
            continue
        price = prices[row.model]
        cost = (
            row.prompt_tokens * price["price_in"]
            + row.completion_tokens * price["price_out"]
        ) / 1e6
        assert row.expected_cost_usd == cost
        assert row.agrees == (
            None if row.cost_usd is None else np.isclose(cost, row.cost_usd, rtol=1e-6)
        )


def test_groundedness_estimate_is_exact_for_small_groups(spark, odd, odd_dir):
    groups = {}
    for trace in brute_force.deduplicate_traces(odd["traces"]):
        if trace["status"] == "ok":
            groups.setdefault((trace["model"], trace["regime"]), []).append(
                brute_force.features(trace, [])[0]
            )
    expected = [
        (*key, len(values), len(values), np.mean(values))
        for key, values in groups.items()
    ]
    assert_same_rows(sampled_groundedness_estimate(spark, odd_dir).collect(), expected)


def test_groundedness_estimate_is_within_tolerance_for_sampled_groups(
    spark, sample_dir
):
    traces_df = read_traces(spark, sample_dir)
    exact, sampled = (
        sorted(compute_sampled_groundedness(traces_df, size).collect())
        for size in (10**6, 600)
    )
    assert [row.n for row in sampled] == [min(row.population, 600) for row in exact]
    assert [row.avg_groundedness for row in sampled] == pytest.approx(
        [row.avg_groundedness for row in exact], abs=0.02
    )
