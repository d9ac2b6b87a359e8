"""Tests for exact percentiles and running totals across all size-dependent execution paths."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import joins, quantiles
from fleetgauge.operators.running import with_running_totals, with_bucket_index
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

PERCENTS = {f"p{percent}": percent for percent in (0, 10, 50, 99, 100)}


@pytest.fixture(params=["plain", "crowded bands", "no broadcast"])
def any_path(request, monkeypatch):
    if request.param == "crowded bands":
        monkeypatch.setattr(quantiles, "CROWDED_BAND_ROWS", 5)
    if request.param == "no broadcast":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)


@pytest.mark.usefixtures("any_path")
@pytest.mark.parametrize("number_type", [np.float32, np.float64, np.int64])
def test_percentiles_match_numpy(spark, number_type):
    rng = np.random.default_rng(0)
    groups = {
        "long tail": rng.lognormal(6, 2, 3_000),
        "both signs": np.append(rng.normal(0, 50, 700), [0.0, -0.0, 5e-324, -1e15]),
        "mostly tied": np.append(np.zeros(2_000), rng.integers(1, 4, 30)),
        "one band": 1_000 + rng.random(500) * 1e-3,
        "": np.array([3.0, 8.0]),
        None: np.array([7.0]),
    }
    groups = {name: values.astype(number_type) for name, values in groups.items()}
    names = [name for name, values in groups.items() for _ in values]
    df = make_df(spark, name=names, amount=np.concatenate(list(groups.values())))
    expected = [
        (name, *np.percentile(values.astype(float), [*PERCENTS.values()]))
        for name, values in groups.items()
    ]
    assert_same_rows(
        quantiles.exact_percentiles(df, "amount", ["name"], PERCENTS).collect(),
        expected,
    )


def test_nulls_are_excluded_from_percentiles_but_included_in_row_counts(spark):
    df = make_df(spark, name=["a", "a", "a", "b"], amount=[1.0, None, 2.0, None])
    result_df = quantiles.exact_percentiles(
        df, "amount", ["name"], {"median": 50}, [F.count("*").alias("size")]
    )
    assert sorted(result_df.collect()) == [("a", 1.5, 3), ("b", None, 1)]


@pytest.mark.usefixtures("any_path")
def test_hash_collisions_do_not_merge_groups(spark):
    # Spark's hash functions skip nulls, so these two groups collide on the hashed lookup key.
    amounts = [*np.arange(1.0, 102), *np.arange(31.0, 132)]
    df = make_df(
        spark,
        first=["x"] * 101 + [None] * 101,
        second=[None] * 101 + ["x"] * 101,
        amount=amounts,
    )
    result_df = quantiles.exact_percentiles(
        df, "amount", ["first", "second"], {"median": 50}
    )
    assert_same_rows(result_df.collect(), [("x", None, 51.0), (None, "x", 81.0)])


def test_percentile_at_integer_rank_has_no_rounding_error(spark):
    squares_df = make_df(spark, amount=np.arange(91.0) ** 2)
    assert 0.7 * 90 != 63
    assert (
        quantiles.exact_percentiles(squares_df, "amount", [], {"p70": 70}).first().p70
        == 63**2
    )


@pytest.mark.parametrize(
    "edges", [[], [2.0], [1.0, 2.0, 2.0, 2.0, 5.0], list(np.arange(8.0))]
)
def test_bucket_index_matches_searchsorted_right(spark, edges):
    values = np.arange(-1, 9, 0.5)
    bucketed_df = with_bucket_index(
        make_df(spark, x=values),
        "place",
        F.col("x"),
        F.lit(np.array(edges)),
        len(edges),
    )
    assert [row.place for row in bucketed_df.collect()] == list(
        np.searchsorted(edges, values, "right")
    )


def test_running_totals_match_cumulative_sums_including_ties(spark):
    rng = np.random.default_rng(1)
    names = np.array(["hot"] * 900 + ["cold"] * 40 + [None] * 60)
    sort_keys = rng.integers(-300, 300, 1_000)
    amounts = rng.integers(-5, 9, 1_000)
    df = make_df(spark, name=names, order=sort_keys, amount=amounts)
    totals_df = with_running_totals(df, ["name"], F.col("order"), ["amount"])
    expected = [
        (
            name,
            sort_key,
            amounts[(names == name) & (sort_keys <= sort_key)].sum(),
            amounts[names == name].sum(),
        )
        for name, sort_key in zip(names, sort_keys)
    ]
    assert_same_rows(
        totals_df.select("name", "order", "running_amount", "total_amount").collect(),
        expected,
    )
