"""Test source targets against reference water-filling, and copy counts against sampling rates."""

from collections import Counter
from itertools import cycle

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.mixing import Mixture, mix_sources, plan_mix, weights_by_name
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    documents,
    generate_text,
    split_words,
    write_corpus,
)

# Document count per source, listed in code point order (which differs from UTF-16 order).
SOURCE_SIZES = {
    "": 5,
    "B": 900,
    "a": 60,
    "a10": 150,
    "a2": 200,
    "Ａ": 300,
    "😀": 1,
    None: 250,
}


def compute_water_filling_targets(sizes):
    weights = dict(zip(sizes, cycle([3, 1, 2])))
    targets = {}
    while True:
        level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if level * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_sampled_sizes_approximate_capped_targets(spark, tmp_path):
    doc_sources = [
        source for source, count in SOURCE_SIZES.items() for _ in range(count)
    ]
    texts = {
        doc_id: generate_text(doc_id, 5 + doc_id % 90)
        for doc_id in range(len(doc_sources))
    } | dict(enumerate(EDGE_CASE_TEXTS, 9))
    actual = collect_by_id(
        queries.source_mix(
            spark,
            write_corpus(tmp_path, make_document_table(texts, doc_sources.__getitem__)),
        )
    )

    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text in texts.items():
        source_sizes[doc_sources[doc_id]] += len(split_words(text))
        sampled_sizes[doc_sources[doc_id]] += actual[doc_id].taken
    targets = compute_water_filling_targets(source_sizes)
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    for doc_id, row in actual.items():
        source = doc_sources[doc_id]
        assert row[1:4] == (
            len(split_words(texts[doc_id])),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(row.copies - row.target / row.source_size) < 1
        assert row.taken == row.copies * row.size <= 2 * row.size


def test_mix_matches_planned_copies_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        dict.fromkeys(range(9000), "word"),
        lambda doc_id: ["a", None, "unweighted"][doc_id % 3],
    )
    mixture = Mixture(weights_by_name({"a": 9, None: 1}), draws=1)
    plan_rows = plan_mix(docs_df, mixture).collect()
    doc_counts = Counter((row.source, row.copies) for row in plan_rows)
    expected = {
        ("a", 2): 900,
        ("a", 3): 2100,
        (None, 0): 2100,
        (None, 1): 900,
        ("unweighted", 0): 3000,
    }
    assert doc_counts == pytest.approx(expected, abs=90)
    copies_by_id = Counter(
        row.doc_id for row in mix_sources(docs_df.repartition(7), mixture).collect()
    )
    assert copies_by_id == {row.doc_id: row.copies for row in plan_rows if row.copies}


def test_excess_budget_caps_each_source_at_max_repeats(spark):
    docs_df = documents(spark, {1: "a b", 2: "c", 3: None}, str)
    plan_df = plan_mix(
        docs_df, Mixture(weights_by_name({}, default=1), budget=9, most_repeats=3)
    )
    assert {row.doc_id: (row.target, row.copies) for row in plan_df.collect()} == {
        1: (6, 3),
        2: (3, 3),
        3: (0, 0),
    }
