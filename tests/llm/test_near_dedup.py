"""Test near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import near_dedup, queries
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.minhash import MinHash
from fleetgauge.llm.near_dedup import near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    documents,
    replace_words,
    generate_text,
    split_words,
    write_corpus,
)


def get_shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    for src, dst in edges:
        min_id, max_id = sorted([components[src], components[dst]])
        if min_id != max_id:
            components = {
                node: min_id if component_id == max_id else component_id
                for node, component_id in components.items()
            }
    return components


def expected_groups(texts, threshold):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if shingles[src]
        and len(shingles[src] & shingles[dst])
        >= Fraction(threshold) * len(shingles[src] | shingles[dst])
    ]
    components = find_connected_components(shingles, edges)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    }


def make_near_duplicate_texts():
    """Return duplicates, a cluster near the similarity threshold, a long chain, boundary pairs, and short and edge-case texts."""
    texts = [generate_text(1, 90)] * 120 + [
        generate_text(1, 90).upper().replace("É", "é").replace("Ö", "ö")
    ]
    texts += [
        replace_words(generate_text(2, 150), 1 + seed % 3, seed) for seed in range(120)
    ]
    texts.append(generate_text(3, 100))
    for seed in range(40):
        texts.append(replace_words(texts[-1], 1, seed))
    texts += [
        f"{generate_text(4, 60)} {generate_text(50 + seed, 5 + seed % 20)}"
        for seed in range(50)
    ]
    for prefix, num_shared in zip("abcd", (79, 80, 84, 85)):
        texts += [
            " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))
            for num_shingles in (100, num_shared)
        ]
    texts += [
        "two words",
        "Two\n WORDS",
        "words two",
        "two words more",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(random.Random(0).sample(range(-100, 900), len(texts)), texts))


@pytest.mark.parametrize("threshold, block_size", [("0.8", 256), ("0.85", 8)])
def test_groups_match_brute_force_comparison(spark, threshold, block_size):
    texts = make_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        documents(spark, texts), MinHash(float(threshold)), block_size
    )
    assert collect_by_id(groups_df) == expected_groups(texts, threshold)


def test_report_uses_85_percent_threshold_without_truncating_long_texts(
    spark, tmp_path
):
    prefix = generate_text(8, 30_000)
    texts = {
        1: prefix + generate_text(9, 2000),
        2: prefix + generate_text(10, 2000),
        3: prefix + generate_text(11, 4500),
        4: None,
    }
    actual = collect_by_id(
        queries.near_duplicates(
            spark, write_corpus(tmp_path, make_document_table(texts))
        )
    )
    assert actual == expected_groups(texts, "0.85")
    assert [actual[doc_id].component_id for doc_id in texts] == [1, 1, 3, 4]


def test_large_group_with_dissimilar_first_document_avoids_pairwise_block_comparison(
    spark,
):
    original = generate_text(1, 200)
    texts = {0: replace_words(original, 5, 0)} | {
        doc_id: replace_words(original, 1, doc_id) for doc_id in range(1, 1200)
    }
    with mock.patch.object(
        near_dedup, "_every_meeting", wraps=near_dedup._every_meeting
    ) as fallback_spy:
        actual = near_duplicate_groups(
            documents(spark, texts), MinHash(0.85), block_size=32
        ).collect()
    assert Counter(row.component_id for row in actual) == {0: 1, 1: 1199}
    (remaining_df,) = fallback_spy.call_args.args
    assert remaining_df.selectExpr("max(other_blocks)").first()[0] == 1


def test_pruning_bounds_follow_the_beta_posterior():
    minhash = MinHash(0.8, miss_probability=1e-4)
    similarity = np.linspace(0, 1, 200_001)

    def posterior_tail_probability(num_matches, num_compared):
        density = similarity**num_matches * (1 - similarity) ** (
            num_compared - num_matches
        )
        return density[similarity >= 0.8].sum() / density.sum()

    for num_batches, min_matches in enumerate(minhash.least_matches, 1):
        assert (
            posterior_tail_probability(min_matches - 1, 32 * num_batches)
            < 1e-4
            <= posterior_tail_probability(min_matches, 32 * num_batches)
        )


def test_prunes_only_dissimilar_candidates():
    original = generate_text(1, 500)
    minhash = MinHash(0.8)
    texts = [
        original,
        *(
            replace_words(original, num_replacements, seed)
            for num_replacements in (10, 45)
            for seed in range(200)
        ),
    ]
    signatures = np.array(
        [
            [*minhash.sketch(shingles)[0]]
            for shingles in minhash.shingle_sets(pa.array(texts))
        ]
    )
    assert minhash.survivors(signatures, 0, np.arange(1, 401)).tolist() == list(
        range(1, 201)
    )


def test_rejects_signature_with_too_few_hashes():
    with pytest.raises(ValueError, match="too few"):
        MinHash(threshold=0.05, hashes=32)


def test_connected_components_of_chain_and_star_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7000),
        (9, 9),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in components.items()
        if node != component_id
    )
