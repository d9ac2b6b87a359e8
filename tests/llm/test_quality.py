"""Test rule statistics against a reference implementation, and both quality filters on held-out documents."""

import random
import re

import numpy as np
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.isolation_forest import IsolationForest, average_path_length
from fleetgauge.llm.labels import majority_vote_labels
from fleetgauge.llm.quality_classifier import CoTrainingConfig, classify_quality
from fleetgauge.llm.quality_rules import apply_quality_rules
from fleetgauge.llm.sparse_models import LinearModel, SparseRows, probability
from tests.llm.corpora import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    documents,
    make_labelled_texts,
    generate_text,
    make_arrow_table,
    split_words,
    write_corpus,
)

NUM_LABELLED = 700


@pytest.fixture(scope="module")
def graded():
    return make_labelled_texts(1500)


@pytest.fixture(scope="module")
def graded_dir(graded, tmp_path_factory):
    labels = [
        (doc_id, int(is_good), int(is_toxic))
        for doc_id, (_, is_good, is_toxic) in graded.items()
        if doc_id < NUM_LABELLED
    ]
    texts = {doc_id: text for doc_id, (text, _, _) in graded.items()} | {
        -1: generate_text(0, 60_000)
    }
    return write_corpus(
        tmp_path_factory.mktemp("graded"), make_document_table(texts), labels
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(rows, LABEL_SCHEMA))


def base_statistics(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            bool(split_words(line)) and line in lines[:index]
            for index, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_reference_and_only_base_rules_apply_without_labels(
    spark, tmp_path
):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a b c d e ", "\n", "\r\n", " \n", "é#|\n", "<&> "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts += [
        generate_text(1, 19),
        generate_text(1, 20),
        *(
            f"{generate_text(2, 9)} {generate_text(3, n)} {generate_text(2, 9)}"
            for n in (41, 42)
        ),
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        queries.quality_rule_verdicts(
            spark, write_corpus(tmp_path, make_document_table(enumerate(texts)))
        )
    )
    for doc_id, text in enumerate(texts):
        expected = base_statistics(text)
        assert actual[doc_id][1:8] == (*expected, not expected[-1])


def test_isolation_forest_rejects_low_quality_documents_that_pass_base_rules(
    spark, graded, graded_dir
):
    actual = collect_by_id(queries.quality_rule_verdicts(spark, graded_dir))
    held_out = [
        (actual[doc_id], is_good)
        for doc_id, (_, is_good, _) in graded.items()
        if doc_id >= NUM_LABELLED
    ]
    assert np.mean([row.kept for row, is_good in held_out if is_good]) > 0.98
    assert (
        np.mean(
            [
                row.kept
                for row, is_good in held_out
                if not is_good and not row.base_failed
            ]
        )
        < 0.1
    )
    assert actual[-1].kept


def test_classifier_rejects_only_low_quality_and_toxic_documents(
    spark, graded, graded_dir
):
    actual = collect_by_id(queries.quality_scores(spark, graded_dir))
    held_out = [
        (actual[doc_id], is_good, is_toxic)
        for doc_id, (_, is_good, is_toxic) in graded.items()
        if doc_id >= NUM_LABELLED
    ]
    for score_col in ("content_score", "metadata_score", "quality_score"):
        assert (
            np.mean([(row[score_col] - is_good) ** 2 for row, is_good, _ in held_out])
            < 0.01
        )
    assert (
        np.mean(
            [
                row.kept == (is_good and not is_toxic)
                for row, is_good, is_toxic in held_out
            ]
        )
        > 0.99
    )
    assert actual[-1].kept


def test_ambiguous_terms_flag_toxicity_only_at_high_density(spark):
    # Synthetic insults. In texts labelled toxic, "dolt" always co-occurs with "nincompoop"; some clean texts also use "dolt".
    texts = {
        doc_id: f"{generate_text(doc_id, 100)} nincompoop dolt" for doc_id in range(40)
    }
    texts |= {
        doc_id: generate_text(doc_id, 600) + " dolt" * (doc_id < 48)
        for doc_id in range(40, 200)
    }
    labels_df = make_labels_df(
        spark, [(doc_id, 1, int(doc_id < 40)) for doc_id in texts]
    )
    held_out = {
        -1: f"dolt {generate_text(-1, 60)} dolt",
        -2: f"{generate_text(-2, 2000)} dolt",
        -3: f"{generate_text(-3, 2000)} nincompoop",
    }
    actual = collect_by_id(
        classify_quality(documents(spark, texts | held_out), labels_df)
    )
    assert [actual[doc_id].is_toxic for doc_id in held_out] == [True, False, True]
    assert all(actual[doc_id].is_toxic == (doc_id < 40) for doc_id in texts)


def test_flags_no_toxicity_when_all_labels_are_toxic(spark):
    docs_df = documents(
        spark, {doc_id: generate_text(doc_id, 50) for doc_id in range(30)}
    )
    result_df = classify_quality(
        docs_df, make_labels_df(spark, [(doc_id, 1, 1) for doc_id in range(20)])
    )
    assert not any(row.is_toxic for row in result_df.collect())


def test_co_training_generalizes_content_model_to_unlabelled_spam(spark):
    def generate_spam(seed, prefix):
        return " ".join(
            random.Random(seed).choices(
                [f"{prefix}{letter}" for letter in "ABCDEFGHIJKL"], k=40
            )
        )

    # Synthetic spam. The labelled and unlabelled variants share a layout but have disjoint vocabularies.
    texts = {doc_id: generate_text(doc_id, 60) for doc_id in range(600)}
    texts |= {
        doc_id: generate_spam(doc_id, "BUY" if doc_id < 700 else "WIN")
        for doc_id in range(600, 900)
    }
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 600), 0) for doc_id in range(400, 700)]
    )
    baseline, co_trained = (
        collect_by_id(
            classify_quality(
                documents(spark, texts),
                labels_df,
                CoTrainingConfig(exchanges=num_rounds),
            )
        )
        for num_rounds in (0, 2)
    )
    for doc_id in range(700, 900):
        assert (
            co_trained[doc_id].content_score
            < 0.1
            < 0.3
            < baseline[doc_id].content_score
        )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, 0, 0), (2, 0, 0)], [(1, 1, None), (2, None, 0), (9, 0, 1), (None, 0, 1)]],
)
def test_keeps_all_documents_when_labels_lack_a_quality_class(spark, rows):
    actual = classify_quality(
        documents(spark, dict(enumerate(EDGE_CASE_TEXTS))), make_labels_df(spark, rows)
    ).collect()
    assert [(row.quality_score, row.kept) for row in actual] == [(1, True)] * len(
        EDGE_CASE_TEXTS
    )


def test_keeps_identical_documents_with_conflicting_labels(spark):
    docs_df = documents(spark, dict.fromkeys(range(3), generate_text(1, 50)))
    labels_df = make_labels_df(spark, [(0, 0, 1), (1, 1, 0)])
    assert all(row.kept for row in apply_quality_rules(docs_df, labels_df).collect())
    assert all(row.kept for row in classify_quality(docs_df, labels_df).collect())


def test_resolves_duplicate_labels_by_majority_vote(spark):
    labels_df = make_labels_df(
        spark, [(1, 1, 0), (1, 1, 1), (1, 0, None), (2, None, 1), (None, 1, 1)]
    )
    assert sorted(
        majority_vote_labels(labels_df, "quality", "toxic", "absent").collect()
    ) == [
        (1, True, None, None),
        (2, None, True, None),
    ]


def test_isolation_scores_increase_with_distance_and_are_neutral_for_identical_points():
    forest = IsolationForest.fit(
        np.random.default_rng(0).normal(size=(2000, 2)), 200, 256, seed=1
    )
    centre_score, edge_score, outlier_score = forest.score(
        np.array([[0.0, 0], [2, 0], [5, 5]])
    )
    assert centre_score < 0.45 < edge_score < 0.65 < outlier_score
    assert IsolationForest.fit(np.ones((50, 2)), 5, 16, seed=1).score(
        np.ones((1, 2))
    ) == pytest.approx([0.5])
    assert [average_path_length(size) for size in (1, 2, 3)] == pytest.approx(
        [0, 1, 5 / 3]
    )


def test_logistic_regression_converges_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, 3))
    labels = rng.random(4000) < probability(features @ [1, -2, 0] + 0.5)
    sparse_features = SparseRows(
        4000,
        np.repeat(np.arange(4000), 3),
        np.tile(np.arange(3), 4000),
        features.ravel(),
    )
    model = LinearModel.fit([sparse_features], labels, np.ones(4000), penalty=1.0)
    assert (
        np.abs(
            (probability(model.log_odds(sparse_features)) - labels) @ features
            + model.weights[:3]
        ).max()
        < 4
    )
    calibrated = LinearModel(3 * model.weights, 0.0).calibrated(
        [sparse_features], labels
    )
    assert [*calibrated.weights[:3], calibrated.intercept] == pytest.approx(
        [1, -2, 0, 0.5], abs=0.15
    )
