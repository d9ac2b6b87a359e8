"""Test each pipeline stage, from raw documents to packed sequences."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetgauge.llm.recipe import TOKENIZER
from fleetgauge.llm.token_ids import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_table,
    replace_words,
    make_labelled_texts,
    generate_text,
    split_words,
    write_corpus,
)
from tests.llm.test_odd_tables import CONFLICTING_COLUMN_NAMES

LABELLED_TEXTS = make_labelled_texts(900)
ORIGINAL_TEXT = generate_text(-1000, 300)

# The credential is fake.
INJECTED_TEXTS = {
    1000: ORIGINAL_TEXT,
    1001: ORIGINAL_TEXT,
    1002: replace_words(ORIGINAL_TEXT, 5, 1),
    1003: f"{generate_text(2000, 200)} token = madeup1 a",
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    texts = (
        {doc_id: text for doc_id, (text, _, _) in LABELLED_TEXTS.items()}
        | INJECTED_TEXTS
        | dict(enumerate(EDGE_CASE_TEXTS, 1100))
    )
    document_table = make_document_table(
        [*texts.items(), *INJECTED_TEXTS.items(), (None, "a")],
        lambda doc_id: "abc"[(doc_id or 0) % 3],
    )
    for name in CONFLICTING_COLUMN_NAMES:
        document_table = document_table.append_column(
            name, pa.repeat("clash", len(document_table))
        )
    labels = [
        (doc_id, int(is_good), int(is_toxic))
        for doc_id, (_, is_good, is_toxic) in LABELLED_TEXTS.items()
        if doc_id < 600
    ]
    data_dir = write_corpus(tmp_path_factory.mktemp("raw"), document_table, labels)
    output_dir = tmp_path_factory.mktemp("out")
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    return data_dir, output_dir


@pytest.fixture(scope="module")
def after(folders):
    return {
        stage: pq.read_table(folders[1] / stage).to_pylist()
        for stage, _ in corpus_pipeline.STAGES
    }


def get_doc_ids(rows):
    return {row["doc_id"] for row in rows}


def test_all_stages_except_last_preserve_input_columns(folders, after):
    columns = pq.read_schema(Path(folders[0], "documents.parquet")).names
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        assert all(
            list(row) == columns
            and {row[column] for column in CONFLICTING_COLUMN_NAMES} == {"clash"}
            for row in after[stage]
        )


def test_filters_drop_only_low_quality_toxic_and_duplicate_documents(after):
    clean_ids = {
        doc_id
        for doc_id, (_, is_good, is_toxic) in LABELLED_TEXTS.items()
        if is_good and not is_toxic
    }
    assert {
        doc_id for doc_id in get_doc_ids(after["quality_classifier"]) if doc_id < 1100
    } == clean_ids | set(INJECTED_TEXTS)
    assert get_doc_ids(after["quality_classifier"]) - get_doc_ids(
        after["near_dedup"]
    ) == {1001, 1002}


def test_secret_scan_redacts_only_the_document_with_a_secret(after):
    (redacted_row,) = [
        row for row in after["secret_scan"] if row not in after["near_dedup"]
    ]
    assert redacted_row["text"] == INJECTED_TEXTS[1003].replace("madeup1", "[SECRET]")
    assert redacted_row["n_chars"] == len(redacted_row["text"])
    assert len(after["secret_scan"]) == len(after["near_dedup"])


def test_every_copy_in_the_mix_is_packed(after):
    word_counts = {
        stage: sum(len(split_words(row.get("text"))) for row in rows)
        for stage, rows in after.items()
    }
    assert word_counts["source_mixing"] == pytest.approx(
        1.5 * word_counts["secret_scan"], rel=0.01
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = Counter()
    actual = Counter()
    for row in after["source_mixing"]:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        expected.update(
            (row["doc_id"], position, token_id)
            for position, token_id in enumerate(token_ids)
        )
    for piece in after["packing"]:
        token_ids = np.frombuffer(piece["ids"], "<u4").tolist()
        actual.update(
            (piece["doc_id"], position, token_id)
            for position, token_id in enumerate(token_ids, piece["start"])
        )
    assert actual == expected


def test_rerun_reuses_completed_stages(spark, folders, after):
    data_dir, output_dir = folders
    files = sorted(output_dir.rglob("*.parquet"))
    assert corpus_pipeline.run(spark, data_dir, str(output_dir)).count() == len(
        after["packing"]
    )
    assert sorted(output_dir.rglob("*.parquet")) == files


@pytest.mark.parametrize("texts", [[], [None, None]])
def test_empty_or_all_null_corpus_produces_no_pieces(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, make_document_table(enumerate(texts)))
        ).collect()
        == []
    )
