"""Tests for winnowing fingerprints against a rolling-hash, sliding-window reference implementation."""

import random
import zlib

import pytest

from fleetgauge.llm.winnowing import HASH_BASE, HASH_MODULUS, fingerprint_documents
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    make_repetitive_texts,
    split_words,
)


def expected_fingerprints(text, gram, window):
    word_hashes = [zlib.crc32(word.encode()) for word in split_words(text)]
    if not word_hashes:
        return []
    word_hashes += [0] * (gram - len(word_hashes))
    hashes, rolling_hash = [], 0
    for position, word_hash in enumerate(word_hashes):
        outgoing_term = (
            word_hashes[position - gram] * HASH_BASE**gram if position >= gram else 0
        )
        rolling_hash = (
            rolling_hash * HASH_BASE + word_hash - outgoing_term
        ) % HASH_MODULUS
        hashes.append(rolling_hash)
    hashes = hashes[gram - 1 :]
    windows = [
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window + 1, 1))
    ]
    min_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [(hashes[position], position) for position in sorted(min_positions)]


@pytest.mark.parametrize("gram, window", [(5, 4), (1, 1), (2, 9)])
def test_fingerprints_are_the_rightmost_minima_of_the_rolling_hash(spark, gram, window):
    texts = make_repetitive_texts() | {
        1000 + size: generate_text(size, size) for size in (*range(12), 100_000)
    }
    rows_by_id = collect_by_id(
        fingerprint_documents(documents(spark, texts), gram=gram, window=window)
    )
    for doc_id, text in texts.items():
        assert rows_by_id[doc_id].text_marks == expected_fingerprints(
            text, gram, window
        )


def test_shared_eight_word_passage_always_contains_a_shared_fingerprint(spark):
    rng, rows = random.Random(0), []
    for seed in range(200):
        text_offset = rng.randrange(30)
        other_offset = rng.randrange(30)
        passage = generate_text(seed, 8)
        rows.append(
            (
                text_offset,
                other_offset,
                f"{'x ' * text_offset}{passage} x x x",
                f"{'y ' * other_offset}{passage} y y y",
            )
        )
    pairs_df = spark.createDataFrame(
        rows, "here int, there int, text string, other string"
    )
    for row in fingerprint_documents(pairs_df, ["other"]).collect():
        text_fingerprints = {
            (value, position - row.here) for value, position in row.text_marks
        }
        shared = text_fingerprints & {
            (value, position - row.there) for value, position in row.other_marks
        }
        assert shared and all(0 <= position <= 3 for _, position in shared)


def test_similarity_reflects_text_overlap(spark):
    text = f"{generate_text(1, 500)} {generate_text(2, 500)}"
    rows = [
        (text, text),
        (text, f"{generate_text(1, 500)} {generate_text(3, 500)}"),
        (text, generate_text(4, 900)),
        (text, None),
        (None, " "),
    ]
    result_df = fingerprint_documents(
        spark.createDataFrame(rows, "text string, other string"), ["other"]
    )
    assert [row.other_likeness for row in result_df.collect()] == [
        1,
        pytest.approx(1 / 3, abs=0.04),
        0,
        0,
        1,
    ]
