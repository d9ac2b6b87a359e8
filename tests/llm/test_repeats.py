"""Test byte-level and word-level substring deduplication against a brute-force sliding-window scan."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.llm import queries, suffix_dedup
from fleetgauge.llm.arrays import byte_tokens
from fleetgauge.llm.stretches import RepeatSearch, shared_stretches
from fleetgauge.llm.substring_dedup import remove_repeated_passages
from fleetgauge.llm.suffix_automaton import SuffixAutomaton
from fleetgauge.llm.suffix_dedup import remove_repeated_bytes, find_tied_suffixes
from tests.llm.corpora import (
    collect_by_id,
    make_document_table,
    documents,
    generate_text,
    make_repetitive_texts,
    split_words,
    write_corpus,
)


def compute_repeat_masks(sequences, window_size):
    """Return a boolean mask per document ID, marking the tokens covered by a previously seen window."""
    seen, masks = set(), {}
    for doc_id, tokens in sorted(sequences.items()):
        masks[doc_id] = np.zeros(len(tokens), bool)
        for start in range(len(tokens) - window_size + 1):
            window = tokens[start : start + window_size]
            masks[doc_id][start : start + window_size] |= window in seen
            seen.add(window)
    return masks


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return list(zip(boundaries[::2].tolist(), boundaries[1::2].tolist()))


def expected_bytes(texts, window_size):
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(mask),
            mask_to_spans(mask),
            np.frombuffer(encoded_texts[doc_id], np.uint8)[~mask].tobytes(),
        )
        for doc_id, mask in compute_repeat_masks(encoded_texts, window_size).items()
    }


def expected_words(texts, window_size):
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(mask),
            mask_to_spans(mask),
            " ".join(np.array(words[doc_id], object)[~mask]),
        )
        for doc_id, mask in compute_repeat_masks(words, window_size).items()
    }


def collect_results(result_df):
    return {
        doc_id: (size, [*map(tuple, spans)], deduplicated)
        for doc_id, size, spans, deduplicated in collect_by_id(result_df).values()
    }


@pytest.mark.parametrize(
    "length, shard_bytes", [(100, 2**19), (100, 300), (13, 2000), (1, 2**19)]
)
def test_removes_repeated_bytes(spark, length, shard_bytes):
    texts = make_repetitive_texts()
    assert collect_results(
        remove_repeated_bytes(documents(spark, texts), length, shard_bytes)
    ) == expected_bytes(texts, length)


@pytest.mark.parametrize(
    "length, shard_words, broadcast_bytes",
    [(20, 2**15, 2**22), (20, 2**15, 0), (20, 50, 9000), (3, 400, 9000)],
)
def test_removes_repeated_passages_regardless_of_broadcast_limit(
    spark, length, shard_words, broadcast_bytes
):
    texts = make_repetitive_texts()
    result_df = remove_repeated_passages(
        documents(spark, texts), length, shard_words, broadcast_bytes
    )
    assert collect_results(result_df) == expected_words(texts, length)


def test_deduplicates_long_texts_without_truncation(spark):
    texts = {
        1: f"{generate_text(1, 40_000)} {generate_text(2, 50)}",
        2: f"{'la ' * 60_000}{generate_text(2, 50)}",
    }
    docs_df = documents(spark, texts)
    assert collect_results(
        remove_repeated_bytes(docs_df, shard_bytes=2**14)
    ) == expected_bytes(texts, 100)
    assert collect_results(remove_repeated_passages(docs_df)) == expected_words(
        texts, 20
    )


def test_passage_shared_by_all_documents_does_not_cause_shard_skew(spark):
    texts = {
        n: f"{generate_text(n, 20)} {generate_text(-7000, 14)} {generate_text(5000 + n, 20)}"
        for n in range(3000)
    }
    search = RepeatSearch(
        byte_tokens, 100, 33, 2**14, 2**15, suffix_dedup.repeated_spans
    )
    docs_df = documents(spark, texts)
    with shared_stretches(docs_df.select("doc_id", "text"), search) as (segments_df, _):
        shard_sizes_df = segments_df.groupBy("shard").agg(
            F.sum(F.length("text")).alias("size")
        )
        assert shard_sizes_df.select(F.max("size")).first()[0] < 4 * search.shard_tokens
    assert collect_results(
        remove_repeated_bytes(docs_df, shard_bytes=2**16)
    ) == expected_bytes(texts, 100)


def test_reports_contain_removal_counts_and_output_hashes(spark, tmp_path):
    texts = make_repetitive_texts()
    data_dir = write_corpus(tmp_path, make_document_table(texts))
    byte_report = collect_by_id(queries.repeated_bytes(spark, data_dir))
    word_report = collect_by_id(queries.repeated_passages(spark, data_dir))
    for doc_id, (size, spans, deduplicated) in expected_bytes(texts, 100).items():
        num_removed = sum(end - start for start, end in spans)
        assert byte_report[doc_id] == (
            doc_id,
            size,
            num_removed,
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
    for doc_id, (size, spans, deduplicated) in expected_words(texts, 20).items():
        num_removed = sum(end - start for start, end in spans)
        assert word_report[doc_id] == (
            doc_id,
            size,
            num_removed,
            hashlib.sha256(deduplicated.encode()).hexdigest(),
        )


@given(
    st.lists(st.sampled_from([b"\x00", b"\xff", b"a" * 9, b"ab" * 5]), max_size=30),
    st.integers(1, 25),
)
def test_radix_sort_returns_exactly_the_tied_suffixes_in_order(parts, depth):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    windows = [data[start : start + depth] for start in starts]
    tied_suffixes, group_starts = find_tied_suffixes(
        np.frombuffer(data, np.uint8), starts, depth
    )
    assert [windows[start] for start in tied_suffixes] == sorted(
        window for window in windows if windows.count(window) > 1
    )
    assert [windows[start] for start in tied_suffixes[group_starts]] == sorted(
        {windows[start] for start in tied_suffixes}
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5))
def test_matching_statistics_are_the_longest_earlier_matches(texts):
    automaton = SuffixAutomaton()
    for index, text in enumerate(texts):
        automaton.add(text, 100 * index)
    automaton = SuffixAutomaton.from_bytes(automaton.to_bytes())
    for index, text in enumerate(texts):
        expected_lengths = [
            max(
                n
                for n in range(end + 1)
                if text[end - n : end] in "|".join([*texts[:index], text[: end - 1]])
            )
            for end in range(1, len(text) + 1)
        ]
        assert (
            list(automaton.matching_statistics(text, 100 * index)) == expected_lengths
        )
