"""Test that packing round-trips token IDs exactly, fills sequences and balances training steps."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm import queries
from fleetgauge.llm.packing import balance_steps, pack_documents, pack_tiers
from fleetgauge.llm.recipe import TOKENIZER
from fleetgauge.llm.token_ids import Encoder, resolve_tokenizer_path
from fleetgauge.sources.scratch import checkpoint
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    generate_text,
    write_corpus,
)
from tests.support.compare import plan_of


def group_rows(rows, key_col, sort_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_col]):
        groups[row[key_col]].append(row)
    return groups


def test_each_token_is_packed_exactly_once_without_gaps(spark, tmp_path):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 50_000),
                *(generate_text(n, n % 60 * (n % 7)) for n in range(400)),
            ]
        )
    )
    pieces = queries.packed_pieces(
        spark, write_corpus(tmp_path, make_document_table(texts))
    ).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        doc_pieces = pieces_by_doc[doc_id]
        assert [*(piece.start for piece in doc_pieces), len(token_ids)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        for piece in doc_pieces:
            assert piece.doc_tokens == len(token_ids)
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[piece.start : piece.start + piece.length]
            )

    num_unfilled = 0
    for sequence_pieces in group_rows(pieces, "sequence_id", "offset").values():
        *offsets, length = [0, *accumulate(piece.length for piece in sequence_pieces)]
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and length <= sequence_pieces[0].tier <= 1024
        num_unfilled += length < sequence_pieces[0].tier
    assert num_unfilled <= 1 < len({piece.tier for piece in pieces})
    assert all(
        len({piece.tier for piece in step_pieces}) == 1
        for step_pieces in group_rows(pieces, "step_id", "rank").values()
    )


def test_packs_duplicate_and_null_id_rows_across_multiple_pools(spark):
    docs_df = documents(
        spark,
        [(1, "a b")] * 600
        + [(None, "a"), (1, "a")]
        + [(2 + n, "a b c") for n in range(300)],
    )
    packed_df = pack_documents(
        checkpoint(docs_df), resolve_tokenizer_path(TOKENIZER), pool_bytes=2000
    )
    assert plan_of(packed_df).count(") Exchange") == 1
    pieces = packed_df.collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += len(piece.ids) // 4
    assert token_counts == {1: 600 * 3 + 2, None: 2} | dict.fromkeys(range(2, 302), 4)
    assert (
        len({piece.sequence_id >> 32 for piece in pieces if piece.doc_tokens == 3}) > 1
    )


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    path = resolve_tokenizer_path(name)
    fragments = [
        *"aZ9 \t\n\r'!é語😀 \x1c\x85́²",
        "'s",
        "'LL",
        "the",
        "   ",
        "000",
        "...",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += ["", "a <|endoftext|> b", " " * 1_100_000 + "x", "ab" * 60_000]
    encode = Encoder(Path(path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(path)
    for text in texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@given(
    st.lists(st.integers(1, 150), max_size=60),
    st.sampled_from([(8, 16, 32, 64), (4, 64), (64,)]),
)
def test_at_most_one_sequence_is_left_unfilled(doc_lengths, tier_sizes):
    sequences_by_tier = pack_tiers(doc_lengths, tier_sizes)
    padding = [
        size - sum(piece.length for piece in sequence)
        for size in tier_sizes
        for sequence in sequences_by_tier[size]
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1
    pieces = [
        piece
        for size in tier_sizes
        for sequence in sequences_by_tier[size]
        for piece in sequence
    ]
    packed_positions = sorted(
        (doc_index, start + offset)
        for length, doc_index, start in pieces
        for offset in range(length)
    )
    assert packed_positions == [
        (doc_index, offset)
        for doc_index, length in enumerate(doc_lengths)
        for offset in range(length)
    ]


def test_ranks_get_equal_sequence_counts_and_similar_costs_per_step():
    sequences = pack_tiers(
        np.random.default_rng(0).integers(20, 1500, 4000).tolist(), (256, 1024)
    )[1024]
    *full_steps, last_step = balance_steps(sequences, per_step=32, ranks=8)
    assert 32 * len(full_steps) + len(last_step) == len(sequences)
    for step in full_steps:
        cost_by_rank = Counter()
        for rank, sequence in step:
            cost_by_rank[rank] += sum(piece.length**2 for piece in sequence)
        assert Counter(rank for rank, _ in step) == dict.fromkeys(range(8), 4)
        assert max(cost_by_rank.values()) < 1.05 * min(cost_by_rank.values())
