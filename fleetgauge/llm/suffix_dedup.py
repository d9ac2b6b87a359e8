"""Byte-level substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted on their first ``length`` bytes only, most significant digit first. Suffixes still
tied at that depth are exactly the duplicate windows, and all but the first in each group are removed.
Spark partitions the suffixes so that ties never cross a shard boundary (see ``stretches``), and each
task sorts its own shards.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.llm.arrays import (
    byte_tokens,
    sliding_uint64_view,
    concat_ranges,
    run_starts,
    slice_text_batches,
)
from fleetgauge.llm.corpus import join_annotations, document_texts, short_lived_shuffles
from fleetgauge.llm.stretches import (
    SPAN_SCHEMA,
    RepeatSearch,
    uncovered_slices,
    sort_by_corpus_position,
    merge_spans,
    shared_stretches,
    group_spans_by_document,
    window_runs,
)

DIGIT_BYTES = 8

# Text size whose suffixes can be sorted within the CPU cache.
CACHED_BYTES = 2**16


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Matches may overlap, never cross
    document boundaries, and are computed on the original input. ``shard_bytes`` limits how much text
    is sorted at once and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal byte spans, end exclusive) and ``kept``,
    which is binary because a span boundary may split a multi-byte character. Null text is treated as
    empty, text shorter than ``length`` is unchanged, and long text is not truncated. Rows are
    deduplicated by id, rows with a null id are dropped, and other columns are ignored. Empty input
    produces empty output.
    """

    def match_shard(shard: pa.Table) -> pa.Table:
        return repeated_spans(sort_by_corpus_position(shard), length).drop_columns(
            "stretch"
        )

    ngram_size = min(length, max(length // 3, 16))
    search = RepeatSearch(
        byte_tokens,
        length,
        ngram_size,
        min(shard_bytes, CACHED_BYTES),
        2 * shard_bytes,
        repeated_spans,
    )
    with short_lived_shuffles(docs.sparkSession):
        texts = document_texts(docs)
        with shared_stretches(texts, search) as (stretches, resolved_spans):
            shard_spans = stretches.groupBy("shard").applyInArrow(
                match_shard, SPAN_SCHEMA
            )
            spans = group_spans_by_document(shard_spans.unionByName(resolved_spans))
    output_schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return join_annotations(texts, spans).mapInArrow(_remove_spans, output_schema)


def repeated_spans(stretches: pa.Table, length: int) -> pa.Table:
    """Return spans of consecutive windows that also occur earlier. ``stretches`` must be in corpus order."""
    tokens = byte_tokens(stretches["text"])
    suffixes, group_starts = find_tied_suffixes(
        tokens.data, tokens.window_starts(length), length
    )
    is_duplicate = np.zeros(len(tokens.data), bool)
    is_duplicate[suffixes] = True
    is_duplicate[np.minimum.reduceat(suffixes, group_starts)] = False

    row_indices, run_offsets, lengths = window_runs(
        tokens, np.flatnonzero(is_duplicate), length
    )
    starts = (
        run_offsets
        - tokens.bounds[row_indices]
        + stretches["start"].to_numpy()[row_indices]
    )
    doc_ids = stretches["doc_id"].take(row_indices)
    return pa.table(
        {
            "stretch": row_indices,
            "doc_id": doc_ids,
            "start": starts,
            "end": starts + lengths,
        }
    )


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort suffixes of ``data`` on their first ``depth`` bytes. Each must be at least that long.

    Returns the suffixes that share this prefix with another, in sorted order, and each group's start
    index. Each pass sorts only the groups split by the current digit and drops singleton groups.
    """
    digits_by_offset = sliding_uint64_view(data).astype(np.uint64)
    is_group_start = np.arange(len(suffixes)) == 0
    for sorted_depth in range(0, depth, DIGIT_BYTES):
        if len(suffixes) < 2:
            return suffixes[:0], suffixes[:0]
        digits = digits_by_offset[sorted_depth:].take(suffixes)
        if sorted_depth + DIGIT_BYTES > depth:
            digits >>= 8 * (sorted_depth + DIGIT_BYTES - depth)
        split_points = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_group_start[1:])
        if not len(split_points):
            continue

        group_bounds = np.append(np.flatnonzero(is_group_start), len(suffixes))
        split_groups = np.searchsorted(group_bounds, split_points, side="right") - 1
        split_groups = split_groups[run_starts(split_groups)]
        group_sizes = group_bounds[split_groups + 1] - group_bounds[split_groups]
        indices = concat_ranges(group_bounds[split_groups], group_sizes)
        order = indices[_argsort_within_groups(digits[indices], group_sizes)]
        suffixes[indices], digits[indices] = suffixes[order], digits[order]

        is_group_start[1:] |= digits[1:] != digits[:-1]
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes, np.flatnonzero(is_group_start)


def _argsort_within_groups(digits: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return the indices that sort each contiguous group by digit."""
    digit_order = np.argsort(digits)
    if len(group_sizes) == 1:
        return digit_order
    group_and_rank = np.repeat(np.arange(len(group_sizes)) << 32, group_sizes)[
        digit_order
    ] | np.arange(len(digits))
    return digit_order[np.sort(group_and_rank) & (2**32 - 1)]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 2**22):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        removed_spans = [merge_spans(spans) for spans in batch["spans"].to_pylist()]
        deduplicated_texts = [
            b"".join(text[gap] for gap in uncovered_slices(spans))
            for text, spans in zip(texts, removed_spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, batch["spans"].type),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )
