"""Vectorised NumPy helpers for tokenising and hashing text in size-bounded batches within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Target text bytes per slice, chosen so a task's working arrays fit in the CPU cache.
SLICE_BYTES = 2**17

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class Tokens(NamedTuple):
    """Tokens for a batch of texts concatenated in ``data``."""

    data: np.ndarray
    starts: np.ndarray  # start byte offset of each token
    ends: np.ndarray  # end byte offset of each token (exclusive)
    codes: np.ndarray  # 64-bit code per token; identical tokens share a code
    bounds: np.ndarray  # text i spans tokens bounds[i]:bounds[i + 1]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` tokens that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - length + 1, 0)
        )

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token."""
        return np.searchsorted(self.bounds, token_indices, side="right") - 1

    def excerpts(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract the original bytes of each span, given its start token index and length in tokens."""
        data = self.data.tobytes()
        byte_ranges = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + lengths - 1].tolist(),
        )
        return pa.array([data[start:end] for start, end in byte_ranges], pa.binary())


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` bytes in ``column``."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        starts = run_starts(offsets[:-1] // target_bytes).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets for an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_tokens(texts: pa.Array | pa.ChunkedArray) -> Tokens:
    """Tokenise texts into individual bytes."""
    data, offsets = text_bytes(texts)
    boundaries = np.arange(len(data) + 1)
    return Tokens(
        data, boundaries[:-1], boundaries[1:], data.astype(np.uint64), offsets
    )


def word_tokens(texts: pa.Array | pa.ChunkedArray) -> Tokens:
    """Tokenise texts by splitting on ASCII whitespace."""
    data, offsets = text_bytes(texts)
    return tokenize_byte_runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def tokenize_byte_runs(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> Tokens:
    """Tokenise each text into runs of bytes of the same class, treating class 0 as a delimiter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    return Tokens(
        data,
        starts,
        ends,
        _span_hashes(data, starts, ends),
        np.searchsorted(starts, offsets),
    )


def byte_class(members: str) -> np.ndarray:
    """Build a 256-entry byte lookup table with 1 for the characters in ``members`` and 0 elsewhere."""
    return np.array([chr(byte) in members for byte in range(256)], np.int64)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view where item i is bytes i to i + 7 as a big-endian uint64, preserving sort order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1)


def ngram_hashes(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of codes by repeatedly doubling the window size."""
    if len(codes) < ngram_size:
        return codes[:0]
    hashes, window_size = codes, 1
    for bit in bin(ngram_size)[3:]:
        hashes = (
            hashes[:-window_size] * np.uint64(pow(_GOLDEN_GAMMA, window_size, 2**64))
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN_GAMMA) + codes[window_size:]
            window_size += 1
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each pair of start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans by summing the hashes of their eight-byte chunks."""
    chunk_counts = (ends - starts + 7) >> 3
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    byte_offsets = np.repeat(starts - 8 * first_chunk, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - byte_offsets).view(np.uint64)
    values = sliding_uint64_view(data)[byte_offsets].astype(np.uint64) >> (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(
        mix64(values + remaining_bytes * np.uint64(_GOLDEN_GAMMA)), first_chunk
    )
