"""Feature extraction for the two document views used in co-training.

The *content* view contains term frequency features. The *metadata* view contains source, language,
size and layout features, but no lexical features.
"""

from collections.abc import Iterable, Iterator
from string import ascii_uppercase, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    Tokens,
    byte_class,
    ngram_hashes,
    run_starts,
    tokenize_byte_runs,
    text_bytes,
    slice_text_batches,
)
from fleetgauge.llm.corpus import deduplicate_documents, text_or_empty
from fleetgauge.llm.sparse_models import SparseRows

# A term is a run of alphanumerics (class 1) or punctuation (class 2). Whitespace (class 0) is a delimiter.
_TERM_KINDS = (1 - byte_class(whitespace) + byte_class(punctuation)).astype(np.int8)

_BYTE_CLASSES = np.column_stack(
    [*map(byte_class, ("\n", whitespace, ascii_uppercase, digits, punctuation))]
)

_FAMILY_SHINGLE_SIZE = 3


def build_document_views(docs: DataFrame) -> DataFrame:
    """Build each document's ``content`` and ``metadata`` features as packed sparse rows, plus its ``family``.

    ``family`` is a MinHash value shared by exact duplicates and most near duplicates.
    """
    docs = deduplicate_documents(docs.select("doc_id", "text", "source", "lang"))
    category_hashes = [
        F.hash(F.lit(name), name).alias(name) for name in ("source", "lang")
    ]
    encoded_docs = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *category_hashes
    )
    return encoded_docs.mapInArrow(
        _extract_views, "doc_id long, family long, content binary, metadata binary"
    )


def _extract_views(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 2**19):
        data, offsets = text_bytes(pc.ascii_lower(batch["text"]))
        terms = tokenize_byte_runs(data, offsets, _TERM_KINDS[data])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "family": _family_hashes(terms),
                "content": _content_features(terms).pack(),
                "metadata": _metadata(batch).pack(),
            }
        )


def _content_features(terms: Tokens) -> SparseRows:
    """Compute the square root of each term's relative frequency. Consecutive repeats map to feature 0."""
    lengths = np.diff(terms.bounds)
    features = (terms.codes >> 32).view(np.int64)
    features[1:][terms.codes[1:] == terms.codes[:-1]] = 0
    doc_starts = terms.bounds[:-1][lengths > 0]
    features[doc_starts] = terms.codes[doc_starts] >> 32
    keys = np.sort(np.repeat(np.arange(len(lengths)) << 32, lengths) | features)
    key_starts = run_starts(keys)
    rows = keys[key_starts] >> 32
    counts = np.diff(key_starts, append=len(keys))
    return SparseRows(
        len(lengths),
        rows,
        keys[key_starts] & (2**32 - 1),
        np.sqrt(counts / lengths[rows]),
    )


def _metadata(batch: pa.RecordBatch) -> SparseRows:
    """Build features for size, compressibility, square-root byte class frequencies, source and language."""
    codec, layout_features = pa.Codec("snappy"), []
    for text in batch["text"].cast(pa.binary()).to_pylist():
        size = len(text) + 1
        class_frequencies = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASSES
            / size
        )
        compressibility = max(1 - len(codec.compress(text)) / size, 0)
        layout_features.append(
            [np.log10(size) / 4, 2 * compressibility, *(2 * np.sqrt(class_frequencies))]
        )
    n_rows = len(batch)
    width = len(layout_features[0])
    categories = [batch[name].to_numpy().view(np.uint32) for name in ("source", "lang")]
    features = np.column_stack([np.tile(np.arange(width), (n_rows, 1)), *categories])
    values = np.column_stack([layout_features, np.full((n_rows, len(categories)), 0.1)])
    return SparseRows(
        n_rows,
        np.repeat(np.arange(n_rows), width + len(categories)),
        features.ravel(),
        values.ravel(),
    )


def _family_hashes(terms: Tokens) -> np.ndarray:
    """Return each text's minimum shingle hash, or the sum of its term hashes if it is too short."""
    hashes = ngram_hashes(terms.codes, _FAMILY_SHINGLE_SIZE)
    min_hashes = [
        (
            hashes[start : end - _FAMILY_SHINGLE_SIZE + 1].min()
            if end - start >= _FAMILY_SHINGLE_SIZE
            else terms.codes[start:end].sum()
        )
        for start, end in zip(terms.bounds[:-1].tolist(), terms.bounds[1:].tolist())
    ]
    return np.array(min_hashes, np.uint64).view(np.int64)
