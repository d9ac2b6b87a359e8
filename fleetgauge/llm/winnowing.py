"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as column expressions.

Each n-gram of ``gram`` words gets a Karp-Rabin hash. The minimum of every ``window`` consecutive hashes
is selected along with its position, taking the rightmost on ties. Two texts that share a passage of
``gram + window - 1`` words are therefore guaranteed to share a selected hash within it, while shared
passages shorter than ``gram`` produce no match.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import WORD_PATTERN, text_or_empty

NGRAM_SIZE = 5
WINDOW_SIZE = 4

# Polynomial rolling hash of the words' CRC-32 values in HASH_BASE, modulo the largest prime below 2^35.
HASH_BASE = 100_000_007
HASH_MODULUS = 2**35 - 31

# Each hash is packed with its position into one integer, so a plain minimum selects both.
_POSITION_BITS = 28
_MAX_POSITION = 2**_POSITION_BITS - 1


def fingerprint(
    text: Column, gram: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return the selected n-grams in order, each as a ``hash`` and the zero-based ``position`` of its first word.

    Text with fewer than ``gram`` words yields a single hash of all its words, and text with fewer than
    ``window`` n-grams yields only the minimum hash. Null text or text with no words yields an empty array.
    """
    if gram < 1 or window < 1:
        raise ValueError(
            "a gram needs at least one word, and a window at least one gram"
        )

    def hash_ngram(word_hashes: Column, position: Column) -> Column:
        # Equivalent to the rolling hash at this n-gram, but computed directly so no state is needed.
        ngram_hash = F.get(word_hashes, position)
        for offset in range(1, gram):
            ngram_hash = (
                ngram_hash * HASH_BASE
                + F.coalesce(F.get(word_hashes, position + offset), F.lit(0))
            ) % HASH_MODULUS
        return F.shiftleft(ngram_hash, _POSITION_BITS) + (_MAX_POSITION - position)

    def get_window_min(hashes: Column, position: Column) -> Column:
        return F.least(
            *(F.get(hashes, position + offset) for offset in range(window)),
            F.lit(2**63 - 1),
        )

    def unpack(packed_hash: Column) -> Column:
        position = _MAX_POSITION - packed_hash.bitwiseAND(_MAX_POSITION)
        return F.struct(
            F.shiftright(packed_hash, _POSITION_BITS).alias("hash"),
            position.alias("position"),
        )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    hashes = _map_sliding_windows(
        F.transform(words, lambda word: F.crc32(word)), gram, hash_ngram
    )
    return F.transform(
        F.array_distinct(_map_sliding_windows(hashes, window, get_window_min)), unpack
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes. Two empty fingerprints score 1."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hash"], right["hash"]))
        ),
        F.lit(1.0),
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated ``HASH@position`` entries, with hashes in hexadecimal."""
    return F.array_join(
        F.transform(
            entries,
            lambda entry: F.concat_ws("@", F.hex(entry["hash"]), entry["position"]),
        ),
        ",",
    )


def fingerprint_documents(
    docs: DataFrame,
    compare_cols: Sequence[str] = (),
    gram: int = NGRAM_SIZE,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Add ``text_marks``, the fingerprint of ``text``, to every row without a shuffle.

    For each text column in ``compare_cols``, also add its fingerprint (``<name>_marks``) and its
    similarity to ``text`` (``<name>_likeness``). Existing columns with these names are overwritten.
    Null text is treated as empty, long text is not truncated, and duplicate rows are preserved.
    Empty input produces empty output.
    """
    fingerprinted_df = docs.withColumns(
        {
            f"{name}_marks": fingerprint(text_or_empty(name), gram, window)
            for name in ("text", *compare_cols)
        }
    )
    return fingerprinted_df.withColumns(
        {
            f"{name}_likeness": fingerprint_similarity(
                F.col("text_marks"), F.col(f"{name}_marks")
            )
            for name in compare_cols
        }
    )


def _map_sliding_windows(
    values: Column, window_size: int, window_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``window_fn(values, position)`` at the start of each full window, or once for a shorter non-empty array."""

    def map_windows(array_col: Column) -> Column:
        num_windows = F.greatest(
            F.size(array_col) - window_size + 1, F.least(F.size(array_col), F.lit(1))
        )
        return F.transform(
            F.array_repeat(F.lit(0), num_windows),
            lambda _, position: window_fn(array_col, position),
        )

    # Bind the array to a lambda argument so it is evaluated once rather than at every position.
    return F.transform(F.array(values), map_windows)[0]
