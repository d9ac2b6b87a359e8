"""Text tokenisation and term frequency expressions.

*Tokens* are split on whitespace, preserve case and punctuation, and are used by the detector.
*Words* are lowercased alphanumeric sequences. Words and their bigrams form the *terms* used
to measure drift. Null text is always treated as an empty string.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import ratio_or_zero

TOKEN_PATTERN = r"\P{IsWhite_Space}+"
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Size of the fixed feature space that terms are hashed into.
HASH_BUCKETS = 2**18


def tokens(text: str | Column) -> Column:
    """Split text into tokens on Unicode whitespace."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def jaccard(left: str | Column, right: str | Column) -> Column:
    """Compute the Jaccard similarity of two arrays, or 0 if both are empty."""
    return ratio_or_zero(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )


def count_lexicon_matches(items: str | Column, lexicon: Sequence[str]) -> Column:
    """Count the array elements found in the lexicon, including duplicates."""
    return F.size(F.filter(items, lambda item: item.isin(list(lexicon))))


def words(text: str | Column) -> Column:
    """Extract lowercased words of two or more letters, digits or underscores."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def terms(text: str | Column) -> Column:
    """Extract word unigrams followed by space-separated bigrams."""

    def append_bigrams(unigrams: Column) -> Column:
        next_words = F.slice(unigrams, 2, F.size(unigrams))
        return F.concat(
            unigrams,
            F.transform(
                next_words, lambda word, i: F.concat_ws(" ", unigrams[i], word)
            ),
        )

    return _evaluate_once(words(text), append_bigrams)


def term_counts(text: str | Column, hashed: bool = False) -> Column:
    """Return an array of ``(term, tf)`` sorted by term. If ``hashed``, terms are hash bucket indices."""
    term_array = terms(text)
    if hashed:
        term_array = F.transform(
            term_array, lambda term: F.pmod(F.xxhash64(term), HASH_BUCKETS).cast("int")
        )
    return _evaluate_once(F.sort_array(term_array), _run_lengths)


def _run_lengths(ordered: Column) -> Column:
    """Run-length encode a sorted array to count terms per text without a groupBy."""

    def encode_runs(starts: Column) -> Column:
        def encode_run(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(starts, i + 1), F.size(ordered))
            return F.struct(ordered[start].alias("term"), (end - start).alias("tf"))

        return F.transform(starts, encode_run)

    boundaries = F.transform(
        ordered, lambda item, i: F.when(~item.eqNullSafe(F.get(ordered, i - 1)), i)
    )
    return _evaluate_once(F.filter(boundaries, F.isnotnull), encode_runs)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a value to a lambda variable; Spark would otherwise recompute it for every element."""
    return F.transform(F.array(value), func)[0]
