"""Co-locate identical token windows of a corpus without shuffling every window.

A window's *anchor* is its minimizer: the minimum hash of the shorter n-grams inside it. Identical
windows share an anchor, so a window whose anchor occurs once in the corpus cannot be a duplicate and
is not shuffled. All other windows get a partition key (``home``) that depends only on their content.
Adjacent windows with the same key are shuffled as one contiguous *stretch* of text. Hashes only
determine partitioning; the operator's own algorithm then detects duplicates on the text itself.

The partition key depends on the anchor's frequency:

- A rare anchor is keyed by one of the text blocks that contain it. All anchors of a duplicated passage
  pick the same block, so the passage is shuffled in one piece.
- A common anchor is its own key, which spreads a heavily duplicated passage over many tasks.
- A hot anchor would still overload a task. Its windows are first deduplicated map-side, and only the
  first occurrence of each is shuffled, keyed by its own hash.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import Tokens, ngram_hashes, run_starts, slice_text_batches
from fleetgauge.llm.corpus import join_annotations
from fleetgauge.operators.joins import is_heavy_key, split_skew_join
from fleetgauge.session import get_shuffle_partitions
from fleetgauge.sources.scratch import checkpoint, stored_copy

# The token range [start, end) of a document, fully covered by windows that have an earlier occurrence.
SPAN_SCHEMA = "doc_id long, start long, end long"

# Maximum occurrences of a rare anchor, and the size in tokens of the blocks that rare anchors are keyed by.
RARE_OCCURRENCES = 32
BLOCK_TOKENS = 2048

# Several shards per shuffle partition reduce the skew from hashing shards to tasks.
SHARDS_PER_PARTITION = 4

_HOT_ANCHOR_HOME = 0
_POSITION_BITS = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class RepeatSearch:
    """Duplicate search parameters, and the algorithm that finds duplicates within one task."""

    tokenize: Callable[[pa.Array | pa.ChunkedArray], Tokens]
    window: int  # tokens in a window
    gram: int  # tokens in an anchor
    shard_tokens: (
        int  # target shard size in tokens, at which the algorithm is most efficient
    )
    most_tokens: int  # maximum tokens the algorithm can hold at once, if a single anchor has that many
    # Takes stretches in corpus order and the window length. Returns a span for each run of consecutive
    # windows that duplicate earlier ones, with the row number of its ``stretch``.
    find_repeats: Callable[[pa.Table, int], pa.Table]

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError(
                "a window needs at least one token, and at least as many as its anchor"
            )


@contextmanager
def shared_stretches(
    texts: DataFrame, search: RepeatSearch
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the candidate stretches still to be compared, and the spans already known to be duplicates.

    A stretch has ``shard``, ``doc_id``, ``start``, ``end`` and its bytes as ``text``. Identical windows,
    including the first occurrence, share a shard. Both DataFrames are valid until the context exits.
    """
    spark = texts.sparkSession
    with ExitStack() as stack:
        with _shared_anchor_runs_by_document(texts, search) as runs_df:
            extract = partial(_extract_stretches, search=search)
            stretches_df = join_annotations(texts, runs_df, "inner").mapInArrow(
                extract, f"{SPAN_SCHEMA}, home long, text binary"
            )
            stored_df = stack.enter_context(stored_copy(spark, stretches_df))
        candidates_df = stored_df.filter("home is not null")
        (n_tokens,) = candidates_df.selectExpr("coalesce(sum(end - start), 0)").first()
        n_shards = max(
            -(-n_tokens // search.shard_tokens),
            SHARDS_PER_PARTITION * get_shuffle_partitions(spark),
        )
        sharded_df = candidates_df.withColumn(
            "shard", F.pmod(F.xxhash64("home"), F.lit(n_shards))
        )
        yield sharded_df.drop("home"), stored_df.filter("home is null").drop(
            "home", "text"
        )


def sort_by_corpus_position(stretches: pa.Table) -> pa.Table:
    """Sort stretches by document, then by position."""
    return stretches.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def window_runs(
    tokens: Tokens, windows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first token and token count of each run of consecutive ascending windows."""
    text_idx = tokens.text_of(windows)
    run_idx = run_starts(text_idx, windows - np.arange(len(windows)))
    return (
        text_idx[run_idx],
        windows[run_idx],
        np.diff(run_idx, append=len(windows)) + length - 1,
    )


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect spans into one sorted list per document and checkpoint the result."""
    return checkpoint(
        spans.groupBy("doc_id").agg(
            F.expr("sort_array(collect_list(struct(start, end))) as spans")
        )
    )


def merge_spans(spans: list[dict[str, int]] | None) -> list[dict[str, int]]:
    """Merge sorted spans that overlap or are adjacent."""
    merged = []
    for span in spans or ():
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(dict(span))
    return merged


def uncovered_slices(spans: list[dict[str, int]]) -> list[slice]:
    """Return the slices of a document not covered by its merged spans."""
    return list(
        map(
            slice,
            [0, *(span["end"] for span in spans)],
            [*(span["start"] for span in spans), None],
        )
    )


@contextmanager
def _shared_anchor_runs_by_document(
    texts: DataFrame, search: RepeatSearch
) -> Iterator[DataFrame]:
    """Yield the ``runs`` of windows with a non-unique anchor, grouped by document, each with its partition key."""
    spark = texts.sparkSession
    runs_df = texts.mapInArrow(
        partial(_anchor_runs, search=search),
        "anchor long, doc_id long, first int, windows int, occurrences int",
    )
    anchor_stats_df = runs_df.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum(F.col("windows") + search.window - 1).alias("load"),
        F.min(F.xxhash64("doc_id", F.expr(f"first div {BLOCK_TOKENS}"))).alias("block"),
    )
    with stored_copy(spark, anchor_stats_df.filter("occurrences > 1")) as shared_df:
        (total_load,) = shared_df.selectExpr("coalesce(sum(load), 0)").first()
        partition_load = max(
            total_load // get_shuffle_partitions(spark),
            2 * RARE_OCCURRENCES * search.window,
        )
        partition_key = (
            F.when(
                F.col("load") > min(partition_load, search.most_tokens),
                _HOT_ANCHOR_HOME,
            )
            .when(F.col("occurrences") > RARE_OCCURRENCES, F.col("anchor"))
            .otherwise(F.col("block"))
        )
        keys_df = (
            shared_df.filter("anchor is not null")
            .select("anchor", partition_key.alias("home"))
            .hint("shuffle_hash")
        )
        is_heavy = is_heavy_key(shared_df, "anchor", "occurrences")
        keyed_df = split_skew_join(
            runs_df.drop("occurrences"), keys_df, ["anchor"], is_heavy
        )
        grouped_df = keyed_df.groupBy("doc_id").agg(
            F.expr("sort_array(collect_list(struct(first, windows, home))) as runs")
        )
        with stored_copy(spark, grouped_df) as stored_df:
            yield stored_df


def _anchor_runs(
    batches: Iterable[pa.RecordBatch], search: RepeatSearch
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of consecutive windows with the same anchor."""
    for batch in slice_text_batches(batches):
        tokens = search.tokenize(batch["text"])
        windows = tokens.window_starts(search.window)
        if not len(windows):
            continue
        hashes = ngram_hashes(tokens.codes, search.gram)
        # Pack the position into the low bits, so that a window's minimum hash also gives its location.
        packed_hashes = hashes & ~_POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_hashes, search.window - search.gram + 1)[
            windows
        ]
        change_idx = run_starts(minimizers)
        anchors = hashes[minimizers[change_idx] & _POSITION_BITS]
        text_idx = tokens.text_of(windows[change_idx])
        # In periodic text, successive minimizers are the same n-gram at new positions; merge them into one run.
        run_idx = run_starts(anchors, text_idx)
        yield pa.record_batch(
            {
                "anchor": anchors[run_idx].view(np.int64),
                "doc_id": batch["doc_id"].take(text_idx[run_idx]),
                "first": (
                    windows[change_idx[run_idx]] - tokens.bounds[text_idx[run_idx]]
                ).astype(np.int32),
                "windows": np.diff(change_idx[run_idx], append=len(windows)).astype(
                    np.int32
                ),
                "occurrences": np.diff(run_idx, append=len(change_idx)).astype(
                    np.int32
                ),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_stretches(
    batches: Iterable[pa.RecordBatch], search: RepeatSearch
) -> Iterator[pa.RecordBatch]:
    """Emit stretches with partition keys. Hot-anchor duplicates within this task get null ``home`` and ``text``."""
    hot_buffer, buffered_tokens = [], 0
    for batch in slice_text_batches(batches):
        stretches = _merge_runs_into_stretches(batch, search)
        is_hot = stretches["home"].to_numpy() == _HOT_ANCHOR_HOME
        yield from stretches.filter(~is_hot).to_batches()
        if is_hot.any():
            hot_buffer.append(stretches.filter(is_hot))
            buffered_tokens += _token_count(hot_buffer[-1])
        if buffered_tokens > search.most_tokens // 2:
            duplicates, first_occurrences = _deduplicate_locally(
                pa.concat_tables(hot_buffer), search
            )
            yield from duplicates.to_batches()
            # Keep first occurrences buffered, if there are few, to deduplicate the rest of the task's input.
            hot_buffer = [first_occurrences]
            buffered_tokens = _token_count(first_occurrences)
            if buffered_tokens > search.most_tokens // 4:
                yield from _explode_windows(hot_buffer.pop(), search)
                buffered_tokens = 0
    if hot_buffer:
        duplicates, first_occurrences = _deduplicate_locally(
            pa.concat_tables(hot_buffer), search
        )
        yield from duplicates.to_batches()
        yield from _explode_windows(first_occurrences, search)


def _merge_runs_into_stretches(batch: pa.RecordBatch, search: RepeatSearch) -> pa.Table:
    """Merge each document's adjacent runs that share a partition key, and extract their text."""
    tokens = search.tokenize(batch["text"])
    text_idx = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
    starts, window_counts, keys = (
        field.to_numpy().astype(np.int64) for field in batch["runs"].flatten().flatten()
    )
    gap_offsets = starts - (np.cumsum(window_counts) - window_counts)
    run_idx = run_starts(text_idx, keys, gap_offsets)
    lengths = np.add.reduceat(window_counts, run_idx) + search.window - 1
    excerpts = tokens.excerpts(
        tokens.bounds[text_idx[run_idx]] + starts[run_idx], lengths
    )
    return _stretch_table(
        batch["doc_id"].take(text_idx[run_idx]),
        starts[run_idx],
        lengths,
        keys[run_idx],
        excerpts,
    )


def _deduplicate_locally(
    stretches: pa.Table, search: RepeatSearch
) -> tuple[pa.Table, pa.Table]:
    """Split stretches into duplicate spans and the stretches of first-occurrence windows."""
    stretches = sort_by_corpus_position(stretches)
    duplicates = search.find_repeats(stretches, search.window)
    tokens = search.tokenize(stretches["text"])
    doc_offsets = stretches["start"].to_numpy() - tokens.bounds[:-1]

    rows, starts, ends = (
        duplicates[name].to_numpy() for name in ("stretch", "start", "end")
    )
    coverage_deltas = np.zeros(len(tokens.codes) + 1, np.int8)
    coverage_deltas[starts - doc_offsets[rows]] += 1
    coverage_deltas[ends - search.window + 1 - doc_offsets[rows]] -= 1
    windows = tokens.window_starts(search.window)
    windows = windows[np.cumsum(coverage_deltas)[windows] == 0]

    remaining_rows, remaining_starts, lengths = window_runs(
        tokens, windows, search.window
    )
    first_occurrences = _stretch_table(
        stretches["doc_id"].take(remaining_rows),
        remaining_starts + doc_offsets[remaining_rows],
        lengths,
        np.full(len(remaining_starts), _HOT_ANCHOR_HOME),
        tokens.excerpts(remaining_starts, lengths),
    )
    nulls = pa.nulls(len(duplicates))
    duplicate_spans = _stretch_table(
        duplicates["doc_id"],
        starts,
        ends - starts,
        nulls.cast("int64"),
        nulls.cast("binary"),
    )
    return duplicate_spans, first_occurrences


def _explode_windows(
    stretches: pa.Table, search: RepeatSearch
) -> Iterator[pa.RecordBatch]:
    """Emit each window as a separate stretch, with its hash as the partition key."""
    for batch in slice_text_batches(stretches.to_batches()):
        tokens = search.tokenize(batch["text"])
        windows = tokens.window_starts(search.window)
        text_idx = tokens.text_of(windows)
        lengths = np.full(len(windows), search.window)
        starts = windows - tokens.bounds[text_idx] + batch["start"].to_numpy()[text_idx]
        keys = ngram_hashes(tokens.codes, search.window)[windows].view(np.int64)
        excerpts = tokens.excerpts(windows, lengths)
        yield from _stretch_table(
            batch["doc_id"].take(text_idx), starts, lengths, keys, excerpts
        ).to_batches()


def _stretch_table(doc_ids, starts, lengths, keys, texts) -> pa.Table:
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts,
            "end": starts + lengths,
            "home": keys,
            "text": texts,
        }
    )


def _token_count(stretches: pa.Table) -> int:
    return int((stretches["end"].to_numpy() - stretches["start"].to_numpy()).sum())
