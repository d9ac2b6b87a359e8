"""Substring deduplication using a suffix automaton per shard.

The corpus is matched against itself. Candidate text segments ("stretches") are partitioned so that
identical windows land in the same shard (see ``stretches``), and a suffix automaton is built from
each shard's distinct stretches. Matching statistics are then computed for every stretch against its
shard's automaton, and maximal matches that meet the length threshold are removed.

Automata for the shards with the most rows are broadcast, up to a fixed size budget, so their
stretches are matched without a shuffle. The total size of the automata grows with the corpus, so the
remaining stretches are shuffled to the task that builds their shard's automaton.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import run_starts, slice_text_batches, word_tokens
from fleetgauge.llm.corpus import join_annotations, document_texts, short_lived_shuffles
from fleetgauge.llm.stretches import (
    SPAN_SCHEMA,
    RepeatSearch,
    uncovered_slices,
    sort_by_corpus_position,
    merge_spans,
    shared_stretches,
    group_spans_by_document,
)
from fleetgauge.llm.suffix_automaton import SuffixAutomaton
from fleetgauge.operators.joins import top_n_rows

MAX_BROADCAST_SHARDS = 1000


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 20,
    shard_words: int = 2**15,
    broadcast_bytes: int = 2**22,
) -> DataFrame:
    """Remove every word covered by a sequence of ``length`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Words are compared without
    normalization, and matches are computed on the original input. ``shard_words`` is the target
    automaton size, and ``broadcast_bytes`` caps the total text size of the shards whose automata are
    broadcast; neither affects the result.

    Returns ``doc_id``, ``n_words``, ``removed`` (maximal word spans, end exclusive) and ``text`` (the
    remaining words joined by single spaces). Null text is treated as empty, and long text is not
    truncated. Rows are deduplicated by id, rows with a null id are dropped, and other columns are
    ignored. Empty input produces empty output.
    """

    def match_shard(shard: pa.Table) -> pa.Table:
        return repeated_spans(sort_by_corpus_position(shard), length).drop_columns(
            "stretch"
        )

    ngram_size = min(length, max(length // 2, 4))
    search = RepeatSearch(
        word_tokens, length, ngram_size, shard_words, 2 * shard_words, repeated_spans
    )
    with short_lived_shuffles(docs.sparkSession):
        texts = document_texts(docs)
        with shared_stretches(texts, search) as (stretches, resolved_spans):
            is_broadcast = F.col("shard").isin(
                _select_broadcast_shards(stretches, broadcast_bytes)
            )
            broadcast_spans = _match_with_broadcast_automata(
                stretches.filter(is_broadcast), length
            )
            shuffled_spans = (
                stretches.filter(~is_broadcast)
                .groupBy("shard")
                .applyInArrow(match_shard, SPAN_SCHEMA)
            )
            spans = group_spans_by_document(
                broadcast_spans.unionByName(shuffled_spans).unionByName(resolved_spans)
            )
    output_schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string"
    return join_annotations(texts, spans).mapInArrow(_remove_spans, output_schema)


def repeated_spans(stretches: pa.Table, length: int) -> pa.Table:
    """Return spans of consecutive windows that also occur earlier. ``stretches`` must be in corpus order."""
    return _find_match_spans(_build_automaton(stretches), stretches, length)


def _select_broadcast_shards(stretches: DataFrame, budget_bytes: int) -> list[int]:
    """Greedily select the shards with the most stretches whose combined text fits in ``budget_bytes``."""
    shard_stats = stretches.groupBy("shard").agg(
        F.count("*").alias("rows"), F.sum(F.length("text")).alias("size")
    )
    selected_shards = []
    for shard, _, size in top_n_rows(
        shard_stats, MAX_BROADCAST_SHARDS, F.desc("rows"), F.col("shard")
    ).collect():
        if size <= budget_bytes:
            selected_shards.append(shard)
            budget_bytes -= size
    return selected_shards


def _match_with_broadcast_automata(stretches: DataFrame, length: int) -> DataFrame:
    """Build each shard's automaton on the executors, broadcast the automata, and match stretches map-side."""

    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(sort_by_corpus_position(shard))
        return pa.table(
            {"shard": shard["shard"][:1], "automaton": [automaton.to_bytes()]}
        )

    first_occurrences = stretches.groupBy("shard", "text").agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    reference_df = first_occurrences.select("shard", "text", "place.*")
    automaton_rows = (
        reference_df.groupBy("shard")
        .applyInArrow(build_serialized_automaton, "shard long, automaton binary")
        .collect()
    )
    automata = stretches.sparkSession.sparkContext.broadcast(
        {shard: bytes(payload) for shard, payload in automaton_rows}
    )

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_starts = run_starts(batch["shard"].to_numpy()).tolist()
            for start, end in zip(shard_starts, [*shard_starts[1:], len(batch)]):
                automaton = SuffixAutomaton.from_bytes(
                    automata.value[batch["shard"][start].as_py()]
                )
                yield from _find_match_spans(
                    automaton, batch[start:end], length
                ).drop_columns("stretch").to_batches()

    return stretches.sortWithinPartitions("shard").mapInArrow(
        match_batches, SPAN_SCHEMA
    )


def _build_automaton(stretches: pa.Table) -> SuffixAutomaton:
    """Build an automaton from stretches in corpus order, skipping duplicates since they would not change it."""
    automaton, seen_texts = SuffixAutomaton(), set()
    for doc_id, start, text in _rows(stretches):
        if text not in seen_texts:
            seen_texts.add(text)
            automaton.add(text.split(), _corpus_position(doc_id, start))
    return automaton


def _find_match_spans(
    automaton: SuffixAutomaton, stretches: pa.Table | pa.RecordBatch, length: int
) -> pa.Table:
    """Return one span per run of consecutive words that each end a repeat of at least ``length`` words."""
    spans = []
    for row_index, (doc_id, start, text) in enumerate(_rows(stretches)):
        span = None
        match_lengths = automaton.matching_statistics(
            text.split(), _corpus_position(doc_id, start)
        )
        for end, match_length in enumerate(match_lengths, start + 1):
            if match_length < length:
                span = None
            elif span:
                span["end"] = end
            else:
                span = {
                    "stretch": row_index,
                    "doc_id": doc_id,
                    "start": end - match_length,
                    "end": end,
                }
                spans.append(span)
    return pa.Table.from_pylist(
        spans,
        pa.schema(dict.fromkeys(["stretch", "doc_id", "start", "end"], pa.int64())),
    )


def _rows(stretches: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
    return zip(*(stretches[name].to_pylist() for name in ("doc_id", "start", "text")))


def _corpus_position(doc_id: int, word_offset: int) -> int:
    """Pack a document id and word offset into one integer that sorts in corpus order."""
    return (doc_id << 32) + word_offset


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 2**20):
        tokenized_texts = [
            text.split() for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        removed_spans = [merge_spans(spans) for spans in batch["spans"].to_pylist()]
        deduplicated_texts = [
            b" ".join(
                filter(None, (b" ".join(words[gap]) for gap in uncovered_slices(spans)))
            )
            for words, spans in zip(tokenized_texts, removed_spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(map(len, tokenized_texts), pa.int64()),
                "removed": pa.array(removed_spans, batch["spans"].type),
                "text": pa.array(deduplicated_texts, pa.binary()).view(pa.string()),
            }
        )
