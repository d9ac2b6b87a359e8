"""Pack tokenised documents into sequences of several context sizes, grouped into balanced training steps.

Implements hierarchical balance packing (Yao et al., 2025). Spark hash-partitions the documents into
pools of bounded size. Within each pool:

1. Each document is split into windows of the largest context size, and its remainder is routed to
   the smallest tier that fits it.
2. Tiers are packed from largest to smallest, each greedily taking the longest of its own pieces that fits.
3. Remaining space is filled from smaller tiers. If no whole piece fits, one is split to fill the gap.
4. Each tier's sequences are grouped into steps with equal token counts and similar attention cost,
   then load-balanced across the ranks of each step to avoid stragglers.

As a result, all but at most one sequence per pool fill their context size exactly.
"""

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import text_or_empty
from fleetgauge.llm.token_ids import Encoder
from fleetgauge.operators.joins import is_heavy_key
from fleetgauge.session import get_shuffle_partitions

# Each pool's sequence and step ids start at its pool id times this value.
IDS_PER_POOL = 2**32

# Per-row overhead in bytes, added to the text length when sizing pools.
_ROW_BYTES = 64

_NUMERIC_COLUMNS = (
    "doc_id start length doc_tokens sequence_id offset tier step_id rank".split()
)


@dataclass(frozen=True)
class TierConfig:
    """The context sizes to pack for, and the shape of a training step."""

    sizes: tuple[int, ...] = (128, 256, 512, 1024)
    ranks: int = 8  # number of devices per step
    windows_per_rank: int = (
        4  # token budget per rank per step, in multiples of the largest context size
    )

    def __post_init__(self):
        if (
            not self.sizes
            or list(self.sizes) != sorted(set(self.sizes))
            or self.sizes[0] < 1
        ):
            raise ValueError("context sizes must be positive and ascend")


class Piece(NamedTuple):
    """A contiguous span of tokens from one document in a pool."""

    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    tiers: TierConfig = TierConfig(),
    eos_id: int = 0,
    pool_bytes: int = 2**22,
) -> DataFrame:
    """Tokenise each row, append ``eos_id``, and pack the result. Each token belongs to exactly one piece.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence), ``tier`` (the sequence's context size),
    ``step_id``, ``rank`` and ``ids`` (token ids as little-endian uint32).

    Null text is treated as empty and produces only the EOS token. Long text spans multiple sequences.
    Rows with null or duplicate ids are packed too, because mixing repeats documents intentionally. Empty
    input gives empty output, and other columns are ignored. The tokenizer file is read on the driver
    and serialised with the tasks.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    (total_bytes,) = texts.select(
        F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)
    ).first()
    num_pools = -(-(total_bytes or 1) // pool_bytes)
    # Salt heavily repeated ids with the input partition id to spread their copies across pools.
    is_heavy = is_heavy_key(texts.groupBy("doc_id").count(), "doc_id", "count")
    row_hash = F.xxhash64("doc_id", "text", F.when(is_heavy, F.spark_partition_id()))
    encode = Encoder(Path(tokenizer_path).read_text("utf-8"))
    schema = ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])
    # Assign pools to partitions round-robin, since hash partitioning so few keys would cause skew.
    pooled = texts.withColumn("pool", F.pmod(row_hash, F.lit(num_pools)).cast("int"))
    partitioned = pooled.repartitionById(
        min(num_pools, get_shuffle_partitions(docs.sparkSession)), "pool"
    )
    return partitioned.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, encode, tiers, eos_id), schema
    )


def pack_tiers(
    lengths: Iterable[int], sizes: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths and return the sequences for each tier."""
    max_size = sizes[-1]
    sequences = {size: [] for size in sizes}
    pending = []
    for doc_index, length in enumerate(lengths):
        tail_start = length - length % max_size
        sequences[max_size] += [
            [Piece(max_size, doc_index, start)]
            for start in range(0, tail_start, max_size)
        ]
        if length > tail_start:
            pending.append(Piece(length - tail_start, doc_index, tail_start))
    pending.sort()

    for size, smaller_size in zip(sizes[::-1], [*sizes[-2::-1], 0]):
        split_index = bisect_right(pending, smaller_size, key=_piece_length)
        tier_pieces = pending[split_index:]
        pending = pending[:split_index]
        open_sequences = []
        while tier_pieces:
            open_sequences.append(_pop_fitting_pieces(tier_pieces, size))
        open_sequences.sort(key=_count_tokens)
        while open_sequences:
            sequence = open_sequences.pop()
            _fill_sequence(sequence, size, pending, open_sequences)
            sequences[
                min(tier for tier in sizes if tier >= _count_tokens(sequence))
            ].append(sequence)
            if not open_sequences and pending and pending[-1].length > smaller_size:
                open_sequences.append([pending.pop()])
    return sequences


def balance_steps(
    sequences: list[list[Piece]], per_step: int, ranks: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Yield one tier's training steps, each as a list of ``(rank, sequence)`` pairs.

    Attention cost is quadratic in each piece's length. A step takes sequences of similar cost and assigns
    them in rounds of one per rank, giving the most expensive sequence to the least loaded rank.
    """
    by_cost = sorted(sequences, key=_attention_cost, reverse=True)
    for step_start in range(0, len(by_cost), per_step):
        loads, step = [0] * ranks, []
        for offset in range(
            step_start, min(step_start + per_step, len(by_cost)), ranks
        ):
            for rank, sequence in zip(
                sorted(range(ranks), key=loads.__getitem__),
                by_cost[offset : offset + ranks],
            ):
                loads[rank] += _attention_cost(sequence)
                step.append((rank, sequence))
        yield step


def _pop_fitting_pieces(pieces: list[Piece], capacity: int) -> list[Piece]:
    """Repeatedly pop the longest piece that fits the remaining capacity. ``pieces`` must be sorted."""
    selected = []
    while num_fitting := bisect_right(pieces, capacity, key=_piece_length):
        selected.append(pieces.pop(num_fitting - 1))
        capacity -= selected[-1].length
    return selected


def _fill_sequence(
    sequence: list[Piece],
    size: int,
    fillers: list[Piece],
    open_sequences: list[list[Piece]],
) -> None:
    """Fill a sequence in place from smaller tiers or, once those run out, from the shortest open sequence."""
    while (remaining := size - _count_tokens(sequence)) and (fillers or open_sequences):
        if not fillers:
            fillers += sorted(open_sequences.pop(0))
        if selected := _pop_fitting_pieces(fillers, remaining):
            sequence += selected
        else:
            length, doc_index, start = fillers.pop()
            sequence.append(Piece(remaining, doc_index, start))
            insort(fillers, Piece(length - remaining, doc_index, start + remaining))


def _piece_length(piece: Piece) -> int:
    return piece.length


def _count_tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _attention_cost(sequence: list[Piece]) -> int:
    return sum(piece.length**2 for piece in sequence)


def _pack_pool(
    pool: pa.Table, encode: Encoder, tiers: TierConfig, eos_id: int
) -> pa.Table:
    pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    doc_ids = pool["doc_id"].to_pylist()
    eos = np.array([eos_id], np.uint32)
    token_ids = [
        np.concatenate([encode(text), eos], dtype="<u4")
        for text in pool["text"].to_pylist()
    ]
    tokens_per_rank = tiers.windows_per_rank * tiers.sizes[-1]

    sequence_id = step_id = pool["pool"][0].as_py() * IDS_PER_POOL
    numeric_rows, token_bytes = [], []
    for tier, sequences in pack_tiers(map(len, token_ids), tiers.sizes).items():
        for step in balance_steps(
            sequences, tiers.ranks * (tokens_per_rank // tier), tiers.ranks
        ):
            for rank, sequence in step:
                offset = 0
                for length, doc_index, start in sequence:
                    placement = (sequence_id, offset, tier, step_id, rank)
                    numeric_rows.append(
                        (
                            doc_ids[doc_index],
                            start,
                            length,
                            len(token_ids[doc_index]),
                            *placement,
                        )
                    )
                    token_bytes.append(
                        token_ids[doc_index][start : start + length].tobytes()
                    )
                    offset += length
                sequence_id += 1
            step_id += 1
    columns = {
        name: pa.array(values, pa.int64())
        for name, values in zip(_NUMERIC_COLUMNS, zip(*numeric_rows))
    }
    return pa.table({**columns, "ids": pa.array(token_bytes, pa.binary())})
