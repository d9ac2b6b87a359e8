"""Group near-duplicate documents using MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets are first deduplicated. Those that then share a band are
candidates. Candidate pairs are never materialised. Instead, documents are assigned to *cells*, which
are comparison groups of bounded size. Within a cell, signatures are compared batch by batch, unpruned
pairs are verified on their full sets, and only edges that merge two components are emitted. Cells are
built in three phases:

1. Each document is compared with its leader (the smallest id it shares a band with) and with a block
   of documents that have the same leader. This connects most of each component in linear time.
2. In large buckets that still span several components, each block outside the largest component probes
   one block inside it. This is also linear, and repeats as long as it halves the remaining work.
3. Members outside a bucket's largest component are compared with all other members, block by block.
   This guarantees that every candidate pair is either compared or already connected.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import text_bytes, slice_text_batches
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.corpus import join_annotations, document_texts, short_lived_shuffles
from fleetgauge.llm.minhash import MinHash
from fleetgauge.operators.joins import is_heavy_key, split_skew_join, lookup_join
from fleetgauge.sources.scratch import checkpoint, stored_copy

# For block sizing, a document's weight (``seats``) is 1, plus 1 per this many shingles.
SHINGLES_PER_SEAT = 2048

# Probe a bucket only if comparing it exhaustively would take more cells than this.
FEW_CELLS = 16

_ANY_BAND = -1


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, which is true for the smallest id
    in each component. ``block_size`` limits how many documents a task compares at once and does not
    affect the result.

    Text that is null or has no words matches nothing, and long text is not truncated. The threshold is
    inclusive. Rows are deduplicated by id, rows with a null id are dropped, empty input gives empty
    output, and other columns are ignored.
    """
    spark = docs.sparkSession
    with short_lived_shuffles(spark):
        texts = document_texts(docs)
        schema = "doc_id long, n_shingles long, digest binary, signature binary, buckets array<long>"
        with stored_copy(
            spark, texts.mapInArrow(partial(_compute_sketches, minhash=minhash), schema)
        ) as sketches:
            members = _with_representatives(sketches)
            representatives = members.filter(
                "doc_id = representative and n_shingles > 0"
            ).select("doc_id")
            components = _find_components(
                texts,
                join_annotations(sketches, representatives, "left_semi"),
                minhash,
                block_size,
            )
        joined = lookup_join(
            members,
            components.toDF("representative", "component_id"),
            ["representative"],
            "left",
        )
    component_id = F.coalesce("component_id", "representative")
    is_canonical = F.col("doc_id") == component_id
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Map each document to its ``representative``, the smallest id with an identical shingle set."""
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    duplicates = by_digest.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    ).filter("size > 1")
    members = lookup_join(
        sketches.select("doc_id", "n_shingles", "digest"),
        checkpoint(duplicates),
        ["digest"],
        "left",
    )
    return checkpoint(
        members.select(
            "doc_id",
            "n_shingles",
            F.coalesce("first", "doc_id").alias("representative"),
        )
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Find the connected components among documents with distinct shingle sets."""
    spark = texts.sparkSession
    doc_weight = (
        (1 + F.col("n_shingles") / SHINGLES_PER_SEAT).cast("long").alias("seats")
    )
    with stored_copy(
        spark, sketches.select("doc_id", doc_weight, "signature", "buckets")
    ) as distinct:
        bucket_members = _shared_bucket_members(distinct)
        initial_cells = _assign_initial_cells(bucket_members, block_size)
        rows = join_annotations(
            texts,
            join_annotations(distinct, initial_cells.select("doc_id"), "left_semi"),
            "inner",
        )
        with stored_copy(spark, rows) as candidates:
            components = connected_components(
                _verify_links(
                    _build_first_pass_cells(initial_cells), candidates, minhash
                )
            )
            prev_cell_count = math.inf
            while True:
                members, cell_count = _unresolved_bucket_members(
                    bucket_members, initial_cells, components, block_size
                )
                should_probe = 0 < cell_count <= prev_cell_count / 2
                cells = _block_pairs_to_cells(
                    _build_probe_pairs(members)
                    if should_probe
                    else _every_meeting(members)
                )
                edges = _verify_links(
                    _prune_cell_members(cells, candidates, minhash), candidates, minhash
                )
                components, prev_cell_count = (
                    connected_components(components.union(edges)),
                    cell_count,
                )
                if not should_probe:
                    return components


def _shared_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per member of each non-singleton bucket, with the bucket's smallest id as ``leader``."""
    banded = sketches.select(
        "doc_id", "seats", F.posexplode("buckets").alias("band", "bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = checkpoint(buckets.filter("size > 1"))
    leaders = shared_buckets.drop("size").hint("shuffle_hash")
    return checkpoint(
        split_skew_join(
            banded, leaders, ["bucket"], is_heavy_key(shared_buckets, "bucket", "size")
        )
    )


def _assign_initial_cells(bucket_members: DataFrame, block_size: int) -> DataFrame:
    """Assign each candidate its smallest ``leader`` and a ``cell``, by hashing that leader's documents into blocks."""
    doc_leaders = checkpoint(
        bucket_members.groupBy("doc_id", "seats").agg(F.min("leader").alias("leader"))
    )
    block_counts = doc_leaders.groupBy("leader").agg(
        F.ceil(F.sum("seats") / block_size).alias("blocks")
    )
    joined = lookup_join(
        doc_leaders, checkpoint(block_counts.filter("blocks > 1")), ["leader"], "left"
    )
    cell_id = F.xxhash64("leader", _hash_block_id(F.coalesce("blocks", F.lit(1))))
    return checkpoint(joined.select("doc_id", "leader", cell_id.alias("cell")))


def _build_first_pass_cells(initial_cells: DataFrame) -> DataFrame:
    """Add the leader to each initial cell. All candidate pairs in these cells are eligible for comparison."""
    members = initial_cells.select(
        "cell", F.explode(F.array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    return members.select(
        "cell",
        "doc_id",
        F.lit(_ANY_BAND).alias("band"),
        F.array("doc_id").alias("circles"),
    )


def _unresolved_bucket_members(
    bucket_members: DataFrame,
    initial_cells: DataFrame,
    components: DataFrame,
    block_size: int,
) -> tuple[DataFrame, int]:
    """Return the members of buckets with unresolved pairs, and the number of cells the large buckets would need.

    Each member is assigned a ``block``. Blocks of a bucket's largest component are numbered from ``other_blocks``.
    """
    assignments = join_annotations(initial_cells, components).select(
        "doc_id", "cell", F.coalesce("component_id", "doc_id").alias("group")
    )
    members = checkpoint(
        join_annotations(bucket_members.drop("leader"), assignments, "inner")
    )
    component_stats = members.groupBy("bucket", "group").agg(
        F.sum("seats").alias("seats"),
        F.min("cell").alias("least_cell"),
        F.max("cell").alias("greatest_cell"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.expr("count(*) > 1 and min(least_cell) < max(greatest_cell) as is_open"),
        F.expr("max(struct(seats, group)).group as main_group"),
        F.expr(f"ceil(max(seats) / {block_size}) as main_blocks"),
        F.expr(f"ceil((sum(seats) - max(seats)) / {block_size}) as other_blocks"),
    )
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    unresolved = checkpoint(
        buckets.filter("is_open").withColumn(
            "cells", other_blocks * (other_blocks + main_blocks)
        )
    )
    (cell_count,) = (
        unresolved.filter(F.col("cells") > FEW_CELLS)
        .selectExpr("coalesce(sum(cells), 0)")
        .first()
    )

    main_block_id = F.when(
        F.col("group") == F.col("main_group"),
        other_blocks + _hash_block_id(main_blocks),
    )
    block_id = main_block_id.otherwise(_hash_block_id(other_blocks))
    return (
        lookup_join(members, unresolved, ["bucket"], "inner").withColumn(
            "block", block_id
        ),
        cell_count,
    )


def _build_probe_pairs(members: DataFrame) -> DataFrame:
    """In large buckets, pair each block outside the largest component with itself and one block of that component."""
    other_expr = "array(block, other_blocks + block % main_blocks)"
    main_expr = "if(block < 2 * other_blocks, sequence(block - other_blocks, other_blocks - 1, main_blocks), null)"
    partner_expr = (
        f"explode(if(block < other_blocks, {other_expr}, {main_expr})) as partner"
    )
    return members.filter(F.col("cells") > FEW_CELLS).selectExpr("*", partner_expr)


def _every_meeting(members: DataFrame) -> DataFrame:
    """Generate all block pairs in each bucket, except pairs within the largest component."""
    max_partner = "other_blocks + if(block < other_blocks, main_blocks, 0) - 1"
    return members.selectExpr("*", f"explode(sequence(0, {max_partner})) as partner")


def _block_pairs_to_cells(block_pairs: DataFrame) -> DataFrame:
    """Build one cell per block pair.

    Two members of a cell are compared only if all of their exclusion keys (``circles``) differ: their
    component, their first-pass cell, and their block if the cell spans two blocks.
    """
    return block_pairs.selectExpr(
        "xxhash64(bucket, band, least(block, partner), greatest(block, partner)) as cell",
        "doc_id",
        "band",
        "array(group, cell, if(block = partner, doc_id, block)) as circles",
    )


def _hash_block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _prune_cell_members(
    cells: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the cell members that are in at least one unpruned pair, so that only their text is shuffled."""

    def prune_cell(cell: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(cell), bool)
        for row, neighbours in _iter_candidate_pairs(
            cell, _matrix(cell["circles"]), minhash
        ):
            has_candidate[row] = has_candidate[neighbours] = True
        return cell.select(["cell", "doc_id", "band", "circles"]).filter(has_candidate)

    sketches = join_annotations(candidates.drop("text"), cells, "inner")
    return sketches.groupBy("cell").applyInArrow(
        prune_cell, "cell long, doc_id long, band int, circles array<long>"
    )


def _verify_links(
    cells: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges verified by exact Jaccard similarity. Each cell emits fewer edges than it has members."""

    def verify_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        exclusion_keys, sets, edges = _matrix(cell["circles"]).copy(), [], []
        components = exclusion_keys[:, 0]
        for row, neighbours in _iter_candidate_pairs(cell, exclusion_keys, minhash):
            if not sets:
                for batch in slice_text_batches(cell.to_batches()):
                    sets += minhash.shingle_sets(batch["text"])
            matched = np.unique(
                components[
                    neighbours[
                        minhash.are_similar(sets[row], [sets[i] for i in neighbours])
                    ]
                ]
            )
            edges += [
                {"one": int(components[row]), "other": component}
                for component in matched.tolist()
            ]
            components[np.isin(components, matched)] = components[row]
        return pa.Table.from_pylist(
            edges, pa.schema({"one": pa.int64(), "other": pa.int64()})
        )

    return (
        join_annotations(candidates, cells, "inner")
        .groupBy("cell")
        .applyInArrow(verify_cell, "one long, other long")
    )


def _iter_candidate_pairs(
    cell: pa.Table, exclusion_keys: np.ndarray, minhash: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the later rows that are its candidates in this cell and survive pruning.

    A pair that shares several bands is a candidate only in the first of them. The caller may update
    ``exclusion_keys`` in place during iteration to skip pairs that it has already connected.
    """
    buckets = _matrix(cell["buckets"])
    band = cell["band"][0].as_py()
    signatures = text_bytes(cell["signature"])[0].reshape(len(cell), -1)
    for row in range(len(cell) - 1):
        neighbours = (
            row
            + 1
            + np.flatnonzero(
                (exclusion_keys[row + 1 :] != exclusion_keys[row]).all(axis=1)
            )
        )
        if not len(neighbours):
            continue
        band_matches = buckets[neighbours] == buckets[row]
        is_candidate = (
            band_matches.any(axis=1)
            if band == _ANY_BAND
            else band_matches.argmax(axis=1) == band
        )
        neighbours = minhash.survivors(signatures, row, neighbours[is_candidate])
        if len(neighbours):
            yield row, neighbours


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 2**19):
        sets = list(minhash.shingle_sets(batch["text"]))
        signatures, buckets = zip(*map(minhash.sketch, sets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
                "signature": pa.array(signatures),
                "buckets": pa.array(buckets),
            }
        )
