"""Near-duplicate document detection using fast similarity sketches, LSH banding and exact verification.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes whose sketches match in any band are candidates. Bands with the same minimum node id are merged into
   one bucket, so each shingle set is shuffled a few times rather than once per band.
3. Each bucket is split into blocks of bounded size. Each block, plus the bucket's minimum node, is verified exactly
   and emits at most one edge per node. This resolves all small buckets and all groups of true duplicates.
4. If a multi-block bucket still spans several components, blocks of nodes outside the largest component are
   compared with all other blocks. A candidate pair is skipped only if its nodes are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetlens.llm.batches import RaggedArray, iter_sliced_batches
from duetlens.llm.frames import (
    all_block_ids,
    select_id_and_text,
    assign_block,
    get_unresolved_buckets,
)
from duetlens.llm.sketching import (
    compute_band_keys,
    required_band_count,
    compute_shingle_sets,
)
from duetlens.operators.components import connected_components
from duetlens.operators.joins import null_safe_join
from duetlens.operators.skipping import prefilter, unique_column_name
from duetlens.sources.scratch import materialize

# Small enough for the arrays used in one sketching round to fit in the CPU cache.
_SKETCH_BYTES = 1 << 19
_BLOCK_NODES = 500
_SHINGLES_PER_PRODUCT = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = 8,
    miss_probability: float = 1e-6,
    block_shingles: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Group near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingles are its n-grams of
    ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two documents match if the Jaccard
    similarity of their full shingle sets is at least ``threshold``. ``component_id`` is the minimum id in the connected
    component, and that document is ``kept``. The band count is chosen so that a pair exactly at the threshold is missed
    with ``miss_probability``, and more similar pairs far less often. ``block_shingles`` only affects task size.

    Text that is null or has no words matches nothing. Rows with the same id are treated as one document with the
    matches of all its texts, and each produces an output row. A row with a null id matches nothing, has no component
    and is kept. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    texts = select_id_and_text(docs)
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    n_bands = required_band_count(threshold, band_rows, miss_probability)
    signatures = materialize(
        _compute_signatures(texts, shingle_words, n_bands, band_rows, seed)
    )
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    # A node's load is the block capacity used by its shingles or its comparison matrix row, whichever is larger.
    load = F.greatest(F.max("n_shingles"), F.lit(block_shingles // _BLOCK_NODES))
    nodes = materialize(
        valid_signatures.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            load.alias("load"),
            F.first("keys").alias("keys"),
        )
    )
    exact_match_edges = (
        valid_signatures.select("digest", "doc_id")
        .join(nodes.select("digest", "node"), "digest")
        .drop("digest")
    )

    members = materialize(_build_lsh_buckets(nodes, block_shingles))
    shingle_sets = materialize(
        _compute_candidate_shingles(texts, members, shingle_words)
    )
    edges = _verify_candidate_pairs(
        _assign_initial_tiles(members), shingle_sets, min_jaccard
    )
    if not (large_buckets := members.filter("blocks > 1")).isEmpty():
        edges = connected_components(edges)
        edges = edges.union(
            _verify_candidate_pairs(
                _assign_unresolved_tiles(
                    get_unresolved_buckets(large_buckets, edges, block_shingles)
                ),
                shingle_sets,
                min_jaccard,
            )
        )
    components = connected_components(edges.union(exact_match_edges)).toDF(
        "doc_id", "component"
    )

    component = F.coalesce("component", "doc_id")
    return signatures.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep one unmodified row per group from :func:`find_near_duplicate_groups`, plus all rows with a null id.

    If several rows share the retained id, the one whose text sorts first is kept.
    """
    retained_ids = (
        find_near_duplicate_groups(docs, **settings).filter("kept").select("doc_id")
    )
    rank_col_name = unique_column_name(docs, "rank")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    retained_docs = docs.join(
        retained_ids, docs["doc_id"] == retained_ids["doc_id"], "left_semi"
    ).withColumn(rank_col_name, row_number)
    return (
        retained_docs.filter(F.col(rank_col_name) == 1)
        .drop(rank_col_name)
        .union(docs.filter("doc_id IS NULL"))
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, n_bands: int, band_rows: int, seed: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, _SKETCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets.lists()), pa.binary()
                    ),
                    "keys": compute_band_keys(
                        shingle_sets, n_bands, band_rows, seed
                    ).to_lists(),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, keys array<long>"
    )


def _build_lsh_buckets(nodes: DataFrame, block_load: int) -> DataFrame:
    """Return ``(bucket, node, load, blocks)``, where each bucket is identified by its minimum node id."""
    band_keys = nodes.select("node", "load", F.explode("keys").alias("key"))
    key_stats = band_keys.groupBy("key").agg(
        F.min("node").alias("bucket"), F.count("*").alias("nodes")
    )
    shared_keys = materialize(key_stats.filter("nodes > 1").drop("nodes"))
    members = materialize(
        prefilter(band_keys, shared_keys.select("key"))
        .join(shared_keys, "key")
        .drop("key")
        .distinct()
    )
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum("load") / block_load).alias("blocks")
    )
    return null_safe_join(members, block_counts, ["bucket"])


def _compute_candidate_shingles(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, _SKETCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {"node": batch["doc_id"], "shingles": shingle_sets.to_binary()}
            )

    candidate_ids = members.select(F.col("node").alias("doc_id"))
    candidates = (
        prefilter(texts, candidate_ids)
        .join(candidate_ids, "doc_id", "left_semi")
        .distinct()
    )
    return candidates.mapInArrow(shingle_batches, "node long, shingles binary")


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each node to one block of its bucket, and replicate the bucket's minimum node to every block."""
    n_blocks = F.col("blocks")
    tiles = F.when(F.col("node") == F.col("bucket"), all_block_ids(n_blocks)).otherwise(
        F.array(assign_block(n_blocks))
    )
    return members.select("bucket", "node", tiles.alias("tiles"))


def _assign_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Assign a tile to each block pair in a bucket that includes an outsider block. Those blocks are numbered first."""
    is_outsider = F.col("outsider")
    n_outer = F.col("outer_blocks")
    n_inner = F.col("inner_blocks")
    block_id = F.when(is_outsider, assign_block(n_outer)).otherwise(
        n_outer + assign_block(n_inner)
    )
    other_block_ids = all_block_ids(
        F.when(is_outsider, n_outer + n_inner).otherwise(n_outer)
    )
    tiles = F.transform(
        other_block_ids,
        lambda other_id: F.least(block_id, other_id) * (n_outer + n_inner)
        + F.greatest(block_id, other_id),
    )
    return members.select("bucket", "node", tiles.alias("tiles"))


def _verify_candidate_pairs(
    tile_assignments: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        roots = _find_component_roots(
            _build_jaccard_adjacency(
                RaggedArray.of_binary(tile["shingles"], np.uint64), threshold
            )
        )
        is_non_root = nodes != nodes[roots]
        return pa.table(
            {"node": nodes[is_non_root], "other": nodes[roots][is_non_root]}
        )

    tiles = tile_assignments.join(shingle_sets, "node").select(
        "bucket", F.explode("tiles").alias("tile"), "node", "shingles"
    )
    return tiles.groupBy("bucket", "tile").applyInArrow(
        verify_tile, "node long, other long"
    )


def _build_jaccard_adjacency(
    shingle_sets: RaggedArray, threshold: Fraction
) -> np.ndarray:
    """Build the adjacency matrix of set pairs whose exact Jaccard similarity is at least ``threshold``."""
    order = np.argsort(shingle_sets.values)
    shingles = shingle_sets.values[order]
    set_ids = shingle_sets.owners[order]
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    # A shingle that occurs in only one set contributes to no intersection, so it needs no column.
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    n_sets = len(shingle_sets.sizes)
    n_columns = columns.max(initial=-1) + 1
    intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros(
            (n_sets, min(_SHINGLES_PER_PRODUCT, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, shingle_sets.sizes)
    union_sizes = shingle_sets.sizes[:, None] + shingle_sets.sizes - intersection_sizes
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of an adjacency matrix, the lowest row index in its connected component."""
    roots = np.arange(len(adjacency))
    while (
        (min_neighbor_roots := np.where(adjacency, roots, len(roots)).min(axis=1))
        != roots
    ).any():
        roots = min_neighbor_roots[min_neighbor_roots]
    return roots
