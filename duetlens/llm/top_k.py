"""Exact top-k inner-product search by distributed histogram selection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duetlens.llm.batches import RaggedArray
from duetlens.sources.scratch import materialize, create_scratch_folder

_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_SCORES_PER_TILE = 1 << 20
_HIT_SCHEMA = "query_id long, vec_id long, score long"


class _QueryBlock(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray


def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024,
    block_queries: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates (all if fewer).

    Both tables need ``vec_id`` and ``embedding`` columns. Each component x is quantized to ``floor(scale * x)``, so
    inner-product scores are exact. Ties are broken by ascending id, and a query never matches its own id.

    Queries are processed in blocks of about ``block_queries``. Each task scores its candidates against the block
    and builds a histogram per query. The merged histograms identify the bin containing each k-th score, and later
    passes subdivide that bin until it is one value wide. A final pass keeps the scores at or above that value.
    Candidates are never shuffled or globally sorted, and each task emits at most ``k`` rows per query, regardless
    of ties.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short vectors are
    zero-padded. Duplicate candidate rows are ranked separately, while queries are deduplicated by id, keeping the
    lexicographically largest vector. Other columns are ignored. Raises ValueError if scores could exceed 2^61.
    """
    spark = candidates.sparkSession
    candidates = materialize(_quantize(candidates, scale))
    queries = materialize(
        _quantize(queries, scale).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    (n_queries, query_norm), (_, candidate_norm) = _get_count_and_max_norm(
        queries
    ), _get_count_and_max_norm(candidates)
    score_bits = math.ceil(query_norm * candidate_norm * (1 + 1e-9)).bit_length()
    if score_bits > 61:
        raise ValueError(
            "the scores could overflow 64-bit integers; use a smaller scale"
        )

    scratch_folder = create_scratch_folder(spark, "hits")
    n_blocks = math.ceil(n_queries / block_queries)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    for block_idx in range(n_blocks):
        if query_rows := queries.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block_idx
        ).toArrow():
            # Matrix multiplication is much faster in float64 than in int64, and is exact below 2^53.
            block = _build_query_block(
                query_rows, np.float64 if score_bits <= 53 else np.int64
            )
            hits = _select_top_candidates(
                candidates, block, _find_kth_scores(candidates, block, k, score_bits), k
            )
            hits.withColumn("rank", rank).filter(F.col("rank") <= k).write.mode(
                "append"
            ).parquet(scratch_folder.path)
    return spark.read.schema(
        "query_id long, rank int, vec_id long, score long"
    ).parquet(scratch_folder.path)


def _quantize(vectors: DataFrame, scale: float) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"),
        F.transform(embedding, lambda x: F.floor(x * scale)).alias("vector"),
    )


def _get_count_and_max_norm(vectors: DataFrame) -> tuple[int, float]:
    """Return the number of vectors and their maximum L2 norm, which bounds the scores."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, max_squared_norm = vectors.agg(F.count("*"), F.max(squared_norm)).first()
    return count, math.sqrt(max_squared_norm or 0)


def _build_query_block(rows: pa.Table, dtype: type) -> _QueryBlock:
    vectors = RaggedArray.of_lists(rows["vector"])
    return _QueryBlock(
        rows["vec_id"].to_numpy(), _to_matrix(vectors, vectors.sizes.max(), dtype)
    )


def _to_matrix(vectors: RaggedArray, width: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(vectors.sizes), vectors.sizes.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < vectors.sizes[:, None]] = vectors.values
    return matrix[:, :width]


def _iter_score_tiles(
    batches: Iterator[pa.RecordBatch], block: _QueryBlock
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's sorted candidate ids, its scores (one row per query) and a mask excluding self-matches."""
    tile_size = max(1, _SCORES_PER_TILE // len(block.ids))
    for batch in batches:
        for start in range(0, len(batch), tile_size):
            tile = batch.slice(start, tile_size).sort_by("vec_id")
            ids = tile["vec_id"].to_numpy()
            vectors = _to_matrix(
                RaggedArray.of_lists(tile["vector"]),
                block.vectors.shape[1],
                block.vectors.dtype,
            )
            yield ids, (block.vectors @ vectors.T).astype(np.int64), block.ids[
                :, None
            ] != ids


def _find_kth_scores(
    candidates: DataFrame, block: _QueryBlock, k: int, score_bits: int
) -> np.ndarray:
    """Return each query's k-th highest score, or a value below all its scores if it has fewer than ``k``."""
    lower_bounds = np.full(len(block.ids), -(1 << score_bits))
    ranks = np.full(len(block.ids), k)
    for shift in reversed(range(0, score_bits + 1, _BIN_BITS)):
        counts = _compute_score_histograms(
            candidates, block, lower_bounds, shift, ranks
        )
        n_above = _counts_above(counts)
        kth_bin = np.argmax(n_above < ranks[:, None], axis=1)
        lower_bounds, ranks = (
            lower_bounds + (kth_bin << shift),
            ranks - n_above[np.arange(len(lower_bounds)), kth_bin],
        )
    return lower_bounds


def _counts_above(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)


def _compute_score_histograms(
    candidates: DataFrame,
    block: _QueryBlock,
    lower_bounds: np.ndarray,
    shift: int,
    ranks: np.ndarray,
) -> np.ndarray:
    """Build a score histogram per query, with bins of width ``2^shift`` starting at ``lower_bounds``.

    Counts are exact from the top bin down to the bin containing each query's target rank in ``ranks``.
    """

    def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(lower_bounds) * _BINS, np.int64)
        row_starts = np.arange(len(lower_bounds))[:, None] * _BINS
        for _, scores, not_self in _iter_score_tiles(batches, block):
            bins = (scores - lower_bounds[:, None]) >> shift
            counts += np.bincount(
                (row_starts + bins)[not_self & (bins >= 0) & (bins < _BINS)],
                minlength=len(counts),
            )
        # Prune bins below this task's score at the target rank, since they are also below the global one.
        is_needed = _counts_above(counts.reshape(-1, _BINS)) < ranks[:, None]
        cells = np.flatnonzero(is_needed.reshape(-1) & (counts > 0))
        yield pa.record_batch({"cell": cells, "scores": counts[cells]})

    partial_counts = candidates.mapInArrow(count_scores, "cell long, scores long")
    merged_counts = (
        partial_counts.groupBy("cell").agg(F.sum("scores").alias("scores")).toArrow()
    )
    totals = np.zeros(len(lower_bounds) * _BINS, np.int64)
    totals[merged_counts["cell"].to_numpy()] = merged_counts["scores"].to_numpy()
    return totals.reshape(-1, _BINS)


def _select_top_candidates(
    candidates: DataFrame, block: _QueryBlock, kth_scores: np.ndarray, k: int
) -> DataFrame:
    """Select candidates scoring above each query's k-th score, plus the ``k`` ties with the smallest ids per tile."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, scores, not_self in _iter_score_tiles(batches, block):
            is_tie = not_self & (scores == kth_scores[:, None])
            rows, cols = np.nonzero(
                not_self & (scores > kth_scores[:, None])
                | is_tie & (is_tie.cumsum(axis=1) <= k)
            )
            yield pa.record_batch(
                {
                    "query_id": block.ids[rows],
                    "vec_id": ids[cols],
                    "score": scores[rows, cols],
                }
            )

    return candidates.mapInArrow(filter_candidates, _HIT_SCHEMA)
