"""Tests for histogram-based top-k selection, using a full sort of the scores as the reference."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from duetlens.llm.top_k import top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_multiset

INVALID_ROWS = [
    (1000, None),
    (1010, [1.0, None]),
    (1020, [math.nan]),
    (1030, [-math.inf]),
    (None, [9.0]),
]


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


@pytest.mark.parametrize(
    ("k", "magnitude", "block_queries"), [(5, 1.0, 8), (500, 1.0, 99), (3, 3e5, 99)]
)
def test_top_k_matches_full_sort(spark, k, magnitude, block_queries):
    rng = Random(k)
    repeated_vector = [0.9 * magnitude] * 4
    rows = [
        (
            vec_id,
            (
                repeated_vector
                if vec_id % 3 == 0
                else [rng.uniform(-1, 1) * magnitude for _ in range(4)]
            ),
        )
        for vec_id in range(-20, 130)
    ]
    rows += [(200, [0.0] * 4), (210, []), (220, [0.5]), (221, [0.5] * 6), rows[20]]
    rng.shuffle(rows)

    def quantized_dot_product(left: list[float], right: list[float]) -> int:
        return sum(
            math.floor(1024 * x) * math.floor(1024 * y)
            for x, y in zip(left, right, strict=False)
        )

    expected = Counter()
    for query_id, query in {
        vec_id: vector for vec_id, vector in rows if vec_id % 10 == 0
    }.items():
        neighbors = sorted(
            (-quantized_dot_product(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        expected.update(
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(neighbors, start=1)
        )
    vectors_df = vectors(spark, rows + INVALID_ROWS)
    assert (
        collect_multiset(
            top_k(
                vectors_df,
                vectors_df.filter("vec_id % 10 = 0"),
                k,
                block_queries=block_queries,
            )
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), *INVALID_ROWS]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert top_k(vectors(spark, rows), vectors(spark, rows)).isEmpty()


def test_raises_if_scores_could_overflow(spark):
    vectors_df = vectors(spark, [(0, [1e30]), (1, [1.0])])
    with pytest.raises(ValueError, match="overflow"):
        top_k(vectors_df, vectors_df)
