"""Tests for near-duplicate grouping against an all-pairs reference, and for the statistical accuracy of sketches."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from duetlens.llm.batches import RaggedArray
from duetlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from duetlens.llm.sketching import compute_sketches
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    random_text,
    reference_connected_components,
)
from tests.support import collect_multiset


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def make_corpus() -> list[tuple]:
    """Build a dense cluster, a sparse one (shared buckets, few edges), a transitive chain and pairs at the threshold."""
    rng = Random(1)
    dense_base = random_text(rng, 200)
    sparse_base = random_text(rng, 100)
    threshold_base = random_text(rng, 104)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 2))
    texts = [
        *chain,
        *[dense_base] * 10,
        *(mutate_text(rng, dense_base, 1) for _ in range(60)),
        dense_base.upper().replace(" ", "\n\t"),
    ]
    texts += [
        mutate_text(rng, sparse_base, rng.choice([1, 2, 2, 3])) for _ in range(80)
    ]
    texts += [
        threshold_base,
        " ".join(threshold_base.split()[:84]),
        " ".join(threshold_base.split()[21:]),
        "two words",
        "words two",
        "a " * 9,
        "a",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, dense_base), (8000, None)]


@pytest.mark.parametrize("block_shingles", [700, 500_000])
def test_groups_match_all_pairs_comparison(spark, block_shingles):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in make_corpus()]
    docs_with_id = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_with_id, 2)
        if x and 5 * len(x & y) >= 4 * len(x | y)
    ]
    components = reference_connected_components(dict(docs_with_id), edges)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, make_corpus()), block_shingles=block_shingles
    )
    assert collect_multiset(groups_df) == Counter(
        (
            doc_id,
            len(shingle_set),
            components.get(doc_id),
            components.get(doc_id) == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    )


def test_keeps_one_unmodified_row_per_group(spark):
    text = random_text(Random(2), 50)
    duplicates = [(5, text), (4, f"{text} more"), *[(3, text)] * 50_000]
    docs_df = make_documents_df(
        spark, [*duplicates, (None, text), (6, None), (7, None), (8, "")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id", "rank") == Counter(
        (doc_id, "theirs") for doc_id in (3, None, 6, 7, 8)
    )


@pytest.mark.parametrize("size", [5, 100, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        2**63, size=(200, size), dtype=np.uint64
    )
    full_sketches, subset_sketches = (
        compute_sketches(
            RaggedArray.of_sizes(hashes[:, :set_size].reshape(-1), [set_size] * 200),
            256,
            seed=0,
        )
        for set_size in (size, size * 4 // 5)
    )
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert full_sketches.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * np.sqrt(0.8 * 0.2 / 256)
