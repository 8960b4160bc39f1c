"""Shingle sets and their fast similarity sketches.

Follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017). The probability that two sketches
match in a coordinate equals the Jaccard similarity of their sets, and the fraction of matching coordinates obeys
the same Chernoff bounds as MinHash. A sketch of size t over n elements needs O(n + t log t) hashes instead of n * t.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from duetlens.llm.batches import (
    WHITESPACE_TRANSLATION,
    RaggedArray,
    hash_words,
    concat_ranges,
    mix64,
    split_words,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    A shorter text produces a single shingle of all its words, or an empty set if it has no words.
    """
    words, distinct_words = split_words(texts, WHITESPACE_TRANSLATION)
    word_hashes = np.append(
        hash_words(distinct_words)[words.values], np.zeros(shingle_size, np.uint64)
    )
    n_shingles = np.maximum(words.sizes - shingle_size + 1, np.minimum(words.sizes, 1))
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    text_ends = np.repeat(words.bounds[1:], n_shingles)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(
            shingles + word_hashes[starts + offset] * (starts + offset < text_ends)
        )
    shingles_by_text = RaggedArray.of_sizes(shingles, n_shingles)
    for text_shingles in shingles_by_text.lists():
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ends[1:] != text_ends[:-1])
    return RaggedArray(
        shingles[is_first],
        np.searchsorted(np.flatnonzero(is_first), shingles_by_text.bounds),
    )


def compute_sketches(sets: RaggedArray, n_bins: int, seed: int) -> np.ndarray:
    """Return one sketch of ``n_bins`` coordinates per set. All sets must be non-empty.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the first round
    that fills it. A set is finished once all its bins are filled. From round ``n_bins`` on, each round assigns all
    elements to the next bin in order, so every coordinate is filled within ``2 * n_bins`` rounds.
    """
    if 2 * n_bins >= 1 << _ROUND_BITS:
        raise ValueError(
            f"a sketch of {n_bins} coordinates is too large; use fewer rows per band"
        )
    sketches = np.full((len(sets.sizes), n_bins), _EMPTY_BIN)
    active_rows = np.arange(len(sketches))
    sizes = sets.sizes
    elements = sets.values
    row_starts = sets.owners * n_bins
    for round_idx, salt in enumerate(
        np.random.SeedSequence(seed).generate_state(2 * n_bins, np.uint64)
    ):
        if not len(active_rows):
            break
        hashes = mix64(elements + salt)
        bins = (
            (((hashes & 0xFFFFFF) * n_bins) >> 24).view(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        values = (hashes >> _ROUND_BITS) | np.uint64(round_idx << (64 - _ROUND_BITS))
        np.minimum.at(sketches.reshape(-1), row_starts + bins, values)
        has_empty_bin = (sketches[active_rows] == _EMPTY_BIN).any(axis=1)
        if not has_empty_bin.all():
            is_active = np.repeat(has_empty_bin, sizes)
            active_rows = active_rows[has_empty_bin]
            sizes = sizes[has_empty_bin]
            elements = elements[is_active]
            row_starts = row_starts[is_active]
    return sketches


def required_band_count(
    threshold: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the number of LSH bands needed to cap the false negative rate at ``miss_probability``.

    The rate is computed for two sets whose similarity is exactly ``threshold``.
    """
    return (
        1
        if threshold >= 1
        else math.ceil(
            math.log(miss_probability) / math.log1p(-(threshold**rows_per_band))
        )
    )


def compute_band_keys(
    sets: RaggedArray, n_bands: int, rows_per_band: int, seed: int
) -> RaggedArray:
    """Return one 64-bit key per LSH band of each set's sketch. Empty sets have no keys."""
    is_nonempty = sets.sizes > 0
    sketches = compute_sketches(
        RaggedArray.of_sizes(sets.values, sets.sizes[is_nonempty]),
        n_bands * rows_per_band,
        seed,
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix64(keys + sketches[:, row::rows_per_band])
    return RaggedArray.of_sizes(keys.reshape(-1).view(np.int64), is_nonempty * n_bands)
