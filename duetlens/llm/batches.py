"""Executor-side helpers for processing Arrow batches of text as bytes or words, in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")

# Limits task memory usage, since intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Tables for ``bytes.translate`` that lowercase A-Z and replace word separators with spaces.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class RaggedArray(NamedTuple):
    """Variable-length lists stored as flat values and offsets: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
    ) -> RaggedArray:
        """Reinterpret the bytes of each string or binary value as a list of ``dtype``. Nulls become empty lists."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        return cls.of_sizes(
            pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def lists(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self.bounds) - 1)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return totals

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    indexes = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    indexes += np.arange(len(indexes))
    return indexes


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of ``texts``, each holding at most ``target_bytes`` bytes excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def iter_sliced_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_text_slices` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], target_bytes)
    )


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[RaggedArray, pa.Array]:
    """Tokenize the texts and return each text's word ids along with the vocabulary they index into."""
    raw = RaggedArray.of_binary(texts)
    normalized = np.frombuffer(
        raw.values.tobytes().translate(translation_table), np.uint8
    )
    in_word = normalized != SPACE
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = raw.bounds[:-1][raw.sizes > 0]
    is_word_start[text_starts] = in_word[text_starts]
    word_bytes = normalized[in_word]
    words = (
        RaggedArray(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        .to_binary()
        .dictionary_encode()
    )
    return (
        RaggedArray(
            words.indices.to_numpy(),
            np.searchsorted(np.flatnonzero(is_word_start), raw.bounds),
        ),
        words.dictionary,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
