"""Pack documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.llm.batches import RaggedArray, concat_ranges, iter_sliced_batches
from duetlens.llm.frames import select_id_and_text, split_by_duplicate_ids
from duetlens.llm.tokenizing import ENCODE_BYTES, Vocabulary
from duetlens.operators.partitions import spread

ID_TYPE = np.dtype("<u4")

_COPIES_PER_CHUNK = 10_000
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECE_SCHEMA = ", ".join(f"{name}: long" for name in _PIECE_FIELDS)
_SEQUENCE_SCHEMA = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"


def pack_sequences(
    docs: DataFrame,
    sequence_length: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into fixed-length sequences.

    Returns one row per sequence with ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``. ``ids`` holds
    little-endian 32-bit integers, padded with ``end_id``. Each piece records its ``doc_id``, ``start`` in the
    document, ``length``, the document's total token count (``doc_tokens``) and its ``offset`` in the sequence.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than a sequence are
    split, into full sequences plus a remainder.

    A seeded hash assigns documents to groups of about ``group_bytes`` of text, regardless of source, and each
    group is packed independently. Duplicate rows are salted so that they cannot skew a group. Tokens are
    shuffled once, and the result does not depend on the partitioning.

    Null or empty text is encoded as a single ``end_id`` token. Every row is packed, including duplicates and rows
    with a null id. Pieces of equal length are ordered by id, then by tokens. Other columns are ignored, and empty
    input produces no sequences.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)
    texts = select_id_and_text(docs)
    # Add a per-row overhead, since a row uses memory even if its text is empty.
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    group_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text", "copy"),
        F.lit(math.ceil(total_bytes / group_bytes)),
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in iter_sliced_batches(batches, ENCODE_BYTES):
            token_ids = encoder.encode_documents(batch["text"], end_id)
            yield batch.drop_columns("text").append_column("ids", token_ids.to_binary())

    def pack_group(rows: pa.Table) -> pa.Table:
        return _pack_group(rows, vocabulary.dtype, sequence_length, end_id)

    bucketed = _number_duplicates(texts).select(
        "doc_id", "text", group_id.alias("group")
    )
    tokenized = bucketed.mapInArrow(tokenize, "doc_id long, group long, ids binary")
    return tokenized.groupBy("group").applyInArrow(pack_group, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_sequences` output into one row per piece, with its fields, ``sequence_id`` and ``ids``."""
    byte_offset, byte_length = (
        (F.col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "ids")
    return pieces.withColumn("ids", F.col("ids").substr(byte_offset + 1, byte_length))


def first_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin it fits in. Return each item's bin and offset within it.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree,
    so both finding a bin and updating the tree take logarithmic time.
    """
    n_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for size in sizes:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= size
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _number_duplicates(texts: DataFrame) -> DataFrame:
    """Add a ``copy`` column that numbers rows with the same id and text, starting from 0.

    Duplicates are counted before the shuffle and re-expanded in chunks, so that no single task holds every copy
    of a heavily duplicated row.
    """
    duplicate_rows, unique_rows = split_by_duplicate_ids(texts)
    chunks = (
        duplicate_rows.groupBy("doc_id", "text")
        .count()
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_PER_CHUNK))
            ),
        )
        .transform(spread, "doc_id", "text", "first")
    )
    copy_ids = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_CHUNK, "count") - 1
    )
    return unique_rows.withColumn("copy", F.lit(0).cast("long")).union(
        chunks.select("doc_id", "text", F.explode(copy_ids))
    )


def _pack_group(
    rows: pa.Table, dtype: np.dtype, capacity: int, pad_id: int
) -> pa.Table:
    rows = rows.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    docs = RaggedArray.of_binary(rows["ids"], dtype)
    n_pieces = -(-docs.sizes // capacity)
    doc_idx = np.repeat(np.arange(len(rows)), n_pieces)
    starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
    lengths = np.minimum(docs.sizes[doc_idx] - starts, capacity)

    longest_first = np.argsort(-lengths, kind="stable")
    sequence_idx, offsets = np.empty((2, len(lengths)), np.int64)
    sequence_idx[longest_first], offsets[longest_first] = first_fit(
        lengths[longest_first].tolist(), capacity
    )

    n_sequences = sequence_idx.max() + 1
    packed_ids = np.full(n_sequences * capacity, pad_id, ID_TYPE)
    dst_starts = sequence_idx * capacity + offsets
    for dst, src, size in zip(
        dst_starts.tolist(),
        (docs.bounds[doc_idx] + starts).tolist(),
        lengths.tolist(),
        strict=True,
    ):
        packed_ids[dst : dst + size] = docs.values[src : src + size]

    fields = [
        rows["doc_id"].take(doc_idx).combine_chunks(),
        starts,
        lengths,
        docs.sizes[doc_idx],
        offsets,
    ]
    pieces = pa.StructArray.from_arrays(fields, _PIECE_FIELDS).take(
        np.argsort(dst_starts)
    )
    return pa.table(
        {
            "sequence_id": (rows["group"][0].as_py() << 32) + np.arange(n_sequences),
            "n_tokens": np.bincount(sequence_idx, lengths).astype(np.int64),
            "ids": RaggedArray(
                packed_ids, np.arange(n_sequences + 1) * capacity
            ).to_binary(),
            "pieces": RaggedArray.of_sizes(
                pieces, np.bincount(sequence_idx)
            ).to_lists(),
        }
    )
