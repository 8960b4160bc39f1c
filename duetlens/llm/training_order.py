"""Write and read sharded token sequences in training order.

An output folder contains ``shards/``, which holds only token ids, and three Parquet tables: ``sequences``,
``documents`` and ``layout``. The layout is written last and serves as the completion marker.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetlens.llm.batches import RaggedArray, concat_ranges, mix64, iter_sliced_batches
from duetlens.llm.frames import select_id_and_text
from duetlens.llm.tokenizing import ENCODE_BYTES, Vocabulary
from duetlens.sources.folders import Folder
from duetlens.sources.scratch import staged

_FEISTEL_ROUNDS = 8
_SHARD_CHUNK_SCHEMA = (
    "shard int, positions array<long>, lengths array<long>, ids binary"
)
_SEQUENCE_SCHEMA = "slot long, sequence_no long, shard long, byte_offset long, n_tokens long, ids_crc32 long"


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of ``range(size)`` that any task can evaluate at any index without a lookup table.

    A Feistel network permutes the integers below the next power of four. Out-of-range results are permuted again
    until they are in range (cycle-walking; Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._step_keys())

    def backward(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        values = indices.astype(np.uint64)
        pending = np.arange(len(indices))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot. Sequences have a fixed size, as do all shards except the last."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardLayout:
        return cls(**spark.read.parquet(f"{folder}/layout").first().asDict())

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> Permutation:
        return Permutation(self.n_sequences, self.key)


def write_training_order(
    docs: DataFrame,
    folder: str,
    shuffle_key: str = "epoch-0",
    sequence_length: int = 1024,
    shard_sequences: int = 16_384,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write all tokens to a new or empty ``folder`` as shuffled sequences, and return its ``sequences`` table.

    Documents are concatenated in input order, each followed by ``end_id``. The token stream is split into
    sequences, and only the last is padded. ``shuffle_key`` determines the mapping from ``sequence_no`` to ``slot``,
    and each range of ``shard_sequences`` slots forms one ``shard``. The table also records each sequence's
    ``byte_offset``, its ``n_tokens`` before padding and the ``ids_crc32`` of its stored bytes. The ``documents``
    table records each document's position in the stream.

    Texts are tokenized once and staged in the shared scratch folder, and tokens are shuffled once. Each shard is
    committed by a rename, and task retries are idempotent.

    Null or empty text produces the single token ``end_id``. Every row is written, including duplicates and rows
    with a null id. Other columns are ignored. Empty input produces empty tables and no shards.
    """
    spark = docs.sparkSession
    target = Folder(spark, str(folder)).qualified()
    vocabulary = Vocabulary(spark, tokenizer_path)
    if target.glob("*"):
        raise FileExistsError(f"{target.path} is not empty")
    (target / "shards").create()
    path = target.path

    with staged(_tokenize(docs, vocabulary, end_id)) as tokens:
        with_offsets, n_tokens = _assign_stream_offsets(tokens)
        layout = ShardLayout(
            n_tokens,
            sequence_length,
            shard_sequences,
            vocabulary.dtype.str,
            end_id,
            shuffle_key,
        )

        def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (_build_shard_chunks(batch, layout) for batch in batches)

        def write_shard(chunks: pa.Table) -> pa.Table:
            return _write_shard(chunks, layout, path)

        chunks = with_offsets.select("stream_start", "ids").mapInArrow(
            build_chunks, _SHARD_CHUNK_SCHEMA
        )
        # Slots are contiguous, so range partition bounds are known without sampling: one partition per shard.
        partitioned = chunks.repartitionById(max(layout.n_shards, 1), "shard")
        partitioned.groupBy("shard").applyInArrow(
            write_shard, _SEQUENCE_SCHEMA
        ).write.parquet(f"{path}/sequences")
        with_offsets.select("doc_id", "stream_start", "n_tokens").write.parquet(
            f"{path}/documents"
        )
    layout_cols = (F.lit(value).alias(name) for name, value in asdict(layout).items())
    spark.range(1, numPartitions=1).select(*layout_cols).write.parquet(f"{path}/layout")
    return spark.read.schema(_SEQUENCE_SCHEMA).parquet(f"{path}/sequences")


def read_sequences(
    folder: str, layout: ShardLayout, first_slot: int = 0
) -> Iterator[np.ndarray]:
    """Yield training sequences starting at ``first_slot``, using one seek followed by sequential reads."""
    slot = first_slot
    while slot < layout.n_sequences:
        shard, slot_in_shard = divmod(slot, layout.shard_sequences)
        end_slot = min((shard + 1) * layout.shard_sequences, layout.n_sequences)
        file_system, path = _resolve_shard_path(str(folder), shard)
        with file_system.open_input_file(path) as file:
            file.seek(slot_in_shard * layout.stride)
            for _ in range(slot, end_slot):
                yield np.frombuffer(
                    file.read(layout.stride), layout.dtype, layout.sequence_length
                )
        slot = end_slot


def _tokenize(docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Return each document's token ids and its token offset within its input partition (``part``)."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        part = TaskContext.get().partitionId()
        offset = 0
        for batch in iter_sliced_batches(batches, ENCODE_BYTES):
            ids = encoder.encode_documents(batch["text"], end_id)
            columns = [
                batch["doc_id"],
                np.full(len(batch), part),
                offset + ids.bounds[:-1],
                ids.sizes,
                ids.to_binary(),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "part", "start", "n_tokens", "ids"]
            )
            offset += len(ids.values)

    return select_id_and_text(docs).mapInArrow(
        tokenize_partition,
        "doc_id long, part long, start long, n_tokens long, ids binary",
    )


def _assign_stream_offsets(tokens: DataFrame) -> tuple[DataFrame, int]:
    """Add each document's ``stream_start`` and count all tokens. Collects only one row per input partition."""
    totals = (
        tokens.groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by("part")
    )
    sizes = totals["n_tokens"].to_numpy()
    partition_offsets = pa.table(
        {"part": totals["part"], "part_start": np.cumsum(sizes) - sizes}
    )
    with_offsets = tokens.join(
        F.broadcast(tokens.sparkSession.createDataFrame(partition_offsets)), "part"
    )
    return with_offsets.withColumn(
        "stream_start", F.col("part_start") + F.col("start")
    ), int(sizes.sum())


def _build_shard_chunks(batch: pa.RecordBatch, layout: ShardLayout) -> pa.RecordBatch:
    """Split documents at sequence boundaries and pack the segments into one compressed row per shard."""
    docs = RaggedArray.of_binary(batch["ids"], layout.dtype)
    doc_starts = batch["stream_start"].to_numpy()
    doc_ends = doc_starts + docs.sizes
    seq_len = layout.sequence_length
    n_segments = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
    doc_idx = np.repeat(np.arange(len(batch)), n_segments)
    seq_no = concat_ranges(doc_starts // seq_len, n_segments)
    starts = np.maximum(doc_starts[doc_idx], seq_no * seq_len)
    lengths = np.minimum(doc_ends[doc_idx], (seq_no + 1) * seq_len) - starts
    src_offsets = docs.bounds[doc_idx] + starts - doc_starts[doc_idx]
    shard, row = np.divmod(layout.order.forward(seq_no), layout.shard_sequences)

    # Most repeats are words of two 16-bit ids, which zstd misses unless the minimum match length is four bytes.
    zstd_params = zstandard.ZstdCompressionParameters.from_level(5, min_match=4)
    by_shard = np.argsort(shard, kind="stable")
    compressor = zstandard.ZstdCompressor(compression_params=zstd_params)
    shards, counts = np.unique(shard, return_counts=True)
    payloads = [
        compressor.compress(
            b"".join(
                docs.values[src_offsets[i] : src_offsets[i] + lengths[i]]
                for i in segment_ids
            )
        )
        for segment_ids in RaggedArray.of_sizes(by_shard, counts).lists()
    ]
    return pa.record_batch(
        {
            "shard": shards.astype(np.int32),
            "positions": RaggedArray.of_sizes(
                (row * seq_len + starts % seq_len)[by_shard], counts
            ).to_lists(),
            "lengths": RaggedArray.of_sizes(lengths[by_shard], counts).to_lists(),
            "ids": pa.array(payloads, pa.binary()),
        }
    )


def _write_shard(chunks: pa.Table, layout: ShardLayout, folder: str) -> pa.Table:
    shard = chunks["shard"][0].as_py()
    seq_len = layout.sequence_length
    slots = np.arange(
        shard * layout.shard_sequences,
        min((shard + 1) * layout.shard_sequences, layout.n_sequences),
    )
    ids = np.full(len(slots) * seq_len, layout.end_id, layout.dtype)
    for positions, lengths, payload in zip(
        chunks["positions"], chunks["lengths"], chunks["ids"], strict=True
    ):
        segments = RaggedArray.of_sizes(
            np.frombuffer(zstandard.decompress(payload.as_py()), layout.dtype),
            lengths.as_py(),
        )
        for position, segment in zip(positions.as_py(), segments.lists(), strict=True):
            ids[position : position + len(segment)] = segment

    file_system, path = _resolve_shard_path(folder, shard)
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(temp_path) as file:
        file.write(ids.data)
    file_system.move(temp_path, path)

    sequence_numbers = layout.order.backward(slots)
    return pa.table(
        {
            "slot": slots,
            "sequence_no": sequence_numbers,
            "shard": np.full(len(slots), shard),
            "byte_offset": np.arange(len(slots)) * layout.stride,
            "n_tokens": np.minimum(
                layout.n_tokens - sequence_numbers * seq_len, seq_len
            ),
            "ids_crc32": [
                zlib.crc32(sequence) for sequence in ids.reshape(-1, seq_len)
            ],
        }
    )


def _resolve_shard_path(folder: str, shard: int) -> tuple[FileSystem, str]:
    path = f"{folder}/shards/{shard:08}.bin".removeprefix("file:")
    return (
        FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
        if "://" in path
        else (LocalFileSystem(), path)
    )
