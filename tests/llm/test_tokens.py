"""Tests for tokenization, sequence packing and training order, using the reference tokenizer and exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duetlens.llm.packing import ID_TYPE, first_fit, pack_sequences, explode_pieces
from duetlens.llm.tokenizing import Vocabulary
from duetlens.llm.training_order import (
    ShardLayout,
    Permutation,
    read_sequences,
    write_training_order,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    reference_token_ids,
    random_text,
)
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    return [
        (doc_id, random_text(rng, rng.choice([3, 10, 10, 25, 70])))
        for doc_id in range(300)
    ] + make_edge_case_rows()


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(spark, file):
    rng = Random(2)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "a",
        "the",
        "'s",
        "'",
        "1",
        "é",
        "ก",
        "🌸",
        ".",
        "<",
        "<|endoftext|>",
    ]
    fragments += ["\x1c", "\x85", " ", " ", " ", "　", "﻿"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)
    ]
    encoder = Vocabulary(spark, str(Path(os.environ["TOKENIZER_DIR"], file))).encoder()
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts)).lists()] == [
        reference_token_ids(text, file) for text in texts
    ]
    assert encoder.encode(pa.array(["", None])).sizes.tolist() == [0, 0]


def test_first_fit_tournament_tree_matches_linear_search():
    rng = Random(3)
    for count in (0, 1, 2, 5, 300):
        sizes, bin_loads, expected = (
            [rng.randint(1, 20) for _ in range(count)],
            [0] * count,
            [],
        )
        for size in sizes:
            bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
            expected.append((bin_index, bin_loads[bin_index]))
            bin_loads[bin_index] += size
        assert list(zip(*first_fit(sizes, 20), strict=True)) == expected


def test_every_token_is_packed_once_without_gaps_and_with_little_padding(spark, rows):
    packed_df = pack_sequences(
        make_documents_df(spark, rows), sequence_length=128, group_bytes=100_000
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 0], ID_TYPE)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 128].tobytes())
            for start in range(0, len(ids), 128)
        )
    assert (
        collect_multiset(
            explode_pieces(packed_df), "doc_id", "start", "doc_tokens", "ids"
        )
        == expected
    )

    sequences = sorted(packed_df.collect())
    for sequence in sequences:
        end_offsets = np.cumsum([piece.length for piece in sequence.pieces]).tolist()
        assert [piece.offset for piece in sequence.pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] == sequence.n_tokens
        assert np.frombuffer(sequence.ids, ID_TYPE)[end_offsets[-1] :].tolist() == [
            0
        ] * (128 - end_offsets[-1])
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens for sequence in sequences) > 0.98 * 128 * len(
        sequences
    )
    repacked_df = pack_sequences(
        make_documents_df(spark, rows[::-1]).repartition(3),
        sequence_length=128,
        group_bytes=100_000,
    )
    assert sorted(repacked_df.collect()) == sequences


def test_heavily_duplicated_rows_are_all_packed_into_balanced_groups(spark):
    row_counts = {7: 25_001, None: 20_000, 8: 1}
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "again")
            for doc_id, count in row_counts.items()
            for _ in range(count)
        ],
    )
    pieces = (
        explode_pieces(pack_sequences(docs_df, group_bytes=200_000))
        .select("doc_id", F.shiftright("sequence_id", 32))
        .collect()
    )
    assert Counter(doc_id for doc_id, _ in pieces) == row_counts
    group_sizes = Counter(group for _, group in pieces).values()
    assert len(group_sizes) == 16 and max(group_sizes) < 1.2 * min(group_sizes)


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    assert (
        sorted(permutation.forward(indices))
        == indices.tolist()
        == permutation.backward(permutation.forward(indices)).tolist()
    )


def test_permutation_is_uncorrelated_with_input_order_and_across_keys():
    indices = np.arange(5000)
    orderings = [
        indices,
        Permutation(5000, "one").forward(indices),
        Permutation(5000, "two").forward(indices),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05


def test_shards_contain_all_documents_and_reads_resume_from_any_slot(
    spark, rows, tmp_path
):
    index_df = write_training_order(
        make_documents_df(spark, rows),
        tmp_path,
        sequence_length=64,
        shard_sequences=500,
    )
    layout = ShardLayout.load(spark, tmp_path)
    index_entries = index_df.orderBy("slot").collect()
    sequences = np.stack(list(read_sequences(tmp_path, layout)))
    assert [entry.slot for entry in index_entries] == list(range(len(sequences)))
    assert [entry.ids_crc32 for entry in index_entries] == [
        zlib.crc32(sequence) for sequence in sequences
    ]
    assert np.array_equal(
        list(read_sequences(tmp_path, layout, first_slot=777)), sequences[777:]
    )

    shards = sorted((tmp_path / "shards").iterdir())
    assert {shard.stat().st_size for shard in shards[:-1]} == {500 * layout.stride}
    assert (
        shards[index_entries[777].shard]
        .read_bytes()[index_entries[777].byte_offset :]
        .startswith(sequences[777].tobytes())
    )

    token_stream = (
        sequences[np.argsort([entry.sequence_no for entry in index_entries])]
        .reshape(-1)
        .tolist()
    )
    spans = spark.read.parquet(str(tmp_path / "documents")).collect()
    actual = Counter(
        (doc_id, *token_stream[start : start + size]) for doc_id, start, size in spans
    )
    assert actual == Counter(
        (doc_id, *reference_token_ids(text), 0) for doc_id, text in rows
    )
    assert (
        sum(entry.n_tokens for entry in index_entries)
        == sum(span.n_tokens for span in spans)
        == layout.n_tokens
    )


def test_empty_input_returns_no_sequences_and_existing_output_raises(spark, tmp_path):
    assert pack_sequences(make_documents_df(spark, [])).isEmpty()
    assert write_training_order(make_documents_df(spark, []), tmp_path).isEmpty()
    assert not list(read_sequences(tmp_path, ShardLayout.load(spark, tmp_path)))
    with pytest.raises(FileExistsError):
        write_training_order(make_documents_df(spark, []), tmp_path)
