"""Tests for fuzzy line deduplication, using an all-pairs comparison as the reference."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from duetlens.llm import line_dedup
from duetlens.llm.frames import get_unresolved_buckets
from duetlens.llm.line_dedup import dedup_lines, outsider_pairs, compute_simhashes
from duetlens.sources import scratch
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    make_shared_prefix_lines,
    make_edge_case_rows,
    random_text,
    reference_connected_components,
)
from tests.support import collect_multiset, list_data_files, make_df

SPARK_HASH_SEED = 42


def majority_bits(hashes: list[int]) -> np.ndarray:
    bits = (
        np.array([value % 2**64 for value in hashes], np.uint64)[:, None]
        >> np.arange(64, dtype=np.uint64)
        & 1
    )
    return 2 * bits.sum(axis=0) > len(hashes)


def reference_simhash(words) -> np.ndarray:
    return majority_bits(
        [xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in set(words)]
    )


def edit_distance(left: str, right: str) -> int:
    offsets = np.arange(len(right) + 1)
    right_chars = np.array(list(right))
    dp_row = offsets
    for i, char in enumerate(left, start=1):
        dp_row = np.append(
            i, np.minimum(dp_row[1:] + 1, dp_row[:-1] + (right_chars != char))
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return dp_row[-1]


def brute_force_similar_pairs(spark, normalized_lines, percent: int) -> list:
    """Return pairs with edit similarity of at least `percent`, using a cross join with no candidate generation."""
    lines_df = make_df(spark, "one string", [(line,) for line in normalized_lines])
    max_distance_sql = (
        f"int({100 - percent} * greatest(length(one), length(other)) div 100)"
    )
    pairs_df = lines_df.crossJoin(lines_df.toDF("other"))
    return pairs_df.where(
        f"one < other AND levenshtein(one, other, {max_distance_sql}) >= 0"
    ).collect()


def test_simhash_matches_bitwise_majority_across_lengths(spark):
    sizes_df = spark.range(1).select(
        F.explode(F.lit([1, 2, 127, 32_767, 32_768, 70_000])).alias("size")
    )
    words = F.concat(F.sequence(F.lit(1), "size"), F.lit([1, 1])).cast("array<string>")
    for size, simhash in compute_simhashes(
        sizes_df.withColumn("words", words), ["size"]
    ).collect():
        assert (
            majority_bits([simhash]).tolist()
            == reference_simhash(map(str, range(1, size + 1))).tolist()
        )


@pytest.mark.parametrize("tile_lines", [3, 1000])
def test_removed_lines_match_all_pairs_comparison(spark, tile_lines):
    rng = Random(1)
    base_lines = [random_text(rng, size) for size in (12, 30, 60)]
    lines = [
        mutate_text(rng, rng.choice(base_lines), rng.choice([0, 1, 1, 2, 3]))
        for _ in range(240)
    ]
    lines += [
        base_lines[0].upper() + "!",
        *(" ".join(rng.sample(base_lines[2].split(), 60)) for _ in range(11)),
    ]
    lines += [
        f"{random_text(rng, i % 4)} {mutate_text(rng, base_lines[2], i % 3)}"
        for i in range(40)
    ]
    rng.shuffle(lines)
    lines_by_doc = [lines[start : start + 4] for start in range(0, len(lines), 4)]

    normalized = {
        (doc_id, i): " ".join(re.findall(r"\w+", line.lower()))
        for doc_id, doc_lines in enumerate(lines_by_doc)
        for i, line in enumerate(doc_lines)
    }
    distinct_lines = set(normalized.values())

    components = reference_connected_components(
        distinct_lines, brute_force_similar_pairs(spark, distinct_lines, percent=95)
    )
    first_occurrences = {
        components[normalized[pos]]: pos for pos in sorted(normalized, reverse=True)
    }.values()
    assert 20 < len(first_occurrences) < len(distinct_lines) - 20

    docs_df = make_documents_df(spark, enumerate(map("\n".join, lines_by_doc)))
    deduped_rows = dedup_lines(
        docs_df, min_similarity=0.95, tile_lines=tile_lines
    ).collect()
    assert len(deduped_rows) == len(lines_by_doc)
    for row in deduped_rows:
        assert row.removed_lines == [
            i for i in range(4) if (row.doc_id, i) not in first_occurrences
        ]
        assert row.text == "\n".join(
            line
            for i, line in enumerate(lines_by_doc[row.doc_id])
            if (row.doc_id, i) in first_occurrences
        )


def test_removal_follows_edit_similarity_threshold_across_lengths(spark):
    # The lines, their mutated copies and the boilerplate phrase are synthetic.
    rng = Random(2)
    boilerplate = "please write to the address given below"
    cases = [
        (5, 1),
        (8, 1),
        (10, 2),
        (14, 2),
        (20, 2),
        (40, 6),
        (60, 2),
        (100, 15),
        (100, 40),
        (300, 50),
    ] * 10
    pairs = [
        (line := random_text(rng, num_words), mutate_text(rng, line, num_edits))
        for num_words, num_edits in cases
    ]
    unspaced_line = random_text(rng, 20).replace(" ", "")
    pairs += [
        ("subscriptions", "subscripton"),
        ("hello", "hallo"),
        (unspaced_line, f"x{unspaced_line[:50]}{unspaced_line[55:]}"),
    ]
    pairs += [
        (line := f"{random_text(rng, 30)} {boilerplate}", mutate_text(rng, line, 3))
        for _ in range(300)
    ]

    duplicate_ids = {
        2 * i + 1
        for i, pair in enumerate(pairs)
        if 5 * edit_distance(*pair) <= max(map(len, pair))
    }
    assert 350 < len(duplicate_ids) < len(pairs)
    deduped_df = dedup_lines(
        make_documents_df(spark, enumerate(line for pair in pairs for line in pair))
    )
    assert {
        row.doc_id for row in deduped_df.collect() if row.removed_lines
    } == duplicate_ids


def test_removes_duplicate_whose_only_unedited_substring_is_shared_by_many_lines(spark):
    deduped_df = dedup_lines(
        make_documents_df(spark, enumerate(make_shared_prefix_lines(100))),
        tile_lines=50,
    )
    assert {row.doc_id for row in deduped_df.collect() if row.removed_lines} == set(
        range(1, 200, 2)
    )


def test_skewed_bucket_pairs_are_generated_once_and_spread_across_partitions(spark):
    members_df = spark.range(300).selectExpr(
        "7L AS bucket", "id AS node", "id AS fingerprint", "1 AS load"
    )
    members_df = members_df.withColumn("length", F.lit(40))
    components_df = spark.range(1, 100).selectExpr("id AS node", "0L AS component")
    pairs = (
        outsider_pairs(get_unresolved_buckets(members_df, components_df, 20))
        .select("node", "other", F.spark_partition_id())
        .collect()
    )

    unconnected_pairs = (pair for pair in combinations(range(300), 2) if pair[1] >= 100)
    assert Counter(
        (min(left, right), max(left, right)) for left, right, _ in pairs
    ) == Counter(unconnected_pairs)
    assert max(
        Counter(partition_id for _, _, partition_id in pairs).values()
    ) < 0.4 * len(pairs)


def test_edge_case_rows_preserve_columns_and_non_duplicate_lines(spark):
    unchanged_rows = [
        *make_edge_case_rows(),
        *[(None, "Nameless")] * 40_000,
        (1, "a, b\r\n\n--\n"),
    ]
    docs_df = make_documents_df(
        spark, [*unchanged_rows, (2, "\n--\nA B\nnew\nnew\n"), (3, "nameless")]
    )
    deduped_df = dedup_lines(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_lines"]
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [*unchanged_rows, (2, "\n--\nnew\n"), (3, "")]
    )
    assert not re.search(
        "Python|Pandas|InArrow",
        deduped_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_leaves_no_text_copy_or_shuffle_data_on_disk(spark):
    rng = Random(3)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_temp_files() -> set[Path]:
        shuffle_files = {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }
        return shuffle_files | {
            checkpoint_dir / file for file in list_data_files(checkpoint_dir)
        }

    texts = [random_text(rng, 100) for _ in range(2000)]
    files_before = list_temp_files()
    conf_before = spark.conf.getAll
    deduped_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
    assert (
        sum(
            file.stat().st_size
            for file in list_temp_files() - files_before
            if file.exists()
        )
        < sum(map(len, texts)) / 10
    )
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(enumerate(texts))
    assert spark.conf.getAll == conf_before


def test_duplicates_similar_only_to_original_are_not_compared_pairwise(spark):
    # The line and its mutated copies are synthetic.
    rng, pair_counts = Random(4), []
    original = random_text(rng, 100)
    lines = [original, *(mutate_text(rng, original, 14) for _ in range(300))]

    def outsider_pairs_spy(members_df):
        pair_counts.append((pairs_df := outsider_pairs(members_df)).count())
        return pairs_df

    with patch.object(line_dedup, "outsider_pairs", outsider_pairs_spy):
        deduped_df = dedup_lines(make_documents_df(spark, enumerate(lines)))
    assert [row.doc_id for row in deduped_df.collect() if not row.removed_lines] == [0]
    assert sum(pair_counts) < len(lines)


def test_unedited_substring_matches_at_max_shift_with_multibyte_padding(spark):
    # The lines and their padded copies are synthetic.
    rng = Random(6)
    lines = [random_text(rng, 40).replace(" ", "")[:120] for _ in range(4)]
    padded_lines = [
        "漢" * 30 + lines[0],
        lines[1] + "漢" * 30,
        "漢" * 15 + lines[2] + "漢" * 15,
        "漢" * 31 + lines[3],
    ]
    deduped_df = dedup_lines(make_documents_df(spark, enumerate(lines + padded_lines)))
    assert {row.doc_id for row in deduped_df.collect() if row.removed_lines} == {
        4,
        5,
        6,
    }


def test_bounds_are_consistent_with_exact_edit_distance(spark):
    # The texts and their mutated copies are synthetic.
    rng, rows = Random(7), []
    for alphabet in ("ab", "abcdefgh ", "aéñ漢字🌸 ") * 200:
        left = right = "".join(rng.choices(alphabet, k=rng.randint(1, 200)))
        for _ in range(rng.randint(0, 12)):
            pos = rng.choice([0, rng.randint(0, len(right))])
            inserted_chars = rng.choices(alphabet, k=3)
            right = (
                right[:pos]
                + "".join(inserted_chars[: rng.randint(0, 3)])
                + right[pos + rng.randint(0, 3) :]
                or "a"
            )
        rows.append((left, right, int(edit_distance(left, right))))

    pairs_df = make_df(spark, "one string, other string, distance int", rows)
    distance = F.col("distance")
    for left, right in ((F.col("one"), F.col("other")), (F.col("other"), F.col("one"))):
        assert pairs_df.where(
            line_dedup.lower_bound_exceeds_limit(left, right, distance)
        ).isEmpty()
        assert pairs_df.where(
            line_dedup.edit_distance_upper_bound(left, right) >= distance
        ).count() == len(rows)


def test_bounds_are_tight_for_unrelated_lines_and_long_shifted_duplicates(spark):
    # The lines, the boilerplate phrase and the mutated copy are synthetic.
    rng = Random(8)
    boilerplate = "please write to the address given below"
    text_cols = (F.col("one"), F.col("other"))
    lines = [
        f"{random_text(rng, 30)} {boilerplate} {random_text(rng, 30)}"
        for _ in range(12)
    ]
    unrelated_df = make_df(
        spark, "one string, other string", list(combinations(lines, 2))
    )
    assert (
        unrelated_df.where(
            line_dedup.lower_bound_exceeds_limit(*text_cols, F.lit(85))
        ).count()
        == 66
    )

    long_line = random_text(rng, 5000)
    shifted_line = " ".join(word for i, word in enumerate(long_line.split()) if i % 50)
    duplicate_df = make_df(
        spark, "one string, other string", [(long_line, shifted_line)]
    )
    assert duplicate_df.select(
        line_dedup.edit_distance_upper_bound(*text_cols)
    ).first()[0] < 1.5 * (len(long_line) - len(shifted_line))


def test_line_pairs_sharing_long_boilerplate_are_not_materialized(spark):
    # The lines and their boilerplate phrase are synthetic.
    rng, written_row_counts = Random(9), []
    boilerplate = random_text(rng, 15)
    original_write = scratch._write_and_read
    lines = [
        f"{boilerplate} {random_text(rng, 40).replace(' ', '')[:120]}"
        for _ in range(200)
    ]

    def write_spy(df, target):
        written_row_counts.append((written_df := original_write(df, target)).count())
        return written_df

    with patch.object(scratch, "_write_and_read", write_spy):
        deduped_df = dedup_lines(make_documents_df(spark, enumerate(lines)))
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(enumerate(lines))
    assert max(written_row_counts) < len(list(combinations(lines, 2))) / 2


def test_line_pair_is_compared_once_if_any_shared_substring_aligns(spark):
    # The texts are identical, so every comparison yields an edge. The offsets are synthetic.
    offsets = {
        1: (0, 10, 20),
        2: (0, 10, 20),
        3: (2, 13, 24),
        4: (70, 60, 20),
        5: (70, 60, 50),
    }
    rows = [
        (bucket, node, offset, offset)
        for node, node_offsets in offsets.items()
        for bucket, offset in enumerate(node_offsets)
    ]
    members_df = make_df(spark, "bucket bigint, node bigint, first int, last int", rows)
    members_df = members_df.withColumns(
        {"length": F.lit(100), "members": F.lit(5), "load": F.lit(1)}
    )
    unresolved_df = line_dedup._with_anchors(
        get_unresolved_buckets(
            members_df, make_df(spark, "node bigint, component bigint", []), 2
        )
    )
    normalized_df = make_df(
        spark, "node bigint, wording string", [(node, "a" * 100) for node in offsets]
    )
    edges = line_dedup._find_edges_within_tiles(
        scratch.materialize(unresolved_df), normalized_df, 0.8
    ).collect()
    assert sorted(tuple(sorted(edge)) for edge in edges) == [
        *combinations((1, 2, 3, 4), 2),
        (4, 5),
    ]


def test_pairs_from_small_bucket_of_long_lines_are_spread_across_partitions(spark):
    # The synthetic texts are identical, so every comparison yields an edge.
    members_df = spark.range(24).selectExpr(
        "7L AS bucket", "id AS node", "0 AS first", "0 AS last", "5000 AS length"
    )
    members_df = members_df.withColumns({"members": F.lit(24), "load": F.lit(3)})
    unresolved_df = line_dedup._with_anchors(
        get_unresolved_buckets(
            members_df, make_df(spark, "node bigint, component bigint", []), 1000
        )
    )
    normalized_df = members_df.select("node", F.lit("a" * 5000).alias("wording"))
    pairs_per_partition = Counter()

    def outsider_pairs_spy(tiled_df):
        pairs_df = outsider_pairs(tiled_df)
        pairs_per_partition.update(
            partition_id
            for (partition_id,) in pairs_df.select(F.spark_partition_id()).collect()
        )
        return pairs_df

    with patch.object(line_dedup, "outsider_pairs", outsider_pairs_spy):
        edges = line_dedup._find_edges_within_tiles(
            scratch.materialize(unresolved_df), normalized_df, 0.8
        ).collect()
    assert sorted(tuple(sorted(edge)) for edge in edges) == list(
        combinations(range(24), 2)
    )
    assert max(pairs_per_partition.values()) < 0.6 * len(edges)


def test_normalized_text_and_deletion_keys_match_reference(spark):
    # The lines are synthetic.
    rng = Random(11)
    lines = [
        "".join(rng.choices("abZ7É漢   ,-_\t\r\u00a0🌸", k=rng.randint(0, 80)))
        for _ in range(300)
    ]
    normalized_lines = [
        " ".join(re.findall(r"[^\W_]+", line.lower())) for line in lines
    ]
    normalized_df = line_dedup._with_normalized_text(
        line_dedup._lines(make_documents_df(spark, enumerate(lines)))
    )
    assert collect_multiset(normalized_df, "doc_id", "wording") == Counter(
        enumerate(normalized_lines)
    )

    def hash_text(text: str) -> int:
        return int.from_bytes(
            xxhash.xxh64_digest(text.encode(), SPARK_HASH_SEED), signed=True
        )

    expected = Counter(
        (hash_text(variant), hash_text(line))
        for line in filter(None, normalized_lines)
        for parts, separator, percent in ((line.split(), " ", 50), (line, "", 80))
        if len(parts) <= 14
        for num_retained in range(max(0, len(parts) - 2), len(parts) + 1)
        for variant in map(separator.join, combinations(parts, num_retained))
        if 100 * len(variant) >= percent * len(line)
    )
    assert (
        collect_multiset(
            line_dedup._build_deletion_keys(normalized_df.where("length > 0"), 0.8),
            "bucket",
            "node",
        )
        == expected
    )
