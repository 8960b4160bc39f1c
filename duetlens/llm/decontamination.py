"""Benchmark decontamination: detect test set n-grams in a corpus with an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.llm.batches import PUNCTUATION_TRANSLATION
from duetlens.llm.frames import valid_text
from duetlens.operators.skipping import unique_column_name
from duetlens.sources.scratch import materialize

# A word is a sequence of ASCII alphanumeric or non-ASCII characters.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPAN_SCHEMA = ", ".join(f"`{name}`: long" for name in _SPAN_FIELDS)
_OVERLAP_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: array<struct<{_SPAN_SCHEMA}>>>"
_OVERLAP_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


@dataclass(frozen=True)
class _BenchmarkPatterns:
    """Benchmark items to broadcast. The automaton is hundreds of times larger, so each worker builds it locally."""

    items: list[tuple[str | None, str]]
    window: int

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        """An automaton that maps each n-gram to its word count and the ids of the items containing it."""
        item_ids_by_pattern: dict[str, set[str]] = {}
        for item_id, text in self.items:
            if words := _words(text):
                for start in range(max(len(words) - self.window, 0) + 1):
                    pattern = _normalize_words(words[start : start + self.window])
                    item_ids_by_pattern.setdefault(pattern, set()).update(
                        {item_id} - {None}
                    )
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in item_ids_by_pattern.items():
            automaton.add_word(pattern, (pattern.count(" ") - 1, frozenset(item_ids)))
        automaton.make_automaton()
        return automaton if item_ids_by_pattern else None


def with_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    output: str = "overlap",
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a struct column ``output`` describing each document's n-gram overlap with the benchmark.

    ``benchmark_df`` has an ``item_id`` and the text columns ``fields``, such as a question and an answer. Texts are
    compared word by word, with A-Z lowercased. Every n-gram of ``window`` words in a field is searched for; shorter
    fields are matched in full. The struct contains ``n_words``, ``n_hit`` (the number of words covered by a match),
    the matching ``item_ids`` as sorted strings, and the matched ``spans``. Each span has word offsets ``first_word``
    and ``end_word`` and character offsets ``start`` and ``end`` into the original text. End offsets are exclusive.

    The items are broadcast and their n-grams compiled into one automaton that scans each text once, so documents
    are never shuffled. If the estimated size of the n-grams exceeds ``automaton_bytes``, the items are split into
    shards of about that size, with one pass per shard. Sharding does not affect the result.

    Null text in a document or item is treated as empty. Items with a null id still match but are omitted from
    ``item_ids``, and duplicate items count once. All document rows and columns are preserved, except that an
    existing column named ``output`` is replaced.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(valid_text, fields))).alias("text"),
    ).distinct()
    ngram_bytes = window * (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
    n_shards = math.ceil(ngram_bytes / automaton_bytes)
    previous_overlap = F.lit(None).cast(_OVERLAP_SCHEMA)
    for shard_id in range(n_shards):
        if shard_id:
            docs_df = materialize(docs_df)
            previous_overlap = F.col(output)
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        ).filter("text != ''")
        patterns = docs_df.sparkSession.sparkContext.broadcast(
            _BenchmarkPatterns(list(map(tuple, shard_df.collect())), window)
        )
        docs_df = docs_df.withColumn(
            output, _scan_for_overlap(patterns, valid_text(), previous_overlap)
        )
    return docs_df


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **kwargs: object
) -> DataFrame:
    """Drop documents in which :func:`with_overlap` finds a match and return the rest unchanged."""
    overlap_col = unique_column_name(docs_df, "overlap")
    return (
        with_overlap(docs_df, benchmark_df, output=overlap_col, **kwargs)
        .filter(F.col(overlap_col)["n_hit"] == 0)
        .drop(overlap_col)
    )


def _words(text: str) -> list[bytes]:
    return text.encode().translate(PUNCTUATION_TRANSLATION).split()


def _normalize_words(words: list[bytes]) -> str:
    """Join words into a string with one character per byte, padded with spaces so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan_for_overlap(
    patterns: Broadcast, text: Column, previous_overlap: Column
) -> Column:
    @F.arrow_udf(_OVERLAP_SCHEMA)
    def benchmark_overlap(texts: pa.Array, previous_overlaps: pa.Array) -> pa.Array:
        automaton = patterns.value.automaton
        rows = zip(texts, previous_overlaps.to_pylist(), strict=True)
        return pa.array(
            [
                _compute_overlap(automaton, text.as_py(), overlap)
                for text, overlap in rows
            ],
            _OVERLAP_ARROW_TYPE,
        )

    return benchmark_overlap(text, previous_overlap)


def _compute_overlap(
    automaton: ahocorasick.Automaton | None, text: str, previous_overlap: dict | None
) -> dict:
    words = _words(text)
    match_spans = (
        [(span["first_word"], span["end_word"]) for span in previous_overlap["spans"]]
        if previous_overlap
        else []
    )
    item_id_sets = (
        {frozenset(previous_overlap["item_ids"])} if previous_overlap else set()
    )
    normalized = _normalize_words(words)
    scan_offset = 1
    end_word = 0
    for end_index, (length, item_ids) in (
        automaton.iter(normalized) if automaton else ()
    ):
        end_word += normalized.count(" ", scan_offset, end_index + 1)
        scan_offset = end_index + 1
        match_spans.append((end_word - length, end_word))
        item_id_sets.add(item_ids)
    merged_spans = _merge_intervals(match_spans)
    char_offsets = (
        [word.span() for word in _WORD_PATTERN.finditer(text)] if merged_spans else []
    )
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in merged_spans),
        "item_ids": sorted(frozenset().union(*item_id_sets)),
        "spans": [
            (start, end, char_offsets[start][0], char_offsets[end - 1][1])
            for start, end in merged_spans
        ],
    }


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
