"""Tests for benchmark decontamination, using a brute-force n-gram search as the reference."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from duetlens.llm.decontamination import drop_contaminated, with_overlap
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import collect_multiset, make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


@pytest.mark.parametrize("automaton_bytes", [300, 10**6])
def test_overlap_matches_brute_force_ngram_search(spark, automaton_bytes):
    rng = Random(1)

    def generate_text(num_words: int) -> str:
        words = rng.choices(["a", "A", "ab", "é", "É", "🌸"], k=num_words)
        return "".join(word + rng.choice([" ", ",\n"]) for word in words)

    items = [(i, generate_text(i % 9 + 3)) for i in range(12)]
    items += [
        items[0],
        (None, generate_text(3)),
        (20, None),
        (21, "?"),
        (22, "two words"),
        (23, items[5][1]),
    ]
    rows = [(i, generate_text(i)) for i in range(80)] + make_edge_case_rows()
    ngrams = {
        (item_id, *words[start : start + 4])
        for item_id, text in items
        if (words := tokenize_words(text))
        for start in range(max(len(words) - 3, 1))
    }

    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    actual = with_overlap(
        docs_df, benchmark_df, window=4, automaton_bytes=automaton_bytes
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        words = tokenize_words(row.text)
        matches = [
            (item_id, i, len(ngram))
            for item_id, *ngram in ngrams
            for i in range(len(words))
            if words[i : i + len(ngram)] == ngram
        ]
        matched_positions = sorted(
            {start + offset for _, start, size in matches for offset in range(size)}
        )
        assert row.overlap[:3] == (
            len(words),
            len(matched_positions),
            sorted({str(item_id) for item_id, _, _ in matches if item_id is not None}),
        )
        span_words = [
            word
            for span in row.overlap.spans
            for word in tokenize_words(row.text[span.start : span.end])
        ]
        assert span_words == [words[pos] for pos in matched_positions]


def test_question_and_answer_spans_index_into_original_text(spark):
    benchmark_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q1", "Who is ฟ้า?", "the sky")],
    )
    text = "🌸 So: WHO -- is ฟ้า!? Not the skyline, but The\nSky."
    spans = (
        with_overlap(
            make_documents_df(spark, [(1, text)]), benchmark_df, ["question", "answer"]
        )
        .first()
        .overlap.spans
    )
    assert [text[span.start : span.end] for span in spans] == [
        "WHO -- is ฟ้า",
        "The\nSky",
    ]


def test_drops_only_contaminated_rows_and_keeps_all_for_empty_benchmark(spark):
    docs_df = make_documents_df(spark, [(1, "a leak here"), (2, "leaky"), (3, None)])
    clean_df = drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [(0, "Leak")]))
    assert clean_df.columns == docs_df.columns and collect_multiset(
        clean_df, "doc_id", "overlap"
    ) == Counter([(2, "theirs"), (3, "theirs")])
    assert drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [])).count() == 3
