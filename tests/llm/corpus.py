"""Small test corpora. All text is synthetic, including the abusive and malformed examples."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "Two  Words ",
    "ÉCOLE école 　ฟ้า 🌸   x\r\n\r\nit's  <|endoftext|> \x00 done",
]

# Names that collide with the operators' internal columns, plus one that requires backtick quoting.
CONFLICTING_COLUMNS = (
    *(
        "node",
        "group",
        "line",
        "words",
        "rank",
        "count",
        "score",
        "ids",
        "part",
        "bucket",
        "verdict",
        "a.b",
    ),
    *(
        "overlap",
        "toxicity",
        "removed_lines_loss",
        "filter_word",
        "file_key",
        "own_license",
        "side",
        "vector",
    ),
)


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioubdgklmnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add the ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rng = Random(first_id)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, random_text(rng, 40_000), random_text(rng, 20)],
            start=first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_text(rng, 20)),
        (None, random_text(rng, 20)),
    ]


def mutate_text(rng: Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def plain_tokenizer(file: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def reference_token_ids(text: str | None, file: str = "byte_bpe_50k.json") -> list[int]:
    return plain_tokenizer(file).encode(text or "", add_special_tokens=False).ids


def make_shared_prefix_lines(num_pairs: int) -> list[str]:
    """Generate lines with a common prefix, each followed by a copy with a typo in every word after the prefix."""
    rng = Random(5)
    prefix = "please write to the address given below for"
    lines = []
    for _ in range(num_pairs):
        words = ["".join(rng.choices("aeioubdgklmnrst", k=4)) for _ in range(24)]
        lines += [
            " ".join([prefix, *words]),
            " ".join([prefix, *(f"{word[:3]}z" for word in words)]),
        ]
    return lines
