"""Tests for the corpus queries and pipeline, run against input directories."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from duetlens import plain_sql
from duetlens.llm import queries, toxicity
from duetlens.sources.scratch import materialize
from duetlens.tables import Table
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import make_documents_df, reference_token_ids
from tests.support import collect_multiset

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.near_duplicate_components,
        queries.nearest_embeddings,
    ],
)
def test_matches_sql(spark, data_root, query):
    expected = run_sql(plain_sql.build_statement(query.__name__), data_root / "sf0.01")
    assert_same_table(
        query(spark, str(data_root / "sf0.01")).select(expected.column_names).toArrow(),
        expected,
    )


def test_packed_piece_checksums_match_reference_token_ids(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = Counter()
    for row in queries.read_table(spark, data_dir, "documents").collect():
        ids = np.array([*reference_token_ids(row.text), 0], "<u4")
        expected.update(
            (row.doc_id, start, zlib.crc32(ids[start : start + 1024]))
            for start in range(0, len(ids), 1024)
        )
    assert (
        collect_multiset(
            queries.packed_pieces(spark, data_dir), "doc_id", "start", "ids_crc32"
        )
        == expected
    )


def test_quality_is_predicted_for_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.quality_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.expr("avg(int(predicted = quality))"))
        .first()[0]
        >= 0.97
    )


def test_toxicity_is_predicted_for_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_from_binary_labels(docs_df, labels_df.filter("doc_id % 5 > 0"))
    predictions_df = model.score(
        docs_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id")
    )
    rejection_rates = dict(
        predictions_df.groupBy("toxic")
        .agg(F.expr("avg(int(toxicity.toxic >= 0.5))"))
        .collect()
    )
    assert rejection_rates[1] >= 0.85 and rejection_rates[0] <= 0.01
