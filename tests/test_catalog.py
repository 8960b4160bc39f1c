"""Tests for catalog file handling and request batching."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from duetlens import tables
from duetlens.jobs import catalog
from duetlens.plans.catalog import entries
from duetlens.sources.inputs import Inputs
from duetlens.sources.yaml_catalog import read_yaml_catalog
from tests.support import collect_multiset, make_catalog_entry, make_df, make_timestamp

# The labels, artists and IDs are synthetic test data.
YAML_CATALOG = """
labels:
  - label_id: aster
    label_name: "แอสเตอร์"
    has_mascot_program: true   # a comment
pairings:
  - pairing_id: fah_dao
    label_id: aster
    artist_1: "ฟ้า"
    artist_2: "ดาว"
    clips:
      - "v1"
      - "v2"
  - pairing_id: quiet
    clips: []
  - pairing_id: bare
"""


def test_request_batches_contain_at_most_fifty_ids(spark):
    rows = [
        make_catalog_entry(size, "p", [f"v{number}" for number in range(size)] + [None])
        for size in (0, 50, 51, 120)
    ]
    batches_df = entries.request_batches(
        make_df(spark, tables.PAIRINGS, [*rows, make_catalog_entry(1, "p", None)])
    )
    assert collect_multiset(
        batches_df, "catalog_position", "batch_no", "id_count"
    ) == Counter(
        [(50, 0, 50), (51, 0, 50), (51, 1, 1), (120, 0, 50), (120, 1, 50), (120, 2, 20)]
    )


def test_imports_yaml_catalog_into_new_input_folder(spark, tmp_path):
    (tmp_path / "catalog.yaml").write_text(YAML_CATALOG, encoding="utf-8")
    document_df = read_yaml_catalog(spark, tmp_path / "catalog.yaml", "clips")
    inputs = Inputs(spark, tmp_path / "data")
    catalog.import_catalog(document_df, inputs)
    assert collect_multiset(inputs.labels) == Counter(
        [(0, "aster", "แอสเตอร์", True, None)]
    )
    pairing_rows = inputs.pairings.select(
        "catalog_position", "artist_1", "video_ids"
    ).collect()
    assert sorted(pairing_rows) == [
        (0, "ฟ้า", ["v1", "v2"]),
        (1, None, []),
        (2, None, None),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        catalog.import_catalog(document_df, inputs)


def test_rejects_malformed_yaml_as_unreadable(spark, warehouse, tmp_path):
    # The unclosed list is intentionally malformed test data.
    (tmp_path / "catalog.yaml").write_text("pairings: [unclosed")
    document_df = read_yaml_catalog(spark, tmp_path / "catalog.yaml")
    report = catalog.load_catalog(warehouse, document_df)
    assert report == catalog.CatalogReport(
        {"catalog_file_labels": 0, "catalog_file_pairings": 0}, 1
    )
    with pytest.raises(ValueError, match="readable"):
        catalog.import_catalog(document_df, Inputs(spark, tmp_path / "data"))


def test_merge_reports_outcomes_and_is_idempotent(spark, warehouse):
    edits = {
        "labels": "a slip",
        "pairings": [{"pairing_id": "p", "video_ids": []}, {"pairing_id": "new"}, {}],
    }
    documents_df = make_df(
        spark,
        tables.CATALOG_DOCUMENTS,
        [(1, make_timestamp(1), json.dumps(edits)), (2, make_timestamp(2), None)],
    )
    catalog.merge_catalog(
        warehouse,
        make_df(
            spark,
            tables.PAIRINGS,
            [make_catalog_entry(0, "p"), make_catalog_entry(1, "other")],
        ),
        documents_df,
    )

    merged_rows = warehouse.read(tables.MERGED_PAIRINGS).collect()
    assert {row.pairing_id: row.outcome for row in merged_rows} == {
        "p": "replaced",
        "new": "added",
        "other": "kept",
    }
    assert collect_multiset(
        warehouse.read(tables.REJECTIONS), "unit", "item", "reason"
    ) == Counter([("1", "2", "no_pairing_id"), ("2", None, "unreadable_document")])

    merged_df = make_df(
        spark,
        tables.PAIRINGS,
        [(position, *row[:-2]) for position, row in enumerate(merged_rows)],
    )
    catalog.merge_catalog(warehouse, merged_df, documents_df)
    assert collect_multiset(
        warehouse.read(tables.MERGED_PAIRINGS), "outcome"
    ) == Counter({("kept",): 3})


def test_import_rejects_yaml_with_mismatched_video_key(spark, tmp_path):
    (tmp_path / "catalog.yaml").write_text(YAML_CATALOG, encoding="utf-8")
    with pytest.raises(ValueError, match="chosen key"):
        catalog.import_catalog(
            read_yaml_catalog(spark, tmp_path / "catalog.yaml"),
            Inputs(spark, tmp_path / "data"),
        )
