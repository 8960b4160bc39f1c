"""Test the durability of warehouse tables across reruns, restarts and crashes."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from duetlens.sources.inputs import Inputs
from duetlens.sources.scratch import materialize, create_scratch_folder, staged
from duetlens.sources.warehouse import Warehouse
from duetlens.tables import Table
from tests import odd_tables
from tests.support import (
    collect_multiset,
    list_data_files,
    day,
    make_df,
    stop_during_swap,
)

LOG_TABLE = Table(
    "events",
    "snapshot_date date, name string",
    partition_by="snapshot_date",
    append_only=True,
)
DERIVED_TABLE = Table(
    "totals",
    f"{LOG_TABLE.schema}, total int",
    partition_by="snapshot_date",
    key=("snapshot_date", "name"),
)

EVENTS = [(day(1), "a"), (day(2), "b"), (None, None)]
TOTALS = [(day(1), "a", 1), (day(2), "a", 2), (day(2), "b", 3), (None, None, 4)]


def test_append_is_idempotent_only_with_same_append_id(spark, warehouse):
    events_df = make_df(spark, LOG_TABLE, EVENTS)
    assert [
        warehouse.append(LOG_TABLE, events_df, append_id)
        for append_id in (None, None, "x", "x")
    ] == [3, 3, 3, 0]
    assert collect_multiset(warehouse.read(LOG_TABLE)) == Counter(EVENTS * 3)
    assert collect_multiset(warehouse.read_append(LOG_TABLE, "x")) == Counter(EVENTS)


@pytest.mark.parametrize("renamed", [False, True])
def test_interrupted_append_is_atomic_and_safe_to_retry(spark, warehouse, renamed):
    table_name = warehouse.ensure(LOG_TABLE)
    events_df = make_df(spark, LOG_TABLE, EVENTS)
    with stop_during_swap(renamed):
        warehouse.append(LOG_TABLE, events_df, "x")
    assert (
        collect_multiset(spark.table(table_name))
        == collect_multiset(warehouse.read(LOG_TABLE))
        == Counter(EVENTS * renamed)
    )
    assert warehouse.append(LOG_TABLE, events_df, "x") == (0 if renamed else 3)
    assert collect_multiset(spark.table(table_name)) == Counter(EVENTS)


def test_two_writers_can_append_concurrently(spark, warehouse):
    warehouse.ensure(LOG_TABLE)
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda _: warehouse.append(
                    LOG_TABLE, make_df(spark, LOG_TABLE, EVENTS)
                ),
                range(2),
            )
        )
    assert collect_multiset(warehouse.read(LOG_TABLE)) == Counter(EVENTS * 2)


def test_empty_append_creates_table_without_data_files(spark, warehouse, tmp_path):
    assert warehouse.append(LOG_TABLE, make_df(spark, LOG_TABLE, [])) == 0
    assert spark.table(warehouse.qualify("events")).dtypes == list(
        LOG_TABLE.types.items()
    )
    assert [path.name for path in (tmp_path / "warehouse" / "events").iterdir()] == [
        "append_id=schema"
    ]


def test_unwritten_table_reads_as_empty(warehouse):
    assert (
        warehouse.read(LOG_TABLE).isEmpty() and warehouse.read(DERIVED_TABLE).isEmpty()
    )


def test_new_catalog_reads_existing_data(spark, tmp_path):
    location = tmp_path / "it's a folder"
    Warehouse(spark, location).append(LOG_TABLE, make_df(spark, LOG_TABLE, EVENTS))
    assert collect_multiset(
        Warehouse(spark, location, database="reopened").read(LOG_TABLE)
    ) == Counter(EVENTS)


def test_history_is_read_only(spark, tmp_path):
    history = Inputs(spark, odd_tables.write(tmp_path / "history", {LOG_TABLE: EVENTS}))
    original_bytes = (tmp_path / "history" / "events.parquet").read_bytes()
    warehouse = Warehouse(spark, tmp_path / "warehouse", history=history)
    warehouse.append(LOG_TABLE, make_df(spark, LOG_TABLE, EVENTS[:1]))
    assert collect_multiset(warehouse.read(LOG_TABLE)) == Counter(EVENTS + EVENTS[:1])
    assert [path.read_bytes() for path in (tmp_path / "history").iterdir()] == [
        original_bytes
    ]


def test_table_name_conflict_raises_and_preserves_existing_table(
    spark, warehouse, tmp_path
):
    make_df(spark, LOG_TABLE, EVENTS).write.saveAsTable(
        warehouse.qualify("events"), path=str(tmp_path / "theirs")
    )
    with pytest.raises(ValueError, match="already exists"):
        warehouse.append(LOG_TABLE, make_df(spark, LOG_TABLE, []))
    assert collect_multiset(spark.table(warehouse.qualify("events"))) == Counter(EVENTS)


def test_replace_rejects_append_only_table(spark, warehouse):
    with pytest.raises(ValueError, match="never rewritten"):
        warehouse.replace(LOG_TABLE, make_df(spark, LOG_TABLE, []))


def test_replace_overwrites_all_rows_and_preserves_table_on_failure(spark, warehouse):
    assert not warehouse.is_built(DERIVED_TABLE)
    warehouse.replace(DERIVED_TABLE, make_df(spark, DERIVED_TABLE, TOTALS))
    warehouse.replace(DERIVED_TABLE, make_df(spark, DERIVED_TABLE, TOTALS[:1]))
    failing_df = spark.range(1).selectExpr(
        "current_date() AS snapshot_date", "'a' AS name", "raise_error('no') AS total"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace(DERIVED_TABLE, failing_df)

    reopened = Warehouse(spark, warehouse.root.path, database="after_a_failure")
    assert reopened.is_built(DERIVED_TABLE)
    assert (
        collect_multiset(warehouse.read(DERIVED_TABLE))
        == collect_multiset(reopened.read(DERIVED_TABLE))
        == Counter(TOTALS[:1])
    )


@pytest.mark.parametrize("renamed", [False, True])
@pytest.mark.parametrize("write", ["replace", "merge"])
def test_interrupted_write_is_atomic_for_readers(spark, warehouse, write, renamed):
    warehouse.replace(DERIVED_TABLE, make_df(spark, DERIVED_TABLE, TOTALS))
    doubled_totals = [(*row[:2], 2 * row[2]) for row in TOTALS]
    with stop_during_swap(renamed):
        getattr(warehouse, write)(
            DERIVED_TABLE, make_df(spark, DERIVED_TABLE, doubled_totals)
        )
    assert collect_multiset(spark.table(warehouse.qualify("totals"))) == Counter(TOTALS)
    assert collect_multiset(
        Warehouse(spark, warehouse.root.path).read(DERIVED_TABLE)
    ) == Counter(doubled_totals if renamed else TOTALS)


def test_merge_writes_only_changed_rows_and_can_empty_a_partition(
    spark, warehouse, tmp_path
):
    warehouse.replace(DERIVED_TABLE, make_df(spark, DERIVED_TABLE, TOTALS))
    files_before = list_data_files(tmp_path)
    upserts = [(day(2), "a", 20), (day(3), "c", 5)]
    keys_df = make_df(spark, LOG_TABLE, [row[:2] for row in upserts] + [(None, None)])
    warehouse.merge(DERIVED_TABLE, make_df(spark, DERIVED_TABLE, upserts), keys_df)
    expected = Counter([TOTALS[0], TOTALS[2], *upserts])
    assert (
        collect_multiset(warehouse.read(DERIVED_TABLE))
        == collect_multiset(spark.table(warehouse.qualify("totals")))
        == expected
    )
    assert collect_multiset(
        warehouse.read_partitions_of(DERIVED_TABLE, keys_df)
    ) == expected - Counter(TOTALS[:1])
    assert files_before < list_data_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(tmp_path / path).num_rows
            for path in list_data_files(tmp_path) - files_before
        )
        == 3
    )


def test_merge_interrupted_during_catalog_update_loses_no_data(spark, warehouse):
    warehouse.replace(DERIVED_TABLE, make_df(spark, DERIVED_TABLE, TOTALS))

    def upsert(row):
        df = make_df(spark, DERIVED_TABLE, [row])
        warehouse.merge(DERIVED_TABLE, df, df.drop("total"))

    with stop_during_swap():
        upsert((day(2), "a", 20))
    upsert((day(2), "b", 30))
    assert collect_multiset(warehouse.read(DERIVED_TABLE), "total") == Counter(
        [(1,), (20,), (30,), (4,)]
    )


def test_superseded_folders_contain_exactly_the_unreferenced_files(
    spark, warehouse, tmp_path
):
    totals_df = make_df(spark, DERIVED_TABLE, TOTALS)
    unpartitioned_table = Table("flat", DERIVED_TABLE.schema)
    warehouse.append(LOG_TABLE, make_df(spark, LOG_TABLE, EVENTS))
    for table in (
        DERIVED_TABLE,
        unpartitioned_table,
        DERIVED_TABLE,
        unpartitioned_table,
    ):
        warehouse.replace(table, totals_df)
    warehouse.merge(
        DERIVED_TABLE,
        totals_df.filter("total = 1"),
        make_df(spark, LOG_TABLE, EVENTS[:1]),
    )

    def to_local_paths(uris):
        return {Path(urlparse(uri).path) for uri in uris}

    active_files = to_local_paths(
        file
        for table in (LOG_TABLE, DERIVED_TABLE, unpartitioned_table)
        for file in warehouse.read(table).inputFiles()
    )
    superseded_files = {
        file
        for folder in to_local_paths(warehouse.superseded_folders())
        for file in folder.rglob("part-*")
    }
    assert superseded_files == set(tmp_path.rglob("part-*")) - active_files


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with staged(spark.range(3)) as staged_df:
        materialized_path, staged_path = (
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (materialize(staged_df), staged_df)
        )
    assert (
        materialized_path.is_relative_to(checkpoint_dir) and materialized_path.exists()
    )
    assert staged_path.is_relative_to(checkpoint_dir) and not staged_path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "rows")
