"""Test late data, crashes and restarts across micro-batches. Final results are compared with SQL elsewhere."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from duetlens import tables
from duetlens.sources.inputs import Inputs
from duetlens.sources.warehouse import Warehouse
from duetlens.streaming import facts, ingest, monitors
from duetlens.tables import BRONZE_ENGAGEMENT, BRONZE_SEARCH_INTEREST
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    collect_multiset,
    list_data_files,
    day,
    make_catalog_entry,
    make_df,
    make_timestamp,
    make_response,
    score,
    make_snapshot,
    corrupt_parquet_data,
    stop_after,
    stop_during_swap,
)


@pytest.fixture
def landing(spark, tmp_path):
    return Inputs(spark, tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path, landing):
    """Return a warehouse whose bronze tables include both landing files and its own appends."""
    return Warehouse(spark, tmp_path / "warehouse", history=landing)


@pytest.fixture
def land(tmp_path):
    file_ids = count()

    def add_file(table, *rows):
        table_dir = tmp_path / "landing" / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            file_path := table_dir / f"{next(file_ids)}.parquet",
        )
        return file_path

    return add_file


def test_engagement_ingest_appends_each_run_once_and_reloads_catalog(
    warehouse, landing, land
):
    land(tables.PAIRINGS, make_catalog_entry(0, "p", ["v"]))
    land(
        tables.STATISTICS_RESPONSES,
        *[make_response("first", 5, "p", {"v": 1, "w": 2})] * 2,
    )
    with stop_after("append"):
        ingest.ingest_engagement(warehouse, landing, landing)
    ingest.ingest_engagement(warehouse, landing, landing)

    land(tables.PAIRINGS, make_catalog_entry(1, "p", ["w"]))
    land(tables.STATISTICS_RESPONSES, make_response("failed", 6, "p", {"v": 8}))
    land(
        tables.STATISTICS_RESPONSES,
        make_response("failed", 6, "p", {"v": 9}, status=None),
    )
    land(tables.STATISTICS_RESPONSES, make_response("rerun", 1, "p", {"w": 3}))
    ingest.ingest_engagement(warehouse, landing, landing)
    assert collect_multiset(warehouse.read(BRONZE_ENGAGEMENT), "view_count") == Counter(
        {(1,): 2, (3,): 1}
    )
    assert collect_multiset(warehouse.read(tables.REJECTIONS), "unit") == Counter(
        [("failed",)]
    )


def test_search_ingest_is_idempotent_after_crash(warehouse, landing, land):
    land(tables.PAIRINGS, make_catalog_entry(0, "p", keyword="k"))
    land(tables.INTEREST_POINTS, ("good", "k", 1, "TH", datetime(2026, 7, 1), 42))
    outcomes = {"good": True, "blocked": False}
    land(
        tables.INTEREST_ATTEMPTS,
        *(
            (run_id, day(1), "k", 1, succeeded, make_timestamp(1))
            for run_id, succeeded in outcomes.items()
        ),
    )
    with stop_after("append"):
        ingest.ingest_search_interest(warehouse, landing, landing)
    ingest.ingest_search_interest(warehouse, landing, landing)
    assert collect_multiset(
        warehouse.read(BRONZE_SEARCH_INTEREST), "interest_score"
    ) == Counter([(42,)])
    assert collect_multiset(
        warehouse.read(tables.REJECTIONS), "unit", "reason"
    ) == Counter([("blocked", "given_up")])


def test_late_row_updates_gold_and_next_day_delta(warehouse, landing, land):
    def collect_gold():
        return collect_multiset(
            warehouse.read(tables.FACT_CONTENT_ENGAGEMENT), "label_id", "views_delta_1d"
        )

    land(
        BRONZE_ENGAGEMENT,
        make_snapshot(1, "p", "v", 500),
        make_snapshot(2, "p", "v", 560),
        make_snapshot(3, "p", "v", 600),
    )
    facts.refresh_gold(warehouse)
    assert collect_gold() == Counter([("la", None), ("la", 60), ("la", 40)])

    # Append the correction from a second writer that uses a separate catalog database.
    late_df = make_df(
        warehouse.spark,
        BRONZE_ENGAGEMENT,
        [make_snapshot(2, "p", "v", 550, label="lb", at=make_timestamp(400))],
    )
    Warehouse(warehouse.spark, warehouse.root.path, database="backup_writer").append(
        BRONZE_ENGAGEMENT, late_df
    )
    with stop_during_swap():
        facts.refresh_gold(warehouse)
    facts.refresh_gold(warehouse)
    assert collect_gold() == Counter([("la", None), ("lb", 50), ("la", 50)])


def test_stream_reads_single_file_history_and_later_appends(spark, warehouse, tmp_path):
    odd_tables.write(
        tmp_path / "landing", {BRONZE_ENGAGEMENT: [make_snapshot(1, "p", "v", 1)]}
    )
    assert collect_multiset(
        monitors.count_ingest_volume(warehouse), "row_count", "null_key_rows"
    ) == Counter([(1, 0)])
    warehouse.append(
        BRONZE_ENGAGEMENT,
        make_df(spark, BRONZE_ENGAGEMENT, [make_snapshot(1, "q", "v", 1)]),
    )
    assert collect_multiset(
        monitors.count_ingest_volume(warehouse), "row_count", "null_key_rows"
    ) == Counter([(2, 0)])


def test_current_counters_do_not_regress_on_backfill_or_double_count_on_restart(
    warehouse, landing, land
):
    land(
        BRONZE_ENGAGEMENT,
        make_snapshot(5, "p", "v", 50),
        make_snapshot(5, "p", "untouched", 7),
    )
    facts.track_current_counters(warehouse)
    land(BRONZE_ENGAGEMENT, make_snapshot(1, "p", "v", 99, at=make_timestamp(30)))
    with stop_during_swap():
        facts.track_current_counters(warehouse)
    counters_df = facts.track_current_counters(warehouse)
    assert collect_multiset(
        counters_df, "view_count", "first_date", "rows_seen"
    ) == Counter([(50, day(1), 2), (7, day(5), 1)])


def test_combine_signals_emits_unmatched_engagement_and_deletes_retracted_scores(
    warehouse, landing, land
):
    def combine_and_collect():
        return collect_multiset(
            facts.combine_signals(warehouse),
            "snapshot_date",
            "total_views",
            "interest_score",
        )

    def append_scores(*rows):
        warehouse.append(
            BRONZE_SEARCH_INTEREST,
            make_df(warehouse.spark, BRONZE_SEARCH_INTEREST, rows),
        )

    land(BRONZE_ENGAGEMENT, make_snapshot(1, "p", "v", 10))
    assert combine_and_collect() == Counter([(day(1), 10, None)])
    append_scores(score(1, "p", 0), score(2, "p", 80))
    assert combine_and_collect() == Counter([(day(1), 10, 0), (day(2), None, 80)])
    append_scores(score(2, "p", None, at=make_timestamp(9)))
    assert combine_and_collect() == Counter([(day(1), 10, 0)])


def test_ingest_volume_includes_late_rows_without_double_counting(
    warehouse, landing, land
):
    land(BRONZE_ENGAGEMENT, make_snapshot(90, "p", "v", 1))
    with stop_after("replace"):
        monitors.count_ingest_volume(warehouse)
    land(BRONZE_ENGAGEMENT, make_snapshot(1, "p", None, 1, at=make_timestamp(2, 23.99)))
    assert collect_multiset(monitors.count_ingest_volume(warehouse)) == Counter(
        [
            (make_timestamp(90, 1), make_timestamp(90, 2), "la", 1, 0, 0),
            (make_timestamp(2, 23), make_timestamp(3, 0), "la", 1, 1, 1),
        ]
    )


def test_late_failure_merges_two_blocked_sessions(warehouse, landing, land):
    def make_failed_attempt(keyword, minute):
        return ("run", day(1), keyword, 1, False, make_timestamp(1, minute / 60))

    land(
        tables.INTEREST_ATTEMPTS,
        make_failed_attempt("a", 0),
        make_failed_attempt("b", 10),
    )
    assert collect_multiset(
        monitors.detect_blocked_spells(warehouse, landing), "failures"
    ) == Counter({(1,): 2})
    land(
        tables.INTEREST_ATTEMPTS,
        make_failed_attempt("c", 5),
        make_failed_attempt("a", 0),
    )
    sessions_df = monitors.detect_blocked_spells(warehouse, landing)
    assert collect_multiset(sessions_df) == Counter(
        [("run", make_timestamp(1, 0), make_timestamp(1, 10 / 60), 3, 3)]
    )


def test_batch_skips_points_from_other_runs_and_logs_no_catalog_rejections(
    warehouse, landing, land
):
    land(
        tables.PAIRINGS,
        make_catalog_entry(0, "p", keyword="k"),
        make_catalog_entry(1, "nameless", artists=(None, None)),
    )
    corrupt_parquet_data(
        land(tables.INTEREST_POINTS, ("earlier", "k", 1, "TH", datetime(2026, 7, 1), 7))
    )
    land(tables.INTEREST_POINTS, ("own", "k", 1, "TH", datetime(2026, 7, 1), 42))
    land(tables.INTEREST_ATTEMPTS, ("own", day(1), "k", 1, True, make_timestamp(1)))
    ingest.ingest_search_interest(warehouse, landing, landing)
    assert collect_multiset(
        warehouse.read(BRONZE_SEARCH_INTEREST), "interest_score"
    ) == Counter([(42,)])
    assert warehouse.read(tables.REJECTIONS).isEmpty()


def test_batch_skips_failures_from_other_runs(warehouse, landing, land, tmp_path):
    earlier_run_file = (
        tmp_path
        / "warehouse"
        / tables.FAILED_ATTEMPTS.name
        / "append_id=earlier"
        / "part-0.parquet"
    )
    earlier_run_file.parent.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(
            tables.FAILED_ATTEMPTS, [("earlier", "k", 1, make_timestamp(1))]
        ),
        earlier_run_file,
    )
    corrupt_parquet_data(earlier_run_file)
    land(tables.INTEREST_ATTEMPTS, ("own", day(1), "k", 1, False, make_timestamp(1)))
    assert collect_multiset(
        monitors.detect_blocked_spells(warehouse, landing), "run_id"
    ) == Counter([("own",)])


def test_small_batch_writes_only_changed_counters(warehouse, land, tmp_path):
    land(BRONZE_ENGAGEMENT, *(make_snapshot(1, f"p{i}", "v", 1) for i in range(100)))
    facts.track_current_counters(warehouse)
    files_before = list_data_files(tmp_path)
    land(BRONZE_ENGAGEMENT, make_snapshot(2, "p7", "v", 2))
    assert collect_multiset(
        facts.track_current_counters(warehouse), "view_count"
    ) == Counter({(1,): 99, (2,): 1})
    assert (
        sum(
            pq.read_metadata(tmp_path / path).num_rows
            for path in list_data_files(tmp_path) - files_before
        )
        == 1
    )
