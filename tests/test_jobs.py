"""Tests for the warehouse build and maintenance jobs: side effects, reports and idempotency."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from duetlens import plain_sql, tables
from duetlens.jobs import audit, build, compaction, daily, dashboard, refresh
from duetlens.plans.models import gold, silver
from duetlens.plans.quality import checks
from duetlens.registry import QUERIES
from duetlens.sources.inputs import Inputs
from duetlens.sources.warehouse import Warehouse
from duetlens.tables import (
    BRONZE_ENGAGEMENT,
    FACT_CONTENT_ENGAGEMENT,
    STORED_SILVER_ENGAGEMENT,
)
from tests import odd_tables
from tests.comparison import assert_same_table, run_sql
from tests.support import (
    collect_multiset,
    list_data_files,
    day,
    make_catalog_entry,
    count_listed_files,
    make_df,
    make_timestamp,
    make_response,
    count_shuffled_rows,
    score,
    make_snapshot,
    stop_after,
    stop_during_swap,
)

HISTORY = [
    make_snapshot(day_num, pairing, "v", 100 * day_num)
    for day_num in (1, 2, 4, 5)
    for pairing in ("p", "q")
]
LATE_ROWS = [
    make_snapshot(2, "p", "v", 150, genre="BL", at=make_timestamp(30)),
    make_snapshot(5, "q", "v", 1, at=make_timestamp(1)),
]


@pytest.fixture
def inputs(spark, tmp_path):
    """Provide bronze history, a catalog and a rerun response for day 2, with no search interest responses."""
    rows_by_table = {
        BRONZE_ENGAGEMENT: HISTORY * 2,
        tables.MEDIA_LABELS: [(0, "la", "A", True, None)],
        tables.PAIRINGS: [
            make_catalog_entry(0, "p", ["v", "new"]),
            make_catalog_entry(1, "q", ["v"]),
        ],
        tables.STATISTICS_RESPONSES: [
            make_response("rerun", 2, "p", {"v": 250, "new": 5}, at=make_timestamp(30))
        ],
    }
    return Inputs(spark, odd_tables.write(tmp_path / "data", rows_by_table))


@pytest.fixture
def warehouse(spark, tmp_path, inputs):
    return Warehouse(spark, tmp_path / "warehouse", history=inputs)


def assert_gold_is_current(warehouse):
    rebuilt_df = gold.build_content_engagement(warehouse.read(BRONZE_ENGAGEMENT))
    assert collect_multiset(
        warehouse.read(FACT_CONTENT_ENGAGEMENT)
    ) == collect_multiset(rebuilt_df)


def get_partition_days(files):
    return {path.parent.name.removeprefix("snapshot_date=2026-07-") for path in files}


def test_silver_view_reflects_later_appends(spark, warehouse):
    build.publish_silver(warehouse, silver.ENGAGEMENT)
    query = f"SELECT view_count FROM {warehouse.qualify('silver_engagement')} WHERE snapshot_date = '2026-07-02'"
    assert collect_multiset(spark.sql(query)) == Counter({(200,): 2})
    warehouse.append(BRONZE_ENGAGEMENT, make_df(spark, BRONZE_ENGAGEMENT, LATE_ROWS))
    assert collect_multiset(spark.sql(query)) == Counter([(150,), (200,)])


def test_daily_run_tolerates_interruption_and_interest_ingest_failure(
    warehouse, inputs
):
    with stop_after("append"):
        daily.run_daily(warehouse, inputs)
    report = daily.run_daily(warehouse, inputs)

    assert report.rows_written == {
        "bronze_engagement": 2,
        "bronze_search_interest": 0,
        "fact_content_engagement": 8,
    }
    assert "interest_attempts" in report.interest_error
    assert report.tests.passed and len(report.tests.failures) == 5
    assert warehouse.read(BRONZE_ENGAGEMENT).count() == 2 * len(HISTORY) + 4
    assert (day(2), "p", 255, 155) in collect_multiset(
        warehouse.read(FACT_CONTENT_ENGAGEMENT),
        "snapshot_date",
        "pairing_id",
        "total_views",
        "views_delta_1d",
    )


def test_backfill_updates_next_delta_and_is_idempotent(warehouse, inputs):
    build.rebuild_gold(warehouse)

    def run_backfill():
        backfill_df = refresh.backfill(
            warehouse, inputs.responses, inputs.pairings, "2026-07-02"
        )
        return collect_multiset(backfill_df, "view_count", "outcome")

    assert run_backfill() == Counter([(250, "replaced"), (5, "added"), (200, "kept")])
    assert run_backfill() == Counter([(250, "kept"), (5, "kept"), (200, "kept")])
    assert (day(4), 145) in collect_multiset(
        warehouse.read(FACT_CONTENT_ENGAGEMENT), "snapshot_date", "views_delta_1d"
    )
    assert_gold_is_current(warehouse)


def test_gold_refresh_rewrites_only_changed_partitions_and_recovers_from_interruption(
    spark, warehouse, tmp_path
):
    build.rebuild_gold(warehouse)
    table_dir = tmp_path / "warehouse" / FACT_CONTENT_ENGAGEMENT.name
    files_before = list_data_files(table_dir)
    late_df = make_df(spark, BRONZE_ENGAGEMENT, LATE_ROWS)
    warehouse.append(BRONZE_ENGAGEMENT, late_df)
    with stop_during_swap():
        refresh.refresh_gold(warehouse, late_df)
    refresh.refresh_gold(warehouse, late_df)
    assert_gold_is_current(warehouse)
    assert get_partition_days(list_data_files(table_dir) - files_before) == {"02", "04"}


def test_silver_views_and_gold_rebuild_reflect_appends_from_another_catalog(
    spark, warehouse
):
    views = [
        build.publish_silver(warehouse, model)
        for model in (silver.ENGAGEMENT, silver.INTEREST)
    ]
    assert [spark.table(view).count() for view in views] == [8, 0]
    second_writer = Warehouse(
        spark.newSession(), warehouse.root.path, database="second_writer"
    )
    for table, row in {
        BRONZE_ENGAGEMENT: make_snapshot(9, "p", "v", 1),
        silver.INTEREST.source: score(9, "p", 1),
    }.items():
        second_writer.append(table, make_df(second_writer.spark, table, [row]))
    assert [spark.table(view).count() for view in views] == [9, 1]
    assert build.rebuild_gold(warehouse).rows == 9


def test_daily_run_collects_silver_counts_during_gold_build(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    warehouse = Warehouse(spark, tmp_path, history=inputs)
    findings_df = daily.run_daily(warehouse, inputs).tests.findings
    layers = audit.read_stored_layers(warehouse)
    assert collect_multiset(findings_df) == collect_multiset(
        checks.build_not_null_suite(layers).findings
    )
    assert (
        "Window"
        not in checks.build_not_null_suite(layers, (0, 0))
        .findings._jdf.queryExecution()
        .toString()
    )


@pytest.mark.parametrize("plan", ["spark", "as_if_large"])
def test_gold_refresh_updates_only_batch_pairings_when_bronze_is_ahead(
    spark, warehouse, request, plan
):
    request.getfixturevalue(plan)
    build.rebuild_gold(warehouse)
    late_df = make_df(
        spark,
        BRONZE_ENGAGEMENT,
        [make_snapshot(2, pairing, "v", 7, at=make_timestamp(30)) for pairing in "pq"],
    )
    warehouse.append(BRONZE_ENGAGEMENT, late_df)
    changes_df = refresh.refresh_gold(warehouse, late_df.filter("pairing_id = 'p'"))
    assert collect_multiset(changes_df, "pairing_id", "views_delta_1d") == Counter(
        [("p", -93), ("p", 393)]
    )


def test_gold_refresh_matches_full_rebuild_with_long_gaps_and_null_dates(
    spark, warehouse
):
    build.rebuild_gold(warehouse)
    rng = Random(4)
    dates = [None, *map(day, [-50, 1, 3, 8, 9, 13, 40, 44, 90])]
    for batch in range(3):
        snapshot_args = (
            (rng.choice(["p", "q", "r", None]), rng.choice("vw"), rng.randrange(999))
            for _ in range(12)
        )
        rows = [
            (
                rng.choice(dates),
                *make_snapshot(100 + batch, *args, label=rng.choice("ab"))[1:],
            )
            for args in snapshot_args
        ]
        warehouse.append(BRONZE_ENGAGEMENT, make_df(spark, BRONZE_ENGAGEMENT, rows))
        refresh.refresh_gold(warehouse, make_df(spark, BRONZE_ENGAGEMENT, rows))
        assert_gold_is_current(warehouse)


def test_gold_refresh_handles_dates_outside_python_range(spark, warehouse):
    build.rebuild_gold(warehouse)
    year_zero_df = make_df(spark, BRONZE_ENGAGEMENT, LATE_ROWS[:1]).withColumn(
        "snapshot_date", F.expr("DATE'0000-01-01'")
    )
    warehouse.append(BRONZE_ENGAGEMENT, year_zero_df)
    changes_df = refresh.refresh_gold(warehouse, year_zero_df)
    assert collect_multiset(changes_df, "outcome", "views_delta_1d") == Counter(
        [("added", None), ("replaced", -50)]
    )


def test_file_counts_for_one_late_row_are_independent_of_prior_batches(
    spark, warehouse, tmp_path
):
    def refresh_and_count_files(*rows) -> tuple[int, int]:
        warehouse.append(BRONZE_ENGAGEMENT, make_df(spark, BRONZE_ENGAGEMENT, rows))
        listed_before = count_listed_files(spark)
        files_before = list_data_files(tmp_path)
        refresh.refresh_gold(warehouse, make_df(spark, BRONZE_ENGAGEMENT, rows))
        return count_listed_files(spark) - listed_before, len(
            list_data_files(tmp_path) - files_before
        )

    refresh_and_count_files(
        *(make_snapshot(day_num, "p", "v", day_num) for day_num in range(10, 50))
    )
    refresh_and_count_files(make_snapshot(45, "p", "w", 1))
    baseline_counts = refresh_and_count_files(make_snapshot(15, "p", "w", 1))
    for first_day in (60, 70, 80):
        refresh_and_count_files(
            *(
                make_snapshot(day_num, "p", "v", day_num)
                for day_num in range(first_day, first_day + 10)
            )
        )
    assert refresh_and_count_files(make_snapshot(30, "p", "w", 1)) == baseline_counts
    assert_gold_is_current(warehouse)


def test_silver_upsert_keeps_newer_rows_and_recovers_from_interruption(
    spark, warehouse, tmp_path
):
    refresh.upsert_silver(warehouse, make_df(spark, BRONZE_ENGAGEMENT, []))
    table_dir = tmp_path / "warehouse" / STORED_SILVER_ENGAGEMENT.name
    files_before = list_data_files(table_dir)
    late_df = make_df(spark, BRONZE_ENGAGEMENT, LATE_ROWS)
    with stop_during_swap():
        refresh.upsert_silver(warehouse, late_df)
    refresh.upsert_silver(warehouse, late_df)

    files_after = list_data_files(table_dir)
    expected_df = silver.ENGAGEMENT.rows(
        make_df(spark, BRONZE_ENGAGEMENT, HISTORY + LATE_ROWS)
    )
    assert collect_multiset(
        warehouse.read(STORED_SILVER_ENGAGEMENT)
    ) == collect_multiset(expected_df)
    assert get_partition_days(files_after - files_before) == {"02"}
    assert refresh.upsert_silver(warehouse, late_df).isEmpty()
    assert list_data_files(table_dir) == files_after


def test_bronze_compaction_preserves_gold_and_refuses_to_overwrite(
    spark, inputs, tmp_path
):
    compaction.compact_bronze(inputs.engagement, tmp_path / "compacted")
    new_warehouse = Warehouse(
        spark, tmp_path / "successor", history=Inputs(spark, tmp_path / "compacted")
    )
    build.rebuild_gold(new_warehouse)
    assert collect_multiset(new_warehouse.read(BRONZE_ENGAGEMENT)) == Counter(HISTORY)
    assert collect_multiset(
        new_warehouse.read(FACT_CONTENT_ENGAGEMENT)
    ) == collect_multiset(gold.build_content_engagement(inputs.engagement))
    with pytest.raises(AnalysisException, match="already exists"):
        compaction.compact_bronze(inputs.engagement, inputs.data_dir)


def test_audit_reports_result_for_every_check(spark, inputs):
    invalid_df = make_df(
        spark,
        BRONZE_ENGAGEMENT,
        [*HISTORY, make_snapshot(1, "p", None, 1, label="unlisted")],
    )
    layers = audit.derive_layers(
        invalid_df, make_df(spark, tables.BRONZE_SEARCH_INTEREST, [])
    )
    cases = [
        (
            checks.build_not_null_suite(layers),
            {"bronze_engagement.video_id", "silver_engagement.video_id"},
        ),
        (
            checks.build_unique_suite(layers, inputs.labels, inputs.pairings),
            {"gold_day"},
        ),
        (
            checks.build_relationship_suite(layers, inputs.labels, inputs.pairings),
            {"bronze_engagement.label_id"},
        ),
    ]
    for suite, expected_failures in cases:
        report = audit.run_suite(suite)
        assert not report.passed and len(report.failures) == 5
        assert {
            check for check, failures in report.failures.items() if failures
        } == expected_failures


def test_interest_compaction_preserves_silver_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    original_df = Inputs(spark, odd_dir).interest
    compacted_inputs = Inputs(spark, tmp_path / "once")
    compaction.compact_bronze(original_df, compacted_inputs.data_dir, silver.INTEREST)
    assert collect_multiset(
        silver.INTEREST.rows(compacted_inputs.interest)
    ) == collect_multiset(silver.INTEREST.rows(original_df))
    rerun_report_df = compaction.compact_bronze(
        compacted_inputs.interest, tmp_path / "twice", silver.INTEREST
    )
    assert set(collect_multiset(rerun_report_df, "exact_repeats", "superseded")) == {
        (0, 0)
    }


def test_dashboard_tables_and_summary_metrics_match_source_queries(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    warehouse = Warehouse(spark, tmp_path, history=inputs)
    summary = {
        row[0]: row[1:] for row in dashboard.refresh(warehouse, inputs).collect()
    }
    assert len(summary) == 13
    for name, metrics in summary.items():
        if plain_sql.has_statement(name):
            expected = run_sql(plain_sql.build_statement(name), odd_dir)
        else:
            expected = QUERIES[name](spark, odd_dir).toArrow()
        assert_same_table(spark.table(warehouse.qualify(name)).toArrow(), expected)
        distinct_values = {
            column: set(values) - {None}
            for column, values in expected.to_pydict().items()
        }
        aggregations = {"pairing_id": len, "label_id": len, "snapshot_date": max}
        assert metrics == (
            len(expected),
            *(
                agg(distinct_values[c]) if c in distinct_values else None
                for c, agg in aggregations.items()
            ),
        )


def test_dashboard_shuffles_each_snapshot_about_once(spark, warehouse, empty_dir):
    rows = [
        make_snapshot(day_num, "p", f"v{video}", day_num * video)
        for day_num in range(1, 101)
        for video in range(200)
    ]
    warehouse.append(BRONZE_ENGAGEMENT, make_df(spark, BRONZE_ENGAGEMENT, rows))
    shuffled_before = count_shuffled_rows(spark)
    dashboard.refresh(warehouse, Inputs(spark, empty_dir))
    assert len(rows) <= count_shuffled_rows(spark) - shuffled_before < 1.5 * len(rows)
    assert all(
        table.tableType != "EXTERNAL"
        for table in spark.catalog.listTables(warehouse.database)
    )


def test_silver_upsert_does_not_shuffle_unchanged_rows(spark, warehouse, as_if_large):
    existing_rows = [
        make_snapshot(1, "p", video, 1) for video in (None, *map(str, range(5000)))
    ]
    warehouse.replace(
        STORED_SILVER_ENGAGEMENT,
        silver.ENGAGEMENT.rows(make_df(spark, BRONZE_ENGAGEMENT, existing_rows)),
    )
    shuffled_before = count_shuffled_rows(spark)
    late_rows = [
        make_snapshot(1, "p", video, 2, at=make_timestamp(2))
        for video in (None, "7", "new")
    ]
    changes_df = refresh.upsert_silver(
        warehouse, make_df(spark, BRONZE_ENGAGEMENT, late_rows)
    )
    outcomes_df = silver.with_merge_outcome(
        warehouse.read(STORED_SILVER_ENGAGEMENT), changes_df
    )
    assert collect_multiset(outcomes_df, "outcome", "view_count") == {
        ("kept", 1): 4999,
        ("replaced", 2): 2,
        ("added", 2): 1,
    }
    assert count_shuffled_rows(spark) - shuffled_before < 500
