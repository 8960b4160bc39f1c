"""Tests for the ingest jobs: appended rows, rejections and reports."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from functools import partial

import pytest

from duetlens import tables
from duetlens.jobs import ingest
from duetlens.plans.ingest import records, responses, searches
from duetlens.sources.record_files import read_record_files
from tests.support import (
    collect_multiset,
    day,
    make_catalog_entry,
    make_df,
    make_timestamp,
    make_response,
    session_settings,
)


def test_counters_keep_64_bit_precision_and_default_to_zero(spark):
    items = [
        {"id": "full", "statistics": {"viewCount": str(2**63 - 1), "likeCount": 3}},
        {"id": "hidden"},
    ]
    response_rows = [
        ("r", day(1), "p", 0, 200, json.dumps({"items": items}), make_timestamp(1))
    ]
    items_df = responses.explode_response_items(
        responses.decode(make_df(spark, tables.STATISTICS_RESPONSES, response_rows))
    )
    actual = collect_multiset(
        items_df, "video_id", "view_count", "like_count", "comment_count"
    )
    assert actual == Counter([("full", 2**63 - 1, 3, 0), ("hidden", 0, 0, 0)])


class TestEngagement:
    @pytest.fixture
    def run(self, spark, warehouse):
        catalog_df = make_df(
            spark,
            tables.PAIRINGS,
            [
                make_catalog_entry(0, "p", ["v", "v", "shared"]),
                make_catalog_entry(1, "q", ["shared"]),
            ],
        )
        response_rows = [
            make_response(
                "good",
                1,
                "p",
                {"v": 10, "shared": 20, "unasked": 30},
                at=make_timestamp(9),
            ),
            make_response("good", 1, "q", {"shared": 21}),
            make_response("next", 2, "p", {"v": 11}),
            make_response("failed", 2, "p", {"v": 99}),
            make_response("failed", 3, "q", {}, status=403),
        ]
        return partial(
            ingest.ingest_engagement,
            warehouse,
            make_df(spark, tables.STATISTICS_RESPONSES, response_rows),
            catalog_df,
        )

    def test_failed_run_appends_no_rows_and_is_reported(self, run):
        report = run()
        assert collect_multiset(
            report.appended, "snapshot_date", "pairing_id", "view_count"
        ) == Counter(
            [(day(1), "p", 10), (day(1), "p", 20), (day(1), "q", 21), (day(2), "p", 11)]
        )
        assert (report.rows_appended, report.rejection_count) == (4, 1)
        assert collect_multiset(report.rejections) == Counter(
            [("ingest_engagement", "failed", "q#0", "failed_request")]
        )

    def test_single_date_ingest_still_validates_entire_runs(self, run):
        assert collect_multiset(run("2026-07-02").appended, "view_count") == Counter(
            [(11,)]
        )

    def test_rerun_appends_duplicate_rows(self, run, warehouse):
        run()
        assert run().appended.count() == 4
        assert set(
            collect_multiset(warehouse.read(tables.BRONZE_ENGAGEMENT)).values()
        ) == {2}

    @pytest.mark.parametrize(
        "malformed", ["2026-02-30", "20260702", "2026-W27-4", "yesterday"]
    )
    def test_rejects_malformed_date(self, run, malformed):
        with pytest.raises(ValueError):
            run(malformed)


class TestSearchInterest:
    @pytest.fixture
    def run(self, spark, warehouse):
        catalog = [
            make_catalog_entry(0, "loser", keyword="shared"),
            make_catalog_entry(1, "retried", keyword="retry"),
            make_catalog_entry(2, "unlucky", keyword="empty"),
            make_catalog_entry(3, "winner", keyword="shared"),
            make_catalog_entry(4, "by names"),
            make_catalog_entry(5, "unsearchable", artists=("ฟ้า", None)),
        ]
        scores_by_request = {
            ("shared", 1): [40, 100, 0, None],
            ("ฟ้า ดาว", 1): [7],
            ("retry", 1): None,
            ("retry", 2): [55],
            ("empty", 1): [],
            ("empty", 2): [66],
        }
        attempts = [
            ("r", day(1), *request, scores is not None, make_timestamp(1))
            for request, scores in scores_by_request.items()
        ]
        points = [
            ("r", *request, "TH", datetime(2026, 6, 20 + offset), value)
            for request, scores in scores_by_request.items()
            for offset, value in enumerate(scores or [])
        ]
        rows_by_table = {
            tables.INTEREST_ATTEMPTS: attempts,
            tables.INTEREST_POINTS: points,
            tables.PAIRINGS: catalog,
        }
        input_dfs = [
            make_df(spark, table, rows) for table, rows in rows_by_table.items()
        ]
        return partial(ingest.ingest_search_interest, warehouse, *input_dfs)

    def test_assigns_latest_non_null_score_to_last_matching_catalog_entry(self, run):
        report = run()
        assert collect_multiset(
            report.appended, "pairing_id", "interest_score"
        ) == Counter([("winner", 0), ("by names", 7)])
        rejections = collect_multiset(report.rejections, "item", "reason")
        assert rejections == Counter(
            [("retry", "given_up"), ("unsearchable", "no_keyword")]
        )

    def test_uses_retry_after_failure_but_not_after_empty_response(self, run):
        assert collect_multiset(
            run(attempt_limit=2).appended, "interest_score"
        ) == Counter([(0,), (7,), (55,)])

    def test_date_without_data_appends_no_rows(self, run):
        assert run(snapshot_date=day(2)).rows_appended == 0


def test_unpivots_only_keyword_columns_present_in_input(spark):
    midnight = datetime(2026, 7, 1)
    wide_df = make_df(
        spark,
        "run_id string, attempt int, country string, point_ts timestamp_ntz, first int, second int",
        [("r", 1, "TH", midnight, 10, 20)],
    ).withColumnsRenamed({"first": "ฟ้า ดาว", "second": "mr. x"})
    assert collect_multiset(
        searches.unpivot_interest_points(wide_df, ["ฟ้า ดาว", "mr. x", "absent"])
    ) == Counter(
        [("r", "ฟ้า ดาว", 1, "TH", midnight, 10), ("r", "mr. x", 1, "TH", midnight, 20)]
    )
    assert searches.unpivot_interest_points(wide_df, ["absent"]).isEmpty()


def test_loads_each_json_lines_file_atomically(spark, warehouse, tmp_path):
    lines = [
        json.dumps({"snapshot_date": "2026-07-01", "view_count": line_no})
        for line_no in range(1, 41)
    ]
    # The truncated line is intentionally malformed test data.
    for writer, content in (
        ("primary", [*lines, ""]),
        ("backup", [*lines[:30], '{"view_count": ']),
    ):
        (tmp_path / "loads" / writer).mkdir(parents=True)
        (tmp_path / "loads" / writer / "load.jsonl").write_text(
            "\n".join(content) + "\n"
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        decoded_df = records.decode(read_record_files(spark, tmp_path / "loads"))

    report = ingest.load_records(warehouse, decoded_df)
    assert report.rows_appended == 40
    assert collect_multiset(report.rejections, "item", "reason") == Counter(
        [("31", "unreadable_line")]
    )
    accepted_lines = collect_multiset(
        records.get_accepted_lines(decoded_df),
        "writer",
        "line_no",
        "view_count",
        "like_count",
    )
    assert accepted_lines == Counter(
        ("primary", line_no, line_no, None) for line_no in range(1, 41)
    )


def test_rejects_json_with_unmatched_closing_brackets(spark):
    # These payloads are intentionally malformed test data.
    payloads = [
        '{"items":[]}],"x":[1',
        '{"view_count":1}],"closed":true} <html>',
        "{},{}]} more",
        '{}],"y":[{}',
    ]
    responses_df = make_df(
        spark,
        tables.STATISTICS_RESPONSES,
        [
            ("r", day(1), "p", 0, 200, payload, make_timestamp(1))
            for payload in payloads
        ],
    )
    lines_df = make_df(
        spark,
        tables.ENGAGEMENT_RECORDS,
        [(1, 1, "primary", payload) for payload in payloads],
    )
    assert collect_multiset(responses.decode(responses_df), "fault") == Counter(
        {("unreadable_body",): 4}
    )
    assert collect_multiset(records.decode(lines_df), "fault") == Counter(
        {("unreadable_line",): 4}
    )


def test_rejects_year_zero_in_dates_and_timestamps(spark):
    expected_errors = {
        '{"snapshot_date": "0000-01-01"}': "bad_snapshot_date",
        '{"ingested_at": "0000-01-01T00:00:00Z"}': "bad_ingested_at",
        '{"snapshot_date": "0001-01-01"}': None,
    }
    lines_df = make_df(
        spark,
        tables.ENGAGEMENT_RECORDS,
        [
            (1, line_no, "primary", payload)
            for line_no, payload in enumerate(expected_errors)
        ],
    )
    assert collect_multiset(records.decode(lines_df), "line_no", "fault") == Counter(
        enumerate(expected_errors.values())
    )


def test_interest_records_are_cast_to_schema_and_loaded_atomically(spark, warehouse):
    valid_fields = {
        "snapshot_date": "2026-07-01",
        "keyword": "ฟ้า ",
        "ingested_at": "2026-07-01T08:00:00+07:00",
    }
    scores = [(1, 1, 0), (1, 2, "7"), (2, 1, 50), (2, 2, "n/a")]
    lines = [
        (
            load_id,
            line_no,
            "primary",
            json.dumps(valid_fields | {"interest_score": value}),
        )
        for load_id, line_no, value in scores
    ]
    table = tables.BRONZE_SEARCH_INTEREST
    decoded_df = records.decode(make_df(spark, tables.ENGAGEMENT_RECORDS, lines), table)
    report = ingest.load_records(warehouse, decoded_df, table)
    expected = Counter(
        (day(1), None, None, None, "ฟ้า ", None, value, make_timestamp(1))
        for value in (0, 7)
    )
    assert collect_multiset(warehouse.read(table)) == expected
    assert collect_multiset(report.rejections, "unit", "item", "reason") == Counter(
        [("2", "2", "bad_interest_score")]
    )
