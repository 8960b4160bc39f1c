"""CLI tests, from YAML catalog import to data quality checks on the gold tables."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from duetlens import tables
from duetlens.cli import main
from duetlens.registry import QUERIES
from tests import odd_tables
from tests.support import day, make_catalog_entry, make_timestamp, make_response

CATALOG = """
labels: [{label_id: la}]
pairings: [{pairing_id: p, label_id: la, genre: GL, trend_keyword: k, video_ids: [v]}]
"""


def test_builds_warehouse_end_to_end(spark, tmp_path, capsys):
    rows_by_table = {
        tables.STATISTICS_RESPONSES: [
            make_response("r1", 1, "p", {"v": 10}),
            make_response("r2", 2, "p", {"v": 15}),
        ],
        tables.INTEREST_ATTEMPTS: [("r", day(2), "k", 1, True, make_timestamp(2))],
        tables.INTEREST_POINTS: [("r", "k", 1, "TH", datetime(2026, 7, 2), 42)],
    }
    data_args = ["--data", odd_tables.write(tmp_path / "data", rows_by_table)]
    warehouse_args = [
        "--warehouse",
        tmp_path / "warehouse",
        "--database",
        "from_the_command_line",
    ]

    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    (tmp_path / "catalog.yaml").write_text(CATALOG)
    run_cli("import-catalog", tmp_path / "catalog.yaml", *data_args)
    assert "fact_content_engagement: 1 rows written" in run_cli(
        "daily", "--date", "2026-07-02", *data_args, *warehouse_args
    )
    assert "added" in run_cli(
        "backfill", "--date", "2026-07-01", *data_args, *warehouse_args
    )
    assert "dim_calendar: 2 rows written" in run_cli(
        "build", *data_args, *warehouse_args
    )
    assert "|42" in run_cli("spot-check", *warehouse_args)
    assert run_cli("test", *data_args, *warehouse_args).count("PASS") == 15

    (tmp_path / "loads" / "backup").mkdir(parents=True)
    (tmp_path / "loads" / "backup" / "1.jsonl").write_text(
        json.dumps({"snapshot_date": "2026-07-03", "video_id": "v"})
    )
    assert "1 rows appended" in run_cli(
        "load-records", "--files", tmp_path / "loads", *data_args, *warehouse_args
    )
    assert "FAIL fact_content_engagement.pairing_id (1)" in run_cli(
        "test", *data_args, *warehouse_args, status=1
    )
    assert "fact_content_engagement: 3 rows written" in run_cli("fold", *warehouse_args)
    assert (
        spark.sql(
            "SELECT sum(views_delta_1d) FROM from_the_command_line.fact_content_engagement"
        ).first()[0]
        == 5
    )

    run_cli("query", "request_batches", "--output", tmp_path / "requests", *data_args)
    assert spark.read.parquet(str(tmp_path / "requests")).first().id_list == "v"


def test_failed_run_exits_nonzero_only_in_strict_mode(spark, tmp_path, capsys):
    rows_by_table = {
        tables.PAIRINGS: [],
        tables.STATISTICS_RESPONSES: [make_response("r", 1, "p", {}, status=403)],
    }
    args = [
        "--data",
        odd_tables.write(tmp_path / "data", rows_by_table),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    assert main(["stream", "ingest-engagement", *args]) == 0
    assert main(["ingest-engagement", *args]) == 0
    assert main(["ingest-engagement", "--strict", *args]) == 1
    assert "failed_request" in capsys.readouterr().out


def test_lists_all_queries(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)


def test_malformed_date_fails_argument_parsing(capsys):
    with pytest.raises(SystemExit):
        main(["backfill", "--data", "in", "--warehouse", "out", "--date", "07/01/2026"])
    assert "--date" in capsys.readouterr().err


def test_rejects_max_files_when_it_could_split_a_run():
    with pytest.raises(SystemExit, match="cut a run"):
        main(
            [
                "stream",
                "ingest-engagement",
                "--data",
                "in",
                "--warehouse",
                "out",
                "--max-files",
                "1",
            ]
        )


def test_ingests_interest_from_wide_format_and_json_lines(spark, tmp_path):
    rows_by_table = {
        tables.PAIRINGS: [make_catalog_entry(0, "p", keyword="mr. x")],
        tables.INTEREST_ATTEMPTS: [("r", day(2), "mr. x", 1, True, make_timestamp(2))],
    }
    data_path = odd_tables.write(tmp_path / "data", rows_by_table)
    wide_path = str(tmp_path / "wide")
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        "two_ways_in",
    ]
    select_list = "'r' run_id, 1 attempt, 'TH' country, TIMESTAMP_NTZ'2026-07-02' point_ts, 42 `mr. x`, false isPartial"
    spark.sql(f"SELECT {select_list}").write.parquet(wide_path)
    assert (
        main(
            [
                "ingest-interest",
                "--data",
                data_path,
                "--wide-points",
                wide_path,
                *warehouse_args,
            ]
        )
        == 0
    )

    (tmp_path / "loads" / "backup").mkdir(parents=True)
    (tmp_path / "loads" / "backup" / "1.jsonl").write_text(
        json.dumps({"pairing_id": "q", "interest_score": 7})
    )
    assert (
        main(
            [
                "load-interest-records",
                "--files",
                str(tmp_path / "loads"),
                *warehouse_args,
            ]
        )
        == 0
    )
    bronze_df = spark.sql(
        "SELECT pairing_id, interest_score FROM two_ways_in.bronze_search_interest"
    )
    assert dict(bronze_df.collect()) == {"p": 42, "q": 7}
