"""Command-line interface with one subcommand per job, for use by schedulers and operators.

A command exits with 0 on success, even if some input was rejected. It exits with 1 if ``test`` finds
a failure, or if an ingest run with ``--strict`` rejected any input.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import SparkSession

from duetlens import tables
from duetlens.jobs import (
    audit,
    build,
    catalog,
    compaction,
    daily,
    dashboard,
    ingest,
    refresh,
)
from duetlens.jobs.arguments import as_date
from duetlens.plans.ingest import records, searches
from duetlens.plans.models import silver
from duetlens.plans.quality import checks
from duetlens.registry import QUERIES
from duetlens.session import create_local_session, get_spark_submit_session
from duetlens.settings import DAILY_ATTEMPT_LIMIT
from duetlens.sources.inputs import Inputs
from duetlens.sources.record_files import read_record_files
from duetlens.sources.scratch import staged
from duetlens.sources.warehouse import Warehouse
from duetlens.sources.yaml_catalog import read_yaml_catalog
from duetlens.streaming import facts, monitors
from duetlens.streaming import ingest as streamed

# Stream name -> (function, parameters that take the input folder). Streams with no such parameters read from bronze.
_STREAMS = {
    "ingest-engagement": (streamed.ingest_engagement, ["landing", "static"]),
    "ingest-interest": (streamed.ingest_search_interest, ["landing", "static"]),
    "blocked-spells": (monitors.detect_blocked_spells, ["landing"]),
    "ingest-volume": (monitors.count_ingest_volume, []),
    "gold": (facts.refresh_gold, []),
    "current-counters": (facts.track_current_counters, []),
    "engagement-with-interest": (facts.combine_signals, []),
}


class Invocation:
    """A command's parsed arguments and lazily created resources. Spark starts on first use."""

    def __init__(self, args: Namespace) -> None:
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return (
            create_local_session(self.args.local)
            if self.args.local
            else get_spark_submit_session()
        )

    @cached_property
    def inputs(self) -> Inputs:
        if self.args.data is None:
            raise SystemExit("duetlens: this command needs --data")
        return Inputs(self.spark, self.args.data)

    @cached_property
    def warehouse(self) -> Warehouse:
        history = Inputs(self.spark, self.args.history) if self.args.history else None
        return Warehouse(self.spark, self.args.warehouse, self.args.database, history)


def _run_daily(call: Invocation) -> None:
    """Ingest both sources, rebuild gold and run the not-null checks."""
    report = daily.run_daily(call.warehouse, call.inputs, call.args.date)
    _print_rows_written(report.rows_written)
    _print_check_results(report.tests)


def _ingest_engagement(call: Invocation) -> int:
    """Append landed statistics responses to bronze."""
    input_dfs = (call.inputs.responses, call.inputs.pairings)
    return _report_rejections(
        call, ingest.ingest_engagement(call.warehouse, *input_dfs, call.args.date)
    )


def _ingest_interest(call: Invocation) -> int:
    """Append landed search responses to bronze."""
    wide_df = call.args.wide_points and call.spark.read.parquet(
        call.args.wide_points, mergeSchema=True
    )
    input_dfs = (
        call.inputs.attempts,
        searches.unpivot_interest_points(wide_df) if wide_df else call.inputs.points,
        call.inputs.pairings,
    )
    return _report_rejections(
        call,
        ingest.ingest_search_interest(
            call.warehouse, *input_dfs, call.args.date, call.args.attempts
        ),
    )


def _load_records(call: Invocation) -> int:
    """Append the writers' JSON lines to bronze, and refresh gold for the affected dates."""
    lines_df = (
        read_record_files(call.spark, call.args.files)
        if call.args.files
        else call.inputs.records
    )
    with staged(records.decode(lines_df)) as decoded_df:
        report = ingest.load_records(call.warehouse, decoded_df)
    refresh.refresh_gold(call.warehouse, report.appended)
    if call.args.stored_silver:
        refresh.upsert_silver(call.warehouse, report.appended)
    return _report_rejections(call, report)


def _load_interest_records(call: Invocation) -> int:
    """Append JSON lines of search interest to bronze."""
    table = tables.BRONZE_SEARCH_INTEREST
    with staged(
        records.decode(read_record_files(call.spark, call.args.files), table)
    ) as decoded_df:
        return _report_rejections(
            call, ingest.load_records(call.warehouse, decoded_df, table)
        )


def _load_catalog(call: Invocation) -> None:
    """Store catalog files as typed tables and merge them into the pairings."""
    yaml_df = call.args.yaml and read_yaml_catalog(
        call.spark, call.args.yaml, call.args.video_field
    )
    documents_df = yaml_df or call.inputs.catalog_documents
    _print_rows_written(catalog.load_catalog(call.warehouse, documents_df).rows_written)
    _print_rows_written(
        catalog.merge_catalog(
            call.warehouse, call.inputs.pairings, documents_df
        ).rows_written
    )


def _import_catalog(call: Invocation) -> None:
    """Convert a YAML catalog into the input folder's label and pairing tables."""
    catalog.import_catalog(
        read_yaml_catalog(call.spark, call.args.file, call.args.video_field),
        call.inputs,
    )


def _run_build(call: Invocation) -> None:
    """Publish silver and rebuild the whole star schema."""
    _print_rows_written(build.rebuild_all(call.warehouse, call.inputs))


def _refresh_dashboard(call: Invocation) -> None:
    """Rebuild the star schema and the dashboard tables from a consistent snapshot of the inputs."""
    dashboard.refresh(call.warehouse, call.inputs).show(truncate=False)


def _run_tests(call: Invocation) -> int:
    """Run the not-null, uniqueness and relationship checks."""
    layers = audit.read_stored_layers(call.warehouse)
    catalog_dfs = (call.inputs.labels, call.inputs.pairings)
    reports = [
        audit.run_suite(checks.build_not_null_suite(layers)),
        audit.run_suite(checks.build_unique_suite(layers, *catalog_dfs)),
        audit.run_suite(checks.build_relationship_suite(layers, *catalog_dfs)),
    ]
    for report in reports:
        _print_check_results(report)
    return 0 if all(report.passed for report in reports) else 1


def _run_backfill(call: Invocation) -> None:
    """Rerun the engagement ingest for one past date and refresh gold."""
    outcomes_df = refresh.backfill(
        call.warehouse, call.inputs.responses, call.inputs.pairings, call.args.date
    )
    outcomes_df.groupBy("outcome").count().show()


def _compact_bronze(call: Invocation) -> None:
    """Write deduplicated copies of both bronze tables to a new folder."""
    for model in (silver.ENGAGEMENT, silver.INTEREST):
        print(model.source.name)
        compaction.compact_bronze(
            call.warehouse.read(model.source), call.args.output, model
        ).groupBy().sum().show()


def _compact_merged_tables(call: Invocation) -> None:
    """Compact each merge-on-read table so that readers have no pending changes to apply."""
    warehouse = call.warehouse
    built_tables = filter(warehouse.is_built, tables.MERGED_INTO)
    _print_rows_written(
        {
            table.name: warehouse.replace(table, warehouse.read(table))
            for table in built_tables
        }
    )


def _list_superseded_versions(call: Invocation) -> None:
    """List the folders of old table versions, which may be removed once no running query reads them."""
    for path in call.warehouse.superseded_folders():
        print(path)


def _spot_check(call: Invocation) -> None:
    """Show the most recently ingested search-interest rows."""
    audit.spot_check_interest(call.warehouse.read(tables.BRONZE_SEARCH_INTEREST)).show(
        truncate=False
    )


def _run_stream(call: Invocation) -> None:
    """Run a streaming query on the data that has arrived since its last run."""
    stream_fn, input_params = _STREAMS[call.args.name]
    limit_kwargs = {"max_files": call.args.max_files} if call.args.max_files else {}
    if limit_kwargs and "max_files" not in inspect.signature(stream_fn).parameters:
        raise SystemExit(
            f"duetlens: {call.args.name} takes no --max-files, which could cut a run in two"
        )
    stream_fn(
        call.warehouse, **limit_kwargs, **{name: call.inputs for name in input_params}
    )


def _run_query(call: Invocation) -> None:
    """Run a named query, and show its first rows or write the full result."""
    result_df = QUERIES[call.args.name](call.spark, call.args.data)
    if call.args.output:
        result_df.write.parquet(call.args.output)
    else:
        result_df.show(truncate=False)


def _list_queries(_: Invocation) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query)}")


def _print_rows_written(rows_written: dict[str, int]) -> None:
    for table_name, row_count in rows_written.items():
        print(f"{table_name}: {row_count} rows written")


def _report_rejections(call: Invocation, report: ingest.IngestReport) -> int:
    print(f"{report.rows_appended} rows appended, {report.rejection_count} rejections")
    if report.rejection_count:
        report.rejections.show(truncate=False)
    return 1 if call.args.strict and report.rejection_count else 0


def _print_check_results(report: audit.AuditReport) -> None:
    for check, failure_count in report.failures.items():
        print(f"FAIL {check} ({failure_count})" if failure_count else f"PASS {check}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duetlens", description="A warehouse for daily engagement snapshots."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with so many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, data: bool = True, warehouse: bool = True
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if data:
            subparser.add_argument("--data", required=True, help="the input folder")
        if warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder of the stored tables"
            )
            subparser.add_argument(
                "--database", help="their database; by default named after the folder"
            )
            subparser.add_argument(
                "--history",
                help="a folder of earlier bronze tables to attach, read-only",
            )
        return subparser.add_argument

    date_kwargs = {
        "type": as_date,
        "help": "only this snapshot date (YYYY-MM-DD); by default all that landed",
    }
    add_command("daily", _run_daily)("--date", **date_kwargs)

    strict_kwargs = {
        "action": "store_true",
        "help": "exit with 1 if anything is rejected; the rest is still appended",
    }
    add_argument = add_command("ingest-engagement", _ingest_engagement)
    add_argument("--date", **date_kwargs)
    add_argument("--strict", **strict_kwargs)

    add_argument = add_command("ingest-interest", _ingest_interest)
    add_argument("--date", **date_kwargs)
    add_argument("--strict", **strict_kwargs)
    add_argument(
        "--attempts",
        type=int,
        default=DAILY_ATTEMPT_LIMIT,
        help="attempts allowed per keyword",
    )
    add_argument(
        "--wide-points",
        help="read the series from this Parquet folder, which has one score column per keyword",
    )

    add_argument = add_command("load-records", _load_records, data=False)
    add_argument("--data", help="the input folder with the landed lines")
    add_argument("--files", help="read JSON-lines files from FILES/<writer>/ instead")
    add_argument("--strict", **strict_kwargs)
    add_argument(
        "--stored-silver",
        action="store_true",
        help="also merge the rows into stored silver",
    )

    add_argument = add_command(
        "load-interest-records", _load_interest_records, data=False
    )
    add_argument(
        "--files", required=True, help="read JSON-lines files from FILES/<writer>/"
    )
    add_argument("--strict", **strict_kwargs)

    video_field_kwargs = {
        "default": "video_ids",
        "help": "the key under which the YAML file lists a pairing's videos",
    }
    add_argument = add_command("import-catalog", _import_catalog, warehouse=False)
    add_argument("file", help="the YAML file")
    add_argument("--video-field", **video_field_kwargs)

    add_argument = add_command("load-catalog", _load_catalog)
    add_argument("--yaml", help="read this YAML file instead of the landed files")
    add_argument("--video-field", **video_field_kwargs)

    add_command("build", _run_build)
    add_command("dashboard", _refresh_dashboard)
    add_command("test", _run_tests)
    add_command("backfill", _run_backfill)(
        "--date", type=as_date, required=True, help="the date (YYYY-MM-DD)"
    )
    add_command("compact", _compact_bronze, data=False)(
        "--output", required=True, help="the new folder"
    )
    add_command("fold", _compact_merged_tables, data=False)
    add_command("superseded", _list_superseded_versions, data=False)
    add_command("spot-check", _spot_check, data=False)

    add_argument = add_command("stream", _run_stream, data=False)
    add_argument("name", choices=_STREAMS)
    add_argument("--data", help="the input folder, for the streams of landed answers")
    add_argument(
        "--max-files",
        type=int,
        help="files per batch, except for the two ingests; by default all",
    )

    add_argument = add_command("query", _run_query, warehouse=False)
    add_argument("name", choices=QUERIES, metavar="NAME", help="see the list command")
    add_argument("--output", help="a new folder for the result, as Parquet")

    add_command("list", _list_queries, data=False, warehouse=False)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duetlens").setLevel(logging.INFO)
    return args.run(Invocation(args)) or 0
