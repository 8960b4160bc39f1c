"""Parquet directories under a common root, exposed as catalog views.

Writes are atomic: each goes to a hidden staging directory and is committed with a single rename. Committed files
are never modified or deleted. Views reference directories rather than files, so they pick up data from any writer.

    <log>/append_id=<id>/                  one directory per append
    <table>/build-<n>/rows/                base snapshot of a derived table from its last full rebuild
    <table>/build-<n>/changes/change=<n>/  changes merged since then; the latest change per key takes precedence
"""

from __future__ import annotations

import atexit
import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duetlens.operators.joins import null_safe_join
from duetlens.operators.skipping import prefilter
from duetlens.sources.file_stream import stream_folder
from duetlens.sources.folders import Folder, OwnedFolder
from duetlens.sources.inputs import Inputs
from duetlens.sources.scratch import create_scratch_folder
from duetlens.tables import Table

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


class Warehouse:
    """A database in the session catalog whose views read the directories under ``location``.

    Append-only tables support concurrent writers, but a derived table must have a single writer at a time.

    ``history`` attaches the bronze tables of an input directory, read-only and without copying them. Reading an
    append-only table then returns the union of that history and the warehouse's own appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        history: Inputs | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, str(location)).qualified()
        self._signature = (
            f"duetlens_{hashlib.sha256(self.root.path.encode()).hexdigest()[:12]}"
        )
        self.database = database or self._signature
        self._history = history
        self._published: dict[str, str] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.root.path)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession, history: Inputs | None = None) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory that lasts until the application exits."""
        warehouse = cls(
            spark, create_scratch_folder(spark, "warehouse").path, history=history
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_temporary_database, spark, warehouse.database)
        return warehouse

    # Catalog

    def qualify(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"`{self.database}`.{name}"

    def ensure(self, table: Table) -> str:
        """Create the table if it does not exist, preserving any stored data, and return its qualified name."""
        if (
            table.append_only
            and not (schema_dir := self.root / table.name / "append_id=schema").exists()
        ):
            staging_dir = OwnedFolder.create_in(schema_dir.parent, "_draft")
            _write_schema_file(table, staging_dir)
            staging_dir.move_to(schema_dir)
        base_dirs, changes_dir = self._sources(table)
        base_relations = [
            _parquet_relation_sql(folder)
            for folder in base_dirs
            if folder.is_file() or folder.count("[!_.]*")
        ]
        self.publish_view(
            table.name,
            _build_select_sql(
                table,
                base_relations,
                changes_dir and _parquet_relation_sql(changes_dir),
            ),
        )
        return self.qualify(table.name)

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view in one statement. Raise if the name belongs to another owner's table or view."""
        if self._published.get(name) != query:
            view = self.qualify(name)
            catalog = self.spark.catalog
            if (
                catalog.tableExists(view)
                and catalog.getTable(view).description != self._signature
            ):
                raise ValueError(
                    f"{view} already exists and does not belong to {self.root.path}"
                )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT '{self._signature}' AS {query}"
            )
            self._published[name] = query

    # Reading

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result."""
        return self._read(table, None)

    def read_partitions_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the date partitions present in ``df``. Files in other partitions are not listed or opened."""
        dates = df.select(F.col(table.partition_by).cast("string")).distinct().collect()
        return (
            self._read(table, [date or _NULL_PARTITION for (date,) in dates])
            if dates
            else self._empty(table)
        )

    def read_append(self, table: Table, append_id: str) -> DataFrame:
        """Read the rows written by a single append."""
        if not (folder := self.root / table.name / f"append_id={append_id}").exists():
            return self._empty(table)
        return (
            self.spark.read.schema(table.schema)
            .parquet(folder.path)
            .select(table.columns)
        )

    def stream(self, table: Table, max_files: int | None = None) -> DataFrame:
        """Read an append-only table as a file stream, including any attached history."""
        self.ensure(table)
        appends_df = stream_folder(
            self.root / table.name, f"{table.schema}, append_id string", max_files
        )
        appends_df = appends_df.select(table.columns)
        return (
            appends_df.union(self._history.stream(table, max_files))
            if self._history_folder(table)
            else appends_df
        )

    def is_built(self, table: Table) -> bool:
        """Return whether a derived table has at least one completed build."""
        return bool(_list_builds(self.root / table.name))

    def superseded_folders(self) -> list[str]:
        """List the build directories that no table references any more and that can be deleted."""
        return [
            build.path
            for table_dir in self.root.glob("*")
            for build in _list_builds(table_dir)[:-1]
        ]

    # Writing

    def append(self, table: Table, df: DataFrame, append_id: str | None = None) -> int:
        """Atomically append ``df`` to an append-only table and return the number of rows written.

        Reusing an ``append_id`` is a no-op, which makes micro-batch replays idempotent.
        """
        if not table.append_only:
            raise ValueError(f"{table.name} is not a log")
        self.ensure(table)
        target = self.root / table.name / f"append_id={append_id or new_append_id()}"
        return 0 if target.exists() else _write_atomically(table, df, target)

    def replace(
        self, table: Table, df: DataFrame, last_step: Transform | None = None
    ) -> int:
        """Fully rebuild a derived table and return its row count. Readers see the old rows until the commit.

        ``last_step`` runs in the write tasks, where an ``Observation`` counts each row exactly once.
        """
        if table.append_only:
            raise ValueError(f"{table.name} is a log and is never rewritten")
        folder = self.root / table.name
        build_no = (
            max(
                (
                    int(build.name.removeprefix("build-"))
                    for build in _list_builds(folder)
                ),
                default=0,
            )
            + 1
        )
        row_count = _write_atomically(
            table,
            df,
            folder / f"build-{build_no:08}" / "rows",
            keep_empty=True,
            last_step=last_step,
        )
        self.ensure(table)
        return row_count

    def merge(
        self, table: Table, df: DataFrame, keys_df: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by table key, and delete any keys that are in ``keys_df`` but not in ``df``.

        Only the changes are written, atomically. ``replace(table, read(table))`` compacts them into a new build.
        """
        if not (builds := _list_builds(self.root / table.name)):
            self.replace(table, df)
            return
        changes_df = df.select(*table.columns, F.lit(False).alias("is_removed"))
        if keys_df is not None:
            deletes_df = null_safe_join(
                keys_df.select(*table.key),
                df.select(*table.key),
                table.key,
                "left_anti",
            )
            changes_df = changes_df.unionByName(
                deletes_df.withColumn("is_removed", F.lit(True)),
                allowMissingColumns=True,
            )
        changes_dir = builds[-1] / "changes"
        _write_atomically(
            _make_change_table(table),
            changes_df,
            changes_dir / f"change={changes_dir.count('change=*')}",
        )
        self.ensure(table)

    def _sources(self, table: Table) -> tuple[list[Folder], Folder | None]:
        """Return the table's base data directories and its changes directory, if it has any changes."""
        if table.append_only:
            folders = (self.root / table.name, self._history_folder(table))
            return [folder for folder in folders if folder and folder.exists()], None
        if not (builds := _list_builds(self.root / table.name)):
            return [], None
        changes_dir = builds[-1] / "changes"
        return [builds[-1] / "rows"], (
            changes_dir if changes_dir.count("change=*") else None
        )

    def _read(self, table: Table, dates: list[str] | None) -> DataFrame:
        def scan(folder: Folder, schema: str, parent_glob: str) -> DataFrame:
            reader = self.spark.read.schema(schema)
            if dates is None or folder == self._history_folder(table):
                return reader.parquet(folder.path)
            pattern = f"{parent_glob}{table.partition_by}={{{','.join(dates)}}}"
            if not folder.count(pattern):
                return reader.parquet()
            return reader.option("basePath", folder.path).parquet(
                (folder / pattern).path
            )

        base_dirs, changes_dir = self._sources(table)
        parent_glob = "append_id=*/" if table.append_only else ""
        scans = {
            f"stored_{index}": scan(folder, table.schema, parent_glob)
            for index, folder in enumerate(base_dirs)
        }
        sql = _build_select_sql(
            table, [f"{{{name}}}" for name in scans], changes_dir and "{changes}"
        )
        if changes_dir:
            changes_df = scan(
                changes_dir,
                f"{_make_change_table(table).schema}, change int",
                "change=*/",
            )
            base_df = scans["stored_0"].select(table.columns)
            changed_keys_df = changes_df.select(*table.key)
            # Prefilter so that only base rows that may match a changed key are shuffled for the join.
            df = self.spark.sql(
                sql, stored_0=prefilter(base_df, changed_keys_df), changes=changes_df
            )
            df = df.union(prefilter(base_df, changed_keys_df, "left_anti"))
        else:
            df = self.spark.sql(sql, **scans)
        return (
            df
            if dates is None
            else df.filter(_date_filter_sql(table.partition_by, dates))
        )

    def _empty(self, table: Table) -> DataFrame:
        return self.spark.sql(_build_select_sql(table, [], None))

    def _history_folder(self, table: Table) -> Folder | None:
        folder = self._history and table.append_only and self._history.location(table)
        return folder.qualified() if folder and folder.exists() else None


def new_append_id() -> str:
    return f"run-{uuid.uuid4().hex}"


def _drop_temporary_database(spark: SparkSession, database: str) -> None:
    """Drop the database so that a persistent metastore keeps no entries for deleted directories."""
    if SparkSession.getActiveSession() is not None:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")


def _list_builds(folder: Folder) -> list[Folder]:
    return [rows_dir.parent for rows_dir in folder.glob("build-*/rows")]


def _make_change_table(table: Table) -> Table:
    return Table(
        table.name,
        f"{table.schema}, is_removed boolean",
        table.partition_by,
        key=table.key,
    )


def _build_select_sql(
    table: Table, base_relations: list[str], changes_relation: str | None
) -> str:
    """Build a query that unions ``base_relations`` and applies the latest change per key from ``changes_relation``."""
    if not base_relations:
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in table.types.items())} LIMIT 0"
    select_prefix = f"SELECT {', '.join(f'CAST({name} AS {dtype}) AS {name}' for name, dtype in table.types.items())} FROM"
    base_sql = " UNION ALL ".join(
        f"{select_prefix} {relation} AS old" for relation in base_relations
    )
    if not changes_relation:
        return base_sql
    join_condition = " AND ".join(
        f"old.{column} <=> new.{column}" for column in table.key
    )
    rank_expr = (
        f"rank() OVER (PARTITION BY {', '.join(table.key)} ORDER BY change DESC)"
    )
    latest_sql = f"{select_prefix} (SELECT *, {rank_expr} AS age FROM {changes_relation}) WHERE age = 1 AND NOT is_removed"
    return f"{base_sql} LEFT ANTI JOIN {changes_relation} AS new ON {join_condition} UNION ALL {latest_sql}"


def _date_filter_sql(column: str, dates: list[str]) -> str:
    literals = ", ".join(f"DATE'{date}'" for date in dates if date != _NULL_PARTITION)
    in_predicate = f"{column} IN ({literals})" if literals else "false"
    return (
        f"{in_predicate} OR {column} IS NULL"
        if _NULL_PARTITION in dates
        else in_predicate
    )


def _parquet_relation_sql(folder: Folder) -> str:
    return "parquet.`" + folder.path.replace("`", "``") + "`"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _write_schema_file(table: Table, folder: Folder) -> None:
    """Write an empty Parquet file so that a view over the directory can infer the schema."""
    empty_df = folder.spark.sql(_build_select_sql(table, [], None))
    if table.partition_by:
        empty_df = empty_df.drop(table.partition_by)
        folder = folder / f"{table.partition_by}=1970-01-01"
    empty_df.write.mode("append").parquet(folder.path)


def _write_atomically(
    table: Table,
    df: DataFrame,
    target: Folder,
    keep_empty: bool = False,
    last_step: Transform | None = None,
) -> int:
    """Atomically write ``df`` to the new directory ``target`` and return the row count.

    If there are no rows, ``target`` is only created when ``keep_empty`` is set.
    """
    if table.partition_by:
        # Rebalance to one file per small date partition and several per large one. Sort by key for row group skipping.
        df = df.hint("rebalance", table.partition_by).sortWithinPartitions(
            table.partition_by, *table.key
        )
    observation = Observation()
    staging_dir = OwnedFolder.create_in(target.parent, "_draft")
    observed_df = (last_step(df) if last_step else df).observe(
        observation, F.count("*").alias("rows")
    )
    typed_df = observed_df.select(
        *(F.col(name).cast(dtype) for name, dtype in table.types.items())
    )
    try:
        typed_df.write.mode("append").parquet(
            staging_dir.path, partitionBy=table.partition_by
        )
        row_count = observation.get["rows"]
        if not row_count and keep_empty and table.partition_by:
            _write_schema_file(table, staging_dir)
        if row_count or keep_empty:
            staging_dir.move_to(target)
    finally:
        staging_dir.remove()
    log.info("%s: wrote %d rows", table.name, row_count)
    return row_count
