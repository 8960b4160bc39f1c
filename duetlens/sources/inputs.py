"""Readers for the input folder, which holds one Parquet file or directory per table, named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duetlens import tables
from duetlens.sources.file_stream import stream_folder
from duetlens.sources.folders import Folder
from duetlens.tables import Table


@dataclass(frozen=True)
class Inputs:
    """Reads the catalog, raw API responses and history tables with their fixed schemas.

    Files are listed again on every access, so a long-running job picks up catalog changes.
    """

    spark: SparkSession
    data_dir: str

    def location(self, table: Table) -> Folder:
        return Folder(self.spark, str(self.data_dir)) / f"{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return (
            self.spark.read.schema(table.schema)
            .parquet(self.location(table).path)
            .select(table.columns)
        )

    def stream(self, table: Table, max_files: int | None = None) -> DataFrame:
        """Read the table as a stream, picking up files as they arrive."""
        return stream_folder(self.location(table), table.schema, max_files).select(
            table.columns
        )

    @property
    def labels(self) -> DataFrame:
        return self.read(tables.MEDIA_LABELS)

    @property
    def pairings(self) -> DataFrame:
        return self.read(tables.PAIRINGS)

    @property
    def publications(self) -> DataFrame:
        return self.read(tables.VIDEO_PUBLICATIONS)

    @property
    def announcements(self) -> DataFrame:
        return self.read(tables.RELEASE_ANNOUNCEMENTS)

    @property
    def catalog_documents(self) -> DataFrame:
        return self.read(tables.CATALOG_DOCUMENTS)

    @property
    def records(self) -> DataFrame:
        return self.read(tables.ENGAGEMENT_RECORDS)

    @property
    def responses(self) -> DataFrame:
        return self.read(tables.STATISTICS_RESPONSES)

    @property
    def attempts(self) -> DataFrame:
        return self.read(tables.INTEREST_ATTEMPTS)

    @property
    def points(self) -> DataFrame:
        return self.read(tables.INTEREST_POINTS)

    @property
    def engagement(self) -> DataFrame:
        return self.read(tables.BRONZE_ENGAGEMENT)

    @property
    def interest(self) -> DataFrame:
        return self.read(tables.BRONZE_SEARCH_INTEREST)
