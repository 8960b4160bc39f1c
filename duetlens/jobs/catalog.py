"""Load catalog files and merge them into the stored pairings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duetlens import tables
from duetlens.jobs import rejections
from duetlens.plans.catalog import documents
from duetlens.sources.inputs import Inputs
from duetlens.sources.scratch import staged
from duetlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CatalogReport:
    """Counts of rows written per table and of entries added to the ``rejections`` log."""

    rows_written: dict[str, int]
    rejection_count: int


def load_catalog(warehouse: Warehouse, documents_df: DataFrame) -> CatalogReport:
    """Write catalog labels and pairings to typed tables with their list positions, rejecting unreadable files."""
    with staged(documents.decode(documents_df)) as decoded_df:
        entries_by_table = {
            tables.CATALOG_FILE_LABELS: documents.extract_label_entries(decoded_df),
            tables.CATALOG_FILE_PAIRINGS: documents.extract_pairing_entries(decoded_df),
        }
        rows_written = {
            table.name: warehouse.replace(table, df)
            for table, df in entries_by_table.items()
        }
        return CatalogReport(
            rows_written,
            rejections.write_rejections(
                warehouse, "load_catalog", _get_unreadable_rejections(decoded_df)
            ),
        )


def merge_catalog(
    warehouse: Warehouse, pairings_df: DataFrame, documents_df: DataFrame
) -> CatalogReport:
    """Apply catalog edits and write the merged pairings, rejecting unreadable files and edits with no pairing ID."""
    with staged(documents.decode(documents_df)) as decoded_df:
        rows_written = warehouse.replace(
            tables.MERGED_PAIRINGS, documents.apply_edits(pairings_df, decoded_df)
        )
        missing_id_df = documents.extract_pairing_entries(decoded_df).filter(
            F.col("pairing_id").isNull()
        )
        rejections_df = _get_unreadable_rejections(decoded_df).unionByName(
            rejections.to_rejections(
                missing_id_df, "document_id", "entry_position", F.lit("no_pairing_id")
            )
        )
        rejection_count = rejections.write_rejections(
            warehouse, "merge_catalog", rejections_df
        )
        return CatalogReport(
            {tables.MERGED_PAIRINGS.name: rows_written}, rejection_count
        )


def import_catalog(document_df: DataFrame, target: Inputs) -> None:
    """Create an input folder's label and pairing tables from one catalog file. The tables must not exist yet."""
    with staged(documents.decode(document_df)) as decoded_df:
        if (
            decoded_df.count() != 1
            or not _get_unreadable_rejections(decoded_df).isEmpty()
        ):
            raise ValueError(
                "expected one readable catalog file that lists videos under the chosen key"
            )
        pairings_df = documents.extract_pairing_entries(decoded_df).withColumnRenamed(
            "entry_position", "catalog_position"
        )
        for table, df in (
            (tables.MEDIA_LABELS, documents.extract_label_entries(decoded_df)),
            (tables.PAIRINGS, pairings_df),
        ):
            df.to(StructType.fromDDL(table.schema)).write.parquet(
                target.location(table).path
            )


def _get_unreadable_rejections(decoded_df: DataFrame) -> DataFrame:
    unreadable_df = decoded_df.filter(F.col("pairings").isNull())
    return rejections.to_rejections(
        unreadable_df, "document_id", F.lit(None), F.lit("unreadable_document")
    )
