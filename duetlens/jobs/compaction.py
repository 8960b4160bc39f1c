"""Compact bronze tables, which accumulate a full day of duplicates with every rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duetlens.plans.models import silver
from duetlens.plans.models.silver import SilverModel
from duetlens.sources.inputs import Inputs


def compact_bronze(
    bronze_df: DataFrame, target_dir: str, model: SilverModel = silver.ENGAGEMENT
) -> DataFrame:
    """Deduplicate bronze with the silver ``model``, write it to a new folder, and report the rows removed per day.

    The source is not modified, and the write fails if the table already exists in ``target_dir``. The output can
    be attached as a warehouse's history, and produces the same silver and gold as the original.
    """
    target = Inputs(bronze_df.sparkSession, target_dir)
    table = model.source
    deduplicated_df = model.latest(bronze_df).hint("rebalance", "snapshot_date")
    deduplicated_df.write.partitionBy("snapshot_date").parquet(
        target.location(table).path
    )
    return silver.build_compaction_report(
        bronze_df.select(table.columns), target.read(table)
    )
