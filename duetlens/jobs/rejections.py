"""Log of the records rejected by jobs. Stored as a table because the volume can be large."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def to_rejections(
    df: DataFrame, unit: Column | str, item: Column | str, reason: Column
) -> DataFrame:
    """Convert rows to the rejections schema: ``unit`` is the run, load or document, and ``item`` its rejected part."""
    rejections_df = df.select(unit, item, reason).toDF("unit", "item", "reason")
    return rejections_df.select(
        *(F.col(name).cast("string") for name in rejections_df.columns)
    )


def write_rejections(
    warehouse: Warehouse,
    job_name: str,
    rejections_df: DataFrame,
    append_id: str | None = None,
) -> int:
    """Append rows to the rejections table, log a warning if there are any, and return the row count."""
    count = warehouse.append(
        tables.REJECTIONS, rejections_df.withColumn("job", F.lit(job_name)), append_id
    )
    if count:
        log.warning(
            "%s: %d rejections, listed in %s",
            job_name,
            count,
            warehouse.qualify(tables.REJECTIONS.name),
        )
    return count
