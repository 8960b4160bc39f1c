"""Build silver and the star schema from bronze."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.functions.statistics import null_to_zero
from duetlens.plans.catalog import dimensions, releases
from duetlens.plans.models import gains, gold, interest, silver, timelines
from duetlens.plans.models.silver import SilverModel
from duetlens.plans.reports import estimates
from duetlens.sources.inputs import Inputs
from duetlens.sources.warehouse import Warehouse
from duetlens.tables import BRONZE_ENGAGEMENT, BRONZE_SEARCH_INTEREST, Table


@dataclass(frozen=True)
class GoldReport:
    """Counts of gold rows written, source silver rows, and silver rows with a null video ID."""

    rows: int
    snapshots: int
    snapshots_without_video: int


def publish_silver(warehouse: Warehouse, model: SilverModel) -> str:
    """Publish the model as a view over bronze and return its name. Any writer's appends are visible immediately."""
    warehouse.publish_view(model.name, model.view_sql(warehouse.ensure(model.source)))
    return warehouse.qualify(model.name)


def rebuild_gold(warehouse: Warehouse) -> GoldReport:
    """Publish silver and fully rebuild the engagement fact table, counting silver rows in the same pass."""
    publish_silver(warehouse, silver.ENGAGEMENT)
    metrics = {
        "snapshots": F.count("*"),
        "snapshots_without_video": F.count_if(F.col("video_id").isNull()),
    }
    snapshots_df = silver.ENGAGEMENT.latest(warehouse.read(BRONZE_ENGAGEMENT))
    totals_df = gold.aggregate_snapshots(
        snapshots_df, *(metric.alias(name) for name, metric in metrics.items())
    )
    observation = Observation()
    metric_sums = [null_to_zero(F.sum(name)).alias(name) for name in metrics]
    fact_df = gold.with_deltas(totals_df)
    rows_written = warehouse.replace(
        tables.FACT_CONTENT_ENGAGEMENT,
        fact_df,
        lambda df: df.observe(observation, *metric_sums),
    )
    return GoldReport(rows_written, **observation.get)


# Builders for the remaining derived tables. They read the bronze tables and the catalog in the input folder.
DERIVED_TABLES: dict[Table, Callable[[Warehouse, Inputs], DataFrame]] = {
    tables.FACT_SEARCH_INTEREST: lambda warehouse, _: interest.build_search_interest(
        warehouse.read(BRONZE_SEARCH_INTEREST)
    ),
    tables.DIM_LABEL: lambda _, catalog: dimensions.build_label_dimension(
        catalog.labels, catalog.pairings
    ),
    tables.DIM_PAIRING: lambda _, catalog: dimensions.build_pairing_dimension(
        catalog.pairings, catalog.labels
    ),
    tables.DIM_VIDEO: lambda warehouse, catalog: releases.build_video_dimension(
        catalog.publications,
        catalog.pairings,
        gains.compute_video_gains(warehouse.read(BRONZE_ENGAGEMENT)),
    ),
    tables.BRIDGE_PAIRING_VIDEO: lambda _, catalog: dimensions.build_video_bridge(
        catalog.pairings
    ),
    tables.DIM_CALENDAR: lambda warehouse, _: timelines.build_calendar(
        warehouse.read(BRONZE_ENGAGEMENT), warehouse.read(BRONZE_SEARCH_INTEREST)
    ),
    tables.PAIRING_HISTORY: lambda warehouse, _: timelines.build_pairing_history(
        warehouse.read(BRONZE_ENGAGEMENT)
    ),
    tables.VIDEO_SKETCHES: lambda warehouse, _: estimates.build_daily_video_sketches(
        warehouse.read(BRONZE_ENGAGEMENT)
    ),
}


def rebuild(
    warehouse: Warehouse, catalog: Inputs, targets: Iterable[Table]
) -> dict[str, int]:
    """Fully rebuild the selected :data:`DERIVED_TABLES` and return the number of rows written to each."""
    return {
        table.name: warehouse.replace(table, DERIVED_TABLES[table](warehouse, catalog))
        for table in targets
    }


def rebuild_all(warehouse: Warehouse, catalog: Inputs) -> dict[str, int]:
    """Publish both silver views, rebuild every derived table, and return the number of rows written to each.

    The video dimension is skipped if the catalog has no video publications table.
    """
    publish_silver(warehouse, silver.INTEREST)
    rows_written = {tables.FACT_CONTENT_ENGAGEMENT.name: rebuild_gold(warehouse).rows}
    has_publications = catalog.location(tables.VIDEO_PUBLICATIONS).exists()
    return rows_written | rebuild(
        warehouse,
        catalog,
        (t for t in DERIVED_TABLES if has_publications or t != tables.DIM_VIDEO),
    )
