"""Registry of named queries. Each takes a SparkSession and an input folder and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duetlens.jobs import queries as jobs
from duetlens.plans.catalog import queries as catalog
from duetlens.plans.ingest import queries as ingest
from duetlens.plans.learning import queries as learning
from duetlens.plans.models import queries as models
from duetlens.plans.quality import queries as quality
from duetlens.plans.reports import queries as reports
from duetlens.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (jobs, models, catalog, ingest, quality, reports, learning, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
