"""SparkSession factories for the CLI and local development.

The library runs on any session the caller provides and makes no lasting changes to its configuration.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing local files on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Keep all cores busy on small shuffles, especially when writing many date partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The reports share most of their stages, so cache the generated code across queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("duetlens")
    return builder.config(
        map={**_LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    ).getOrCreate()


def get_spark_submit_session() -> SparkSession:
    """Return the session configured by ``spark-submit`` and the cluster defaults."""
    return SparkSession.builder.appName("duetlens").getOrCreate()
