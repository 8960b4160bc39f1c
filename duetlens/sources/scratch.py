"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from duetlens.operators.partitions import get_shuffle_partitions
from duetlens.sources.folders import Folder, OwnedFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty temporary folder that is deleted when the application exits."""
    folder = OwnedFolder.create_in(_get_shared_root(spark), purpose)
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, to avoid recomputing them in each branch of a plan."""
    spark = rows.sparkSession
    return _write_and_read(rows, create_scratch_folder(spark, "rows") / "data")


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the ``with`` block, optionally reading them in another session."""
    folder = OwnedFolder.create_in(
        _get_shared_root(spark or rows.sparkSession), "stage"
    )
    try:
        yield _write_and_read(rows, folder / "data")
    finally:
        folder.remove()


@contextmanager
def staged_in_buckets(rows: DataFrame, key: str, database: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as a table in ``database``, bucketed by ``key`` so that per-key operations avoid a shuffle.

    The table is dropped on exit. Input already repartitioned by ``key`` produces one file per bucket.
    """
    spark = rows.sparkSession
    table = f"`{database}`.stage_{uuid.uuid4().hex}"
    folder = OwnedFolder.create_in(_get_shared_root(spark), "stage")
    try:
        writer = rows.write.bucketBy(get_shuffle_partitions(spark), key)
        writer.saveAsTable(
            table,
            "parquet",
            path=(folder / "data").qualified().path,
            compression="zstd",
        )
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup when each query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _write_and_read(rows: DataFrame, target: Folder) -> DataFrame:
    rows.write.parquet(target.path, compression="zstd")
    return target.spark.read.schema(rows.schema).parquet(target.path)


def _get_shared_root(spark: SparkSession) -> Folder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return Folder(spark, root) / "duetlens"
