"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from duetlens.sources.folders import Folder
from duetlens.sources.warehouse import Warehouse
from duetlens.tables import Table

# Disable automatic broadcast joins so that Spark plans as it would for large inputs.
NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema: Table | str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in getattr(schema, "schema", schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), getattr(schema, "schema", schema)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples. Timestamps are returned in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def list_data_files(folder: Path) -> set[Path]:
    return {path.relative_to(folder) for path in folder.rglob("part-*")}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_during_swap(renamed: bool = True) -> Iterator[None]:
    """Simulate a write failure just after the staging folder is renamed into place, before any view is updated.

    With ``renamed=False``, fail just before the rename instead.
    """
    original = Folder.move_to

    def inject_failure(staging: Folder, target: Folder) -> None:
        if renamed:
            original(staging, target)
        raise RuntimeError("stopped on purpose")

    with patch.object(Folder, "move_to", inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def count_listed_files(spark: SparkSession) -> int:
    """Return the cumulative number of data files Spark has discovered while listing input folders."""
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED().getCount()
    )


def count_shuffled_rows(spark: SparkSession) -> int:
    """Return the cumulative number of shuffle records written by tasks in a local session."""
    executor = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor.METRIC_SHUFFLE_RECORDS_WRITTEN().getCount()


def corrupt_parquet_data(path: Path) -> None:
    """Overwrite a Parquet file's row data but not its footer, so that a scan fails unless it skips the data."""
    content = path.read_bytes()
    footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4] + b"\xff" * (footer_start - 4) + content[footer_start:]
    )


@contextmanager
def stop_after(method: str) -> Iterator[None]:
    """Simulate a job failure just after the first successful call to the given warehouse method."""
    original = getattr(Warehouse, method)

    def inject_failure(*args, **kwargs) -> None:
        original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with patch.object(Warehouse, method, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def day(number: int) -> date:
    """Return the given day of July 2026, rolling over into later months if needed."""
    return date(2026, 7, 1) + timedelta(days=number - 1)


def make_timestamp(number: int, hour: float = 1) -> datetime:
    return datetime(2026, 7, 1, tzinfo=UTC) + timedelta(days=number - 1, hours=hour)


def make_snapshot(
    number,
    pairing_id,
    video_id,
    views,
    likes=0,
    comments=0,
    label="la",
    genre="GL",
    at=None,
) -> tuple:
    """Build a bronze engagement row. The ingestion time defaults to 01:00 UTC on the snapshot date."""
    return (
        day(number),
        pairing_id,
        label,
        genre,
        video_id,
        views,
        likes,
        comments,
        at or make_timestamp(number),
    )


def score(number, pairing_id, interest_score, keyword="kw", at=None) -> tuple:
    """Build a bronze search interest row for the home market (TH)."""
    return (
        day(number),
        pairing_id,
        "la",
        "GL",
        keyword,
        "TH",
        interest_score,
        at or make_timestamp(number),
    )


def make_catalog_entry(
    position,
    pairing_id,
    video_ids=(),
    keyword=None,
    label="la",
    genre="GL",
    artists=("ฟ้า", "ดาว"),
) -> tuple:
    """Build a pairing catalog row."""
    return (position, pairing_id, label, genre, *artists, keyword, None, video_ids)


def make_response(
    run_id, number, pairing_id, views_by_video: Mapping[str, int], status=200, at=None
) -> tuple:
    """Build a raw statistics response row with a view count per video."""
    items = [
        {"id": video_id, "statistics": {"viewCount": str(count)}}
        for video_id, count in views_by_video.items()
    ]
    return (
        run_id,
        day(number),
        pairing_id,
        0,
        status,
        json.dumps({"items": items}),
        at or make_timestamp(number),
    )
