"""Structured Streaming file source for a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from duetlens.sources.folders import Folder


def stream_folder(
    folder: Folder, schema: StructType | str, max_files: int | None = None
) -> DataFrame:
    """Stream the folder's Parquet files, reading at most ``max_files`` per micro-batch.

    Files must appear atomically and be immutable. A missing folder is created so that a feed with no data yet
    does not block the others. If the path is a single file, only that file is streamed.
    """
    # The default maxFileAge would skip late-arriving files that are over a week older than the newest file.
    reader = folder.spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if folder.is_file():
        # Spark only streams directories and glob patterns, so use a glob that matches just this file.
        return reader.parquet(
            f"{folder.path.removesuffix(folder.name)}{{{folder.name}}}"
        )
    folder.create()
    return reader.parquet(folder.path)
