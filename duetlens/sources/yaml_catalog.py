"""Reader for a catalog stored as a single YAML file."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_yaml_catalog(
    spark: SparkSession, path: str, video_field: str = "video_ids"
) -> DataFrame:
    """Read a UTF-8 YAML file as document 0 of ``catalog_documents``, with its modification time as ``saved_at``.

    ``video_field`` is the YAML key that lists a pairing's videos. If the file is malformed or no entry has that
    key, the body is null and the document is reported as unreadable, since it would yield nothing to poll.
    Requires PyYAML on the executors.
    """

    def convert_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import yaml

        def yaml_to_json(text: str) -> str | None:
            try:
                catalog = yaml.safe_load(text)
                if catalog["pairings"] and not any(
                    video_field in entry for entry in catalog["pairings"]
                ):
                    return None
                catalog["pairings"] = [
                    {**entry, "video_ids": entry.get(video_field)}
                    for entry in catalog["pairings"]
                ]
                return json.dumps(catalog, default=str)
            except (yaml.YAMLError, KeyError, TypeError, ValueError):
                return None

        for batch in batches:
            yield batch.assign(body=batch["body"].map(yaml_to_json))

    mtime_micros = F.unix_micros("_metadata.file_modification_time")
    return (
        spark.read.text(str(path), wholetext=True)
        .select(mtime_micros.alias("saved"), F.col("value").alias("body"))
        .mapInPandas(convert_batches, "saved bigint, body string")
        .select(
            F.lit(0).cast("bigint").alias("document_id"),
            F.timestamp_micros("saved").alias("saved_at"),
            "body",
        )
    )
