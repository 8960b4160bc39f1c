"""Replay stored tables through a streaming job to test it before deployment."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from duetlens.sources.inputs import Inputs
from duetlens.sources.scratch import create_scratch_folder
from duetlens.sources.warehouse import Warehouse
from duetlens.tables import Table

Result = TypeVar("Result")


class Replay:
    """Replay stored tables in batches into a temporary ``landing`` folder that feeds a ``warehouse``.

    Every row is delivered unchanged. Rows with the same value of their table's ``batch_keys`` expression
    land in the same batch. Keys are hash-partitioned across batches, so they arrive out of order.
    """

    def __init__(
        self, source: Inputs, batch_keys: Mapping[Table, Column], num_batches: int = 3
    ) -> None:
        if num_batches < 1:
            raise ValueError("at least one delivery is needed")
        self._folder = create_scratch_folder(source.spark, "replay")
        self._tables = list(batch_keys)
        self._deliveries = num_batches
        self.landing = Inputs(source.spark, (self._folder / "landing").path)
        self.warehouse = Warehouse.temporary(source.spark, history=self.landing)

        for table, batch_key in batch_keys.items():
            batched_df = source.read(table).withColumn(
                "delivery", F.pmod(F.xxhash64(batch_key), F.lit(num_batches))
            )
            batched_df.write.partitionBy("delivery").parquet(
                (self._folder / table.name).path
            )
            self.landing.location(table).create()

    def run(self, stream_job: Callable[..., Result], *args: object) -> Result:
        """Resume ``stream_job(warehouse, *args)`` after each batch lands and return its last result."""
        for batch_no in range(self._deliveries):
            for table in self._tables:
                batch_folder = self._folder / table.name / f"delivery={batch_no}"
                if batch_folder.exists():
                    batch_folder.move_to(
                        self.landing.location(table) / batch_folder.name
                    )
            result = stream_job(self.warehouse, *args)
        return result
