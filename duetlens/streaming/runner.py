"""Shared streaming query runner with checkpointing and replayable micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from duetlens.sources.warehouse import Warehouse


def consume(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    handler: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch, blocking until all available data is processed.

    Progress is checkpointed in the warehouse under ``checkpoint_name``. An interrupted batch is replayed with
    the same rows and batch ID, so ``handler`` must be idempotent.
    """

    def handle_batch(batch_df: DataFrame, batch_no: int) -> None:
        # A new checkpoint resets batch numbers but also changes the query ID, so the combination stays unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"stream-{query_id}-{batch_no}")

    (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option(
            "checkpointLocation", (warehouse.root / "progress" / checkpoint_name).path
        )
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
