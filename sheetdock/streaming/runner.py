"""Start streaming queries that merge micro-batches into warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetdock.scratch import materialize, scratch_scope
from sheetdock.warehouse import Warehouse


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    merge: Callable[[DataFrame], None],
    interval: str | None = None,
    batch_id_column: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``merge``, every ``interval`` or, if unset, until caught up.

    The checkpoint is stored under ``name`` next to the warehouse's tables, so a restarted query
    resumes where it stopped. Each batch is materialized as a table in the warehouse's session, so
    it can be read repeatedly without recomputation. If ``batch_id_column`` is set, the batch ID is
    added as a column with that name.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            df = materialize(batch_df, into=warehouse.spark)
            merge(
                df.withColumn(batch_id_column, F.lit(batch_id))
                if batch_id_column
                else df
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.queryName(f"{warehouse.name}_{name}")
        .option(
            "checkpointLocation", f"{warehouse.root}/{warehouse.name}_streams/{name}"
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
