"""Run a streaming query until all available data is processed."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.files import Location
from smeltery.operators.joins import lookup_join
from smeltery.operators.merge_rules import RunningAggregate
from smeltery.tables import Batch, KeyedTable
from smeltery.tables.append import DELIVERY

BatchHandler = Callable[[DataFrame, Batch], None]

# PySpark starts its callback server on the first `foreachBatch`, which is not thread-safe.
_SETUP_LOCK = threading.Lock()


def run_available_now(
    source: DataFrame, checkpoint: Location, handler: BatchHandler
) -> None:
    """Call `handler` on each micro-batch of the data that arrived since the last checkpoint.

    The last batch is replayed after a failure, so `handler` must write idempotently. Any exception
    it raises stops the stream and propagates to the caller unchanged. If the source has a
    `DELIVERY` column, rows redelivered by a table rewrite are skipped.
    """
    if DELIVERY in source.columns:
        handler = _skip_rewritten_rows(handler, checkpoint / "deliveries")
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Batch IDs restart with a new checkpoint, so qualify them with its stream ID.
            stream_id = json.loads((checkpoint / "metadata").read_text())["id"]
            handler(batch_df, Batch(stream_id, batch_id))
        except Exception as error:
            errors.append(error)
            raise

    with _SETUP_LOCK:
        writer = source.writeStream.foreachBatch(process_batch)
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint.path)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        if query.isActive:
            query.stop()


def _skip_rewritten_rows(handler: BatchHandler, state_dir: Location) -> BatchHandler:
    """Wrap `handler` to track each append's first batch and skip its rewritten rows afterwards."""
    state_table = KeyedTable(
        state_dir, RunningAggregate(["_append"], {"_first_batch": F.min})
    )

    def handle_new_rows(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = batch_df.withColumn("_append", F.col(DELIVERY).dropFields("rewrite"))
        appends_df = batch_df.select(
            "_append", F.lit(batch.number).alias("_first_batch")
        )
        processed_df = (
            state_table.create(appends_df.schema)
            .read()
            .filter(F.col("_first_batch") < batch.number)
        )
        is_rewritten = F.col(DELIVERY)["rewrite"]
        unprocessed_df = lookup_join(
            batch_df.filter(is_rewritten), processed_df, ["_append"], "left_anti"
        )
        handler(
            batch_df.filter(~is_rewritten)
            .union(unprocessed_df)
            .drop(DELIVERY, "_append"),
            batch,
        )
        state_table.merge(appends_df, batch)

    return handle_new_rows
