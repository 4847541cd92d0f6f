"""Process a stream in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from candlewick.sources.folder import Folder
from candlewick.sources.scratch import short_lived_scratch
from candlewick.sources.warehouse import Warehouse


def process_available_batches(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
) -> None:
    """Call ``handler`` with each available micro-batch and its ID, then return.

    Progress is checkpointed in the warehouse under ``name``. After a restart, the last micro-batch
    may be replayed with the same ID, so ``handler`` must be idempotent.
    """
    checkpoint = Folder(warehouse.spark, f"{warehouse.root}/checkpoints/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at zero for a new checkpoint, so they aren't unique on their own.
        stream_id = checkpoint.read_note("metadata")["id"]
        with short_lived_scratch():
            handler(batch_df, f"{stream_id[:8]}-{batch_id}")

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
