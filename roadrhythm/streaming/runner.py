"""Run a streaming query with exactly-once micro-batch writes to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from roadrhythm import filesystem
from roadrhythm.sinks.store import Store

# Key in `Store.notes` for the ID of the last committed micro-batch.
LAST_BATCH_KEY = "last_batch"


def run_stream(
    source: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    poll_seconds: int | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch in a transaction that also records the batch ID.

    Committed batches that Spark replays after a restart are detected by ID and skipped. Returns
    once the available input is processed, or keeps polling for more if ``poll_seconds`` is set.
    """
    # Keep the checkpoint with the output tables, because neither is valid without the other.
    checkpoint_dir = f"{store.path}/_progress"
    if LAST_BATCH_KEY in store.notes and not filesystem.exists(
        store.spark, checkpoint_dir
    ):
        raise RuntimeError(
            f"{checkpoint_dir} is gone, so the input already counted cannot be told apart"
        )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get(LAST_BATCH_KEY, -1):
            with store.transaction():
                process_batch(batch)
                store.notes[LAST_BATCH_KEY] = batch_id

    writer = source.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", checkpoint_dir
    )
    if poll_seconds:
        query = writer.trigger(processingTime=f"{poll_seconds} seconds").start()
    else:
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
