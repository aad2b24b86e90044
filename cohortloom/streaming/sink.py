"""An exactly-once streaming sink for a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cohortloom.runtime.scratch import scratch_step
from cohortloom.sources.store import TableStore, Transaction


def create_store_writer(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Create a writer that runs ``process_batch`` in one transaction per micro-batch. The caller sets the trigger.

    The batch id is committed with the batch's changes, so writes are idempotent when Spark replays the last batch
    after a restart. The streaming checkpoint is kept in the store's folder.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(name, -1):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_step(store.spark), store.transaction() as txn:
            process_batch(batch, txn)
            txn.marks[name] = batch_id

    return stream.writeStream.option(
        "checkpointLocation", f"{store.folder}/_streams/{name}"
    ).foreachBatch(commit_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
