"""Exactly-once delivery of micro-batches into a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabulary.functions.documents import allow_duplicate_json_keys
from tabulary.sources.store import Transaction, TableStore


def write_stream_to_store(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` in one store transaction per micro-batch.

    The batch ID is committed atomically with the data, so a batch that Spark replays after a
    restart is not written twice. Spark's checkpoint is kept inside the store so that the two stay
    in sync.
    """
    progress_key = f"stream:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_store = TableStore(batch_df.sparkSession, store.path)
        snapshot = target_store.snapshot()
        if batch_id <= snapshot.marks.get(progress_key, -1):
            # Stateful operators must still process a replayed batch to update their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with target_store.commit(based_on=snapshot) as txn:
            write_batch(txn, batch_df)
            txn.marks[progress_key] = batch_id

    # Set this first, because a query copies the session config when it starts.
    allow_duplicate_json_keys(stream_df.sparkSession)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.path}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
