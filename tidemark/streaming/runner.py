"""Run streaming queries that write to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.warehouse import Warehouse, WriteOperation

# Without a watermark, state grows with the data, so use RocksDB to keep it on disk and off the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Pass all data that has arrived since the last run to ``process_batch`` in micro-batches, then stop.

    The checkpoint is stored inside the warehouse so that it always stays with the tables. Delivery is
    at-least-once: the last micro-batch may be replayed after an interruption.
    """
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", warehouse.folder.resolve(f"_streams/{name}"))
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _with_default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_exactly_once(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    build_write: Callable[[DataFrame], WriteOperation],
    mode: str = "append",
) -> None:
    """Commit each micro-batch's write atomically with its batch ID, so that replayed batches are skipped."""
    bookmark_key = f"{name}:last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.bookmark(bookmark_key)
        if last_batch_id is None or batch_id > last_batch_id:
            warehouse.commit(build_write(batch_df), bookmarks={bookmark_key: batch_id})
        else:
            # A stateful query commits its state only if the batch is evaluated, so write it to the noop sink.
            batch_df.write.format("noop").mode("append").save()

    run_available_now(stream_df, warehouse, name, commit_batch, mode)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the user has not set. A streaming query copies the session config on start."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
