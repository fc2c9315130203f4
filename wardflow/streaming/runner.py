"""Write streams to warehouse tables with exactly-once semantics.

Checkpoints are stored in the target alongside the tables, and each table records its last committed
batch. On restart, a stream replays the unfinished batch, and tables that already committed it skip it.

These streams have no watermark, because revisions can arrive years late and must still be processed.
State therefore grows with the number of keys, and is stored off-heap in RocksDB.
"""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.manifest import Batch
from wardflow.sources.scratch import materialize, scratch_scope
from wardflow.sources.warehouse import Warehouse

# Number of batches to retain a superseded table version, so that in-flight reads can finish.
RETAINED_BATCHES = 20

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, Warehouse, Batch], None],
    every: str | None = None,
    *,
    store_batches: bool = True,
) -> None:
    """Update the table ``name`` by calling ``batch_handler`` on each micro-batch of new or changed rows.

    By default, process all available input and return. If ``every`` is a trigger interval, such as
    ``"5 minutes"``, keep polling for input until the application is stopped.

    ``store_batches`` materializes each batch so it is computed exactly once, as stateful operators require.
    The batch is read back in the caller's session, because the stream's session disables adaptive query
    execution and therefore skew handling. Disable ``store_batches`` only for a stateless stream whose
    ``batch_handler`` reads the batch once.
    """
    spark = warehouse.spark
    # Use a separate Warehouse instance so the stream only cleans up folders that it wrote.
    warehouse = warehouse.for_target(warehouse.target)
    cleanup_queue = deque()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(
                materialize(batch_df, spark) if store_batches else batch_df,
                warehouse,
                Batch(name, batch_id),
            )
        cleanup_queue.append(warehouse.release_superseded())
        if len(cleanup_queue) > RETAINED_BATCHES:
            for folder in cleanup_queue.popleft():
                folder.remove()

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.folder}/_streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with _use_default_settings(spark, _STATE_STORE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.exists(name):
        # No input has arrived yet, so create the tables from an empty batch.
        batch_handler(
            spark.createDataFrame([], stream_df.schema), warehouse, Batch(name, -1)
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``row_id``. Select only the required columns before calling this.

    Streaming deduplication has no map-side partial aggregation, so all duplicates of a row would go to
    one task. To limit skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["row_id"].to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        ["row_id"]
    )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, so a stream can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
