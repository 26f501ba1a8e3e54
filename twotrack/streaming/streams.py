"""Sources and sinks shared by the streaming jobs."""

from collections.abc import Callable
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from twotrack.runtime import session_settings
from twotrack.schemas import TABLES
from twotrack.sources.folders import MAX_FILE_AGE
from twotrack.sources.keyed_table import KeyedTable

# The jobs have no watermark, so state is never evicted. Unless the session overrides these settings, use RocksDB
# to keep state on disk rather than on the heap, and changelog checkpointing so each batch uploads only its changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamOptions(TypedDict, total=False):
    """Options accepted by every streaming job.

    With a trigger ``interval`` such as '30 seconds', a job keeps running; otherwise it processes the available data
    and stops. ``state_partitions`` overrides the session's shuffle partition count and is fixed by the first run.
    """

    interval: str | None
    state_partitions: int | None


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` using the declared schema of ``table_name``."""
    return spark.readStream.format("parquet").load(
        folder,
        schema=TABLES[table_name],
        maxFileAge=MAX_FILE_AGE,
        maxFilesPerTrigger=files_per_batch,
    )


def append_stream(
    df: DataFrame, output: str, checkpoint: str, **options: Unpack[StreamOptions]
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return _start(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", output),
        checkpoint,
        **options
    )


def upsert_stream(
    df: DataFrame, table: KeyedTable, checkpoint: str, **options: Unpack[StreamOptions]
) -> StreamingQuery:
    """Upsert the aggregate rows updated by each micro-batch. A replayed batch rewrites the same rows."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return _start(df.sparkSession, writer, checkpoint, **options)


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    **options: Unpack[StreamOptions]
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent as a restart can replay a batch."""
    return _start(
        df.sparkSession,
        df.writeStream.foreachBatch(process_batch),
        checkpoint,
        **options
    )


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    writer_with_trigger = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session configuration when it starts.
    with session_settings(spark, settings):
        return writer_with_trigger.option("checkpointLocation", checkpoint).start()
