"""Helpers for reading tables as streams and processing them in micro-batches."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swipelens.paths import is_file
from swipelens.scratch import temporary_tables
from swipelens.session import settings, apply_default_settings
from swipelens.sources.tables import SCHEMAS, table_path

# Streaming aggregations keep one state row per risk level, minute or hour. Using a large cluster's
# shuffle partition count would commit thousands of nearly empty state stores per batch.
STATE_PARTITIONS = 4

# Keep per-transaction state off-heap in RocksDB and upload only its changelog at each checkpoint.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchProcessor = Callable[[DataFrame, int], None]


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, using the schema of the named table.

    Files are read in the order they were written. Without ``files_per_batch``, a batch includes all
    new files, which is the right choice for a backlog whose files are not in arrival order.
    """
    if is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    read_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        apply_default_settings(spark)
        .readStream.schema(SCHEMAS[table])
        .options(**read_options)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)


def start_stream(
    stream_df: DataFrame,
    process_batch: BatchProcessor,
    output: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that processes available data or, given an ``interval``, runs until stopped.

    Checkpoints are stored under ``output``. An interrupted batch is replayed with the same rows
    and batch ID, so ``process_batch`` must be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_with_cleanup)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: BatchProcessor,
    output: str,
    interval: str | None = None,
    mode: str = "append",
) -> None:
    """Run a streaming query with little or no state and wait for it to terminate."""
    # A streaming query retains the configuration it was started with.
    state_conf = (
        {} if mode == "append" else {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
    )
    with settings(stream_df.sparkSession, state_conf):
        query = start_stream(stream_df, process_batch, output, interval, mode)
    _await_and_stop(query)


def run_keyed_stream(
    stream_df: DataFrame,
    process_batch: BatchProcessor,
    output: str,
    interval: str | None = None,
) -> None:
    """Run an update-mode aggregation over an unbounded key space and wait for it to terminate."""
    spark = stream_df.sparkSession
    missing_conf = {
        name: v
        for name, v in _LARGE_STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with settings(spark, missing_conf):
        query = start_stream(stream_df, process_batch, output, interval, "update")
    _await_and_stop(query)


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
