"""Streaming deduplication by key, with a per-batch cost that does not grow over time."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnull, lit, unix_micros

from swipelens.operators.selection import first_per_key
from swipelens.streaming.runner import run_keyed_stream

_SEEN = "_seen_before"


def run_deduplicated_stream(
    stream: DataFrame,
    key: str,
    order_col: str,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
    known: DataFrame | None = None,
) -> None:
    """Call ``process_batch`` with the first row, by ``order_col``, of each previously unseen key.

    Spark's state store tracks when each key first arrived and emits only keys in the current batch.
    Keys in the ``known`` stream are treated as already seen. Rows with a null key are dropped.
    """
    keyed_df = stream.dropna(subset=key)
    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    arrival_times = keyed_df.select(key, unix_micros(current_timestamp()).alias("at"))
    if known is not None:
        arrival_times = arrival_times.union(known.select(key, lit(0).cast("bigint")))
    duplicate_markers = (
        arrival_times.groupBy(key)
        .agg((F.min("at") < F.max("at")).alias(_SEEN))
        .filter(_SEEN)
    )

    def deduplicate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # A duplicate marker has a null order column and sorts first, dropping all rows for its key.
        deduplicated_df = (
            first_per_key(batch_df, [key], [order_col])
            .filter(isnull(_SEEN))
            .drop(_SEEN)
            .persist()
        )
        try:
            process_batch(deduplicated_df, batch_id)
        finally:
            deduplicated_df.unpersist()

    marked_df = keyed_df.unionByName(duplicate_markers, allowMissingColumns=True)
    run_keyed_stream(marked_df, deduplicate_and_process, output, interval)
