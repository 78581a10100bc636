"""Streaming accuracy per model, from predictions and feedback labels arriving in any order."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from swipelens.evaluation.scores import MODEL_COL
from swipelens.functions.numbers import flag
from swipelens.monitoring.alerts import is_degraded, verdict
from swipelens.scratch import new_scratch_path
from swipelens.sources.stores import Snapshots
from swipelens.streaming.runner import run_keyed_stream, stream_table

# The (predicted, actual) labels for each confusion matrix cell.
CONFUSION_CELLS = {
    "tp": (True, True),
    "fp": (True, False),
    "tn": (False, False),
    "fn": (False, True),
}

TOTALS_SCHEMA = """model_version string, tp bigint, fp bigint, tn bigint, fn bigint,
    sample_size bigint, accuracy double, degraded boolean"""


def track_accuracy(
    predictions: DataFrame,
    feedback: DataFrame,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each model's confusion matrix from the prediction and feedback streams.

    A stream-stream join cannot retract a label that is later corrected. Instead, Spark's state
    store keeps each transaction's events. Every micro-batch receives all events for the
    transactions it updates and applies the resulting deltas to the stored totals.
    """
    spark = predictions.sparkSession
    totals_store = Snapshots(spark, f"{output}/accuracy", TOTALS_SCHEMA)
    predicted_labels = predictions.select(
        "transaction_id", MODEL_COL, "is_fraud"
    ).fillna({MODEL_COL: "unknown"})
    actual_labels = feedback.select(
        "transaction_id", verdict().alias("verdict")
    ).dropna()
    events = _pre_aggregate_events(
        predicted_labels.unionByName(actual_labels, allowMissingColumns=True)
    )
    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    batch_time = current_timestamp()
    event = struct(
        MODEL_COL, "is_fraud", "predictions", "verdict", batch_time.alias("arrived")
    )
    timestamped_df = events.withColumn("event", event)
    events_by_transaction = timestamped_df.groupBy("transaction_id").agg(
        collect_list("event").alias("events")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        exploded_df = batch_df.select("transaction_id", "now", inline("events"))
        deltas = _compute_confusion_deltas(
            exploded_df.withColumn("was_known", col("arrived") != col("now"))
        )
        previous_totals = totals_store.read(before=batch_id).select(
            MODEL_COL, *CONFUSION_CELLS
        )
        totals_store.write(_aggregate_totals(previous_totals.union(deltas)), batch_id)

    run_keyed_stream(
        events_by_transaction.withColumn("now", batch_time),
        process_batch,
        output,
        interval,
    )
    return totals_store.read()


def stream_feedback_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each live model's accuracy as predictions and their delayed labels arrive."""
    return track_accuracy(
        stream_table(spark, data_dir, "realtime_predictions"),
        stream_table(spark, data_dir, "prediction_feedback"),
        new_scratch_path(spark, "accuracy"),
    )


def _pre_aggregate_events(events: DataFrame) -> DataFrame:
    """Reduce each Arrow batch to prediction counts and the latest label per transaction.

    This keeps a transaction's state small even if it has many duplicates.
    """
    group_keys = ["transaction_id", MODEL_COL, "is_fraud"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_fields = (
                pc.field("verdict", field.name) for field in batch["verdict"].type
            )
            sorted_rows = pa.table(batch).sort_by(
                [(field, "ascending") for field in sort_fields]
            )
            indexed_rows = sorted_rows.append_column(
                "place", pa.arange(0, len(sorted_rows))
            )
            groups = indexed_rows.group_by(group_keys).aggregate(
                [("place", "max"), ("is_fraud", "count")]
            )
            latest_rows = sorted_rows.take(groups["place_max"])
            yield from latest_rows.append_column(
                "predictions", groups["is_fraud_count"]
            ).to_batches()

    output_template = events.withColumn("predictions", lit(None).cast("bigint"))
    return events.mapInArrow(aggregate_batches, output_template.schema)


def _compute_confusion_deltas(events: DataFrame) -> DataFrame:
    """Compute the changes to the confusion matrix counts caused by the current batch."""
    was_known = col("was_known")
    transaction_window = Window.partitionBy("transaction_id")
    previous_label = F.max(when(was_known, col("verdict"))).over(transaction_window)
    labelled_df = events.withColumns(
        {
            "before": when(was_known, previous_label),
            "after": F.max("verdict").over(transaction_window),
        }
    )

    def cell_delta(cell: str) -> Column:
        predicted, actual = CONFUSION_CELLS[cell]
        after, before = (
            flag(col(label_col)["actual_fraud"] == actual)
            for label_col in ("after", "before")
        )
        return (
            col("predictions") * flag(col("is_fraud") == predicted) * (after - before)
        )

    return labelled_df.select(MODEL_COL, *map(cell_delta, CONFUSION_CELLS))


def _aggregate_totals(counts: DataFrame) -> DataFrame:
    sample_size = sum(map(col, CONFUSION_CELLS))
    accuracy = try_divide(col("tp") + col("tn"), sample_size)
    metrics = {
        "sample_size": sample_size,
        "accuracy": accuracy,
        "degraded": is_degraded(sample_size, accuracy),
    }
    totals = counts.groupBy(MODEL_COL).agg(
        *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
    )
    return totals.filter(sample_size > 0).withColumns(metrics)
