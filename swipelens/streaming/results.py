"""Exactly-once scoring of streaming request messages."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    left,
    lit,
    regexp_replace,
    sha2,
    size,
    when,
)

from swipelens.evaluation.scores import MODEL_COL, PROBABILITY_COL
from swipelens.functions.risk import DECISION_THRESHOLD, risk_level
from swipelens.functions.times import utc_now
from swipelens.learning.model import FraudModel
from swipelens.learning.training import serving_model_for
from swipelens.quality.validation import transaction_errors
from swipelens.scoring.registry import linear_probability, production_model_as_of
from swipelens.scratch import new_scratch_path
from swipelens.sources.messages import decode_requests
from swipelens.sources.stores import BatchLog
from swipelens.sources.tables import read_table
from swipelens.streaming.runner import run_stream, stream_table

RESULTS_SCHEMA = """message_id bigint, transaction_id string, outcome string, reason string,
    fraud_probability double, is_fraud boolean, risk_level string, model_version string,
    scored_at timestamp_ntz, payload string, result_channel string, channel string"""
# Maximum length of the channel name prefix in a partition directory name.
READABLE_NAME_LENGTH = 60
SWAP_SCHEMA = "message_id bigint, model_version string, fraud_probability double, is_fraud boolean"


def filter_unanswered(
    batch_df: DataFrame, batch_id: int, *result_logs: BatchLog
) -> DataFrame:
    """Deduplicate messages by ID and drop those already processed by any earlier batch.

    IDs increase in arrival order, so a lower bound lets Parquet skip nearly all older results.
    """
    min_message_id = batch_df.agg(F.min("message_id")).first()[0]
    prior_id_dfs = (
        log.read(before=batch_id).select("message_id") for log in result_logs
    )
    processed_ids_df = reduce(DataFrame.union, prior_id_dfs).filter(
        col("message_id") >= lit(min_message_id)
    )
    return batch_df.dropDuplicates(["message_id"]).join(
        processed_ids_df, "message_id", "left_anti"
    )


def channel_folder(channel: Column) -> Column:
    """Return a unique, path-safe directory name for an arbitrary sender-supplied channel name."""
    sanitized_prefix = left(
        regexp_replace(channel, r"[^\w.-]", "_"), lit(READABLE_NAME_LENGTH)
    )
    return concat(sanitized_prefix, lit("-"), sha2(channel, 256))


def build_responses(messages: DataFrame, model: FraudModel) -> DataFrame:
    """Return a score or an error record for each message."""
    validated_df = decode_requests(messages).withColumn("errors", transaction_errors())
    is_unreadable = ~col("readable")
    is_valid = size("errors") == 0
    probability = when(is_valid, col(PROBABILITY_COL))
    channel = concat("channel_name", lit("_results"))
    outcome = (
        when(is_unreadable, "unreadable").when(is_valid, "scored").otherwise("rejected")
    )
    reason = when(is_unreadable, "not_a_json_object").when(
        ~is_valid, array_join("errors", ", ")
    )
    return model.score(validated_df, "message_id").withColumns(
        {
            "result_channel": channel,
            "channel": channel_folder(channel),
            "outcome": outcome,
            "reason": reason,
            PROBABILITY_COL: probability,
            "is_fraud": probability > DECISION_THRESHOLD,
            "risk_level": risk_level(probability),
            MODEL_COL: when(is_valid, model.version),
            "scored_at": utc_now(),
        }
    )


def publish_results(
    messages: DataFrame, model_folder: str, output: str, interval: str | None = None
) -> DataFrame:
    """Score a message stream with a saved model, partitioning the output by result channel."""
    spark = messages.sparkSession
    model = FraudModel.load_for_stream(spark, model_folder)
    result_log = BatchLog(spark, f"{output}/results", RESULTS_SCHEMA, ["channel"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        result_log.write(
            build_responses(filter_unanswered(batch_df, batch_id, result_log), model),
            batch_id,
        )

    run_stream(messages, process_batch, output, interval)
    return result_log.read()


def score_with_promoted_models(
    messages: DataFrame,
    read_registry: Callable[[], DataFrame],
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Score each message with the model that was in production when it was received.

    The registry is reloaded for every batch, so promoting a model does not require a restart.
    """
    result_log = BatchLog(messages.sparkSession, f"{output}/results", SWAP_SCHEMA)
    received_at = col("received_at")
    model = col("model")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = (
            decode_requests(filter_unanswered(batch_df, batch_id, result_log))
            .filter(col("amt") > 0)
            .withColumn(
                "model", production_model_as_of(read_registry(), batch_df, received_at)
            )
            .withColumns(
                {
                    MODEL_COL: model[MODEL_COL],
                    PROBABILITY_COL: linear_probability(model, received_at),
                }
            )
            .withColumn("is_fraud", col(PROBABILITY_COL) > DECISION_THRESHOLD)
        )
        result_log.write(scored_df, batch_id)

    run_stream(messages, process_batch, output, interval)
    return result_log.read()


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled history, then publish a result or an error for every message."""
    messages = stream_table(spark, data_dir, "stream_messages")
    results_df = publish_results(
        messages, serving_model_for(spark, data_dir), new_scratch_path(spark, "results")
    )
    return results_df.select(
        "message_id",
        "result_channel",
        "transaction_id",
        "outcome",
        PROBABILITY_COL,
        "is_fraud",
        "risk_level",
    )


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream, hot-swapping models as they are promoted."""
    return score_with_promoted_models(
        stream_table(spark, data_dir, "stream_messages"),
        lambda: read_table(spark, data_dir, "model_registry"),
        new_scratch_path(spark, "swapped-results"),
    )
