"""The dashboard feed: validated, scored transactions with masked card numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, lit, right

from swipelens.evaluation.scores import PROBABILITY_COL
from swipelens.functions.numbers import flag
from swipelens.functions.risk import DECISION_THRESHOLD, display_status, risk_level
from swipelens.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros
from swipelens.learning.model import FraudModel
from swipelens.learning.training import serving_model_for
from swipelens.monitoring.dashboard import compute_kpis_from_sums, kpi_sums
from swipelens.operators.selection import alias_columns
from swipelens.quality.requests import check_requests
from swipelens.scratch import new_scratch_path
from swipelens.sources.stores import BatchLog, Snapshots
from swipelens.streaming.first_arrivals import run_deduplicated_stream
from swipelens.streaming.predictions import KEY, MAX_AMOUNT, score_with_latency
from swipelens.streaming.runner import stream_table

MAX_FEED_ROWS = 100
CARD_DIGITS_SHOWN = 4

MASKED_SCHEMA = """transaction_id string, received_at timestamp_ntz, card_suffix string,
    customer_name string, merchant string, category string, gender string, city string,
    state string, amount decimal(10,2), fraud_probability decimal(8,6), is_fraud boolean,
    risk_level string, display_status string, processing_time_ms int, received_micros bigint,
    received_date date"""
KPI_SCHEMA = """total_predictions bigint, total_frauds bigint, fraud_rate decimal(5,4),
    avg_fraud_probability decimal(5,4), avg_transaction_amount decimal(10,2),
    avg_processing_time decimal(12,2), predictions_last_hour bigint, frauds_last_hour bigint,
    high_risk_count bigint, medium_risk_count bigint, low_risk_count bigint"""


def masked_columns() -> dict[str, Column]:
    """Return a scored request's dashboard columns, excluding the payload and full card number."""
    probability = col(PROBABILITY_COL).cast("decimal(8,6)")
    passthrough_columns = (
        "received_at",
        "merchant",
        "category",
        "gender",
        "city",
        "state",
    )
    return {name: col(name) for name in passthrough_columns} | {
        "card_suffix": right("cc_num", lit(CARD_DIGITS_SHOWN)),
        "customer_name": concat_ws(" ", "first", "last"),
        "amount": col("amt").cast("decimal(10,2)"),
        PROBABILITY_COL: probability,
        "is_fraud": probability > DECISION_THRESHOLD,
        "risk_level": risk_level(probability),
        "display_status": display_status(probability),
        # Unlike the timestamp column, this allows predicate pushdown to skip Parquet row groups.
        "received_micros": epoch_micros(col("received_at")),
        "received_date": col("received_at").cast("date"),
    }


def feed_dashboard(
    messages: DataFrame, model_folder: str, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the masked transactions, the latest 100 rows and 24-hour KPIs under ``output``."""
    spark = messages.sparkSession
    model = FraudModel.load_for_stream(spark, model_folder)
    transactions_log = BatchLog(
        spark, f"{output}/transactions", MASKED_SCHEMA, ["received_date"]
    )
    feed_store = Snapshots(spark, f"{output}/newest", MASKED_SCHEMA)
    kpi_store = Snapshots(spark, f"{output}/figures", KPI_SCHEMA)
    sums_schema = ", ".join(
        f"{name} decimal(28,6)" for name in kpi_sums(lit(1), lit(1))
    )
    sums_store = Snapshots(spark, f"{output}/sums", sums_schema)
    transactions_log.create_if_absent()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = transactions_log.write(
            score_with_latency(batch_df, model, masked_columns()), batch_id
        )

        previous_feed = feed_store.read(before=batch_id)
        current_feed = (
            previous_feed.unionByName(new_df)
            .orderBy(desc("received_at"), KEY)
            .limit(MAX_FEED_ROWS)
        )
        previous_end, current_end = (
            _latest_time(df)
            for df in (previous_feed, feed_store.write(current_feed, batch_id))
        )
        deltas = _compute_sum_deltas(
            transactions_log.read(before=batch_id), new_df, previous_end, current_end
        )
        combined_df = sums_store.read(before=batch_id).unionByName(deltas)
        updated_sums = combined_df.agg(
            *(F.sum(name).alias(name) for name in combined_df.columns)
        )
        kpi_store.write(
            compute_kpis_from_sums(sums_store.write(updated_sums, batch_id)), batch_id
        )

    valid_df = check_requests(messages).filter(
        col("accepted") & (col("amt") <= MAX_AMOUNT)
    )
    run_deduplicated_stream(
        valid_df, KEY, "message_id", process_batch, output, interval
    )
    return transactions_log.read()


def store_masked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled history, then validate, score, mask and store incoming requests."""
    messages = stream_table(spark, data_dir, "stream_messages")
    masked_df = feed_dashboard(
        messages, serving_model_for(spark, data_dir), new_scratch_path(spark, "feed")
    )
    return masked_df.drop("processing_time_ms", "received_micros", "received_date")


def _latest_time(df: DataFrame) -> Column:
    return lit(df.agg(F.max("received_micros")).first()[0]).cast("bigint")


def _compute_sum_deltas(
    existing_df: DataFrame, new_df: DataFrame, previous_end: Column, current_end: Column
) -> DataFrame:
    """Compute deltas for the trailing day and hour sums, reading only new and newly expired rows."""
    received_micros = col("received_micros")
    durations = (MICROS_PER_DAY, MICROS_PER_HOUR)
    exits_day_window, exits_hour_window = (
        (received_micros > previous_end - duration)
        & (received_micros <= current_end - duration)
        for duration in durations
    )
    expired_df = existing_df.filter(exits_day_window | exits_hour_window).withColumn(
        "counted", lit(True)
    )
    changes_df = expired_df.unionByName(new_df, allowMissingColumns=True)
    weights = (
        flag(received_micros > current_end - duration)
        - flag(col("counted") & (received_micros > previous_end - duration))
        for duration in durations
    )
    return changes_df.agg(*alias_columns(kpi_sums(*weights)))
