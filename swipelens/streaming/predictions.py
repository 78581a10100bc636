"""Real-time scoring service that stores one prediction per transaction ID."""

import logging
import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get_json_object,
    lit,
)

from swipelens.evaluation.scores import MODEL_COL, PROBABILITY_COL
from swipelens.functions.numbers import null_to_zero
from swipelens.functions.risk import confidence, risk_level
from swipelens.functions.times import utc_now
from swipelens.learning.model import FraudModel
from swipelens.learning.training import serving_model_for
from swipelens.operators.running import number_rows
from swipelens.operators.selection import alias_columns, create_literal_frame
from swipelens.scratch import materialize, new_scratch_path
from swipelens.sources.files import export
from swipelens.sources.messages import decode_requests
from swipelens.sources.prediction_table import (
    append_predictions,
    create_if_absent,
    working_copy,
)
from swipelens.sources.stores import Snapshots, own_staging_folder
from swipelens.sources.tables import read_predictions
from swipelens.streaming.first_arrivals import run_deduplicated_stream
from swipelens.streaming.runner import stream_table

log = logging.getLogger(__name__)

KEY = "transaction_id"
# Lower than the batch scoring threshold, accepting more false positives for higher recall.
LIVE_THRESHOLD = 0.4
# The range of positive amounts that fit the table's decimal column.
MIN_AMOUNT, MAX_AMOUNT = 0.01, 99_999_999.99

PROGRESS_SCHEMA = """total_predictions bigint, total_frauds bigint, last_id bigint,
    batch_predictions bigint, batch_frauds bigint, batch_avg_probability double,
    batch_avg_amount double"""


def score_with_latency(
    requests: DataFrame, model: FraudModel, columns: Mapping[str, Column]
) -> DataFrame:
    """Score and materialize a batch of requests, keeping only the IDs and ``columns``.

    Each request waits for the whole batch, so ``processing_time_ms`` is the batch scoring latency.
    """
    start_time = time.monotonic()
    scored_df = model.score(requests, "message_id").select(
        "message_id", KEY, *alias_columns(columns)
    )
    materialized_df = materialize(scored_df)
    elapsed_ms = round(1000 * (time.monotonic() - start_time))
    return materialized_df.withColumn("processing_time_ms", lit(elapsed_ms))


def store_predictions(
    messages: DataFrame,
    model_folder: str,
    table: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Score a stream into the predictions table, and return the service's running totals.

    Existing transaction IDs are read once, on the first run; after that, the stream must be the
    table's only writer. A replayed batch appends only missing rows. A batch's rows are identified by
    IDs above the last completed batch's high-water mark, so the totals also count them exactly once.
    """
    spark = messages.sparkSession
    model = FraudModel.load_for_stream(spark, model_folder)
    create_if_absent(spark, table, f"{output}/predictions")
    progress_store = Snapshots(spark, f"{output}/progress", PROGRESS_SCHEMA)
    existing_ids_path = f"{output}/stored_ids"
    if progress_store.latest_version() is None:
        export(spark.table(table).select(KEY), existing_ids_path)
        initial_totals = [
            lit(0).alias("total_predictions"),
            lit(0).alias("total_frauds"),
        ]
        last_id = null_to_zero(F.max("id")).alias("last_id")
        progress_store.write(
            spark.table(table).agg(last_id, *initial_totals), version=-1
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        for setting, value in own_staging_folder().items():
            session.conf.set(setting, value)
        session.catalog.refreshTable(table)
        previous_progress = progress_store.read(before=batch_id).first()
        scored_df = score_with_latency(batch_df, model, _prediction_columns())
        _append_with_ids(
            scored_df.withColumn(MODEL_COL, lit(model.version)),
            table,
            previous_progress.last_id,
        )

        inserted_df = session.table(table).filter(col("id") > previous_progress.last_id)
        prediction_count = count("*")
        fraud_count = count_if("is_fraud")
        current_progress = inserted_df.agg(
            (prediction_count + previous_progress.total_predictions).alias(
                "total_predictions"
            ),
            (fraud_count + previous_progress.total_frauds).alias("total_frauds"),
            coalesce(F.max("id"), lit(previous_progress.last_id)).alias("last_id"),
            prediction_count.alias("batch_predictions"),
            fraud_count.alias("batch_frauds"),
            avg(PROBABILITY_COL).cast("double").alias("batch_avg_probability"),
            avg("amount").cast("double").alias("batch_avg_amount"),
        ).first()
        progress_store.write(
            create_literal_frame(session, [current_progress.asDict()], PROGRESS_SCHEMA),
            batch_id,
        )
        log.info("Batch %d: %s", batch_id, current_progress.asDict())

    requests = decode_requests(messages).filter(
        col("amt").between(MIN_AMOUNT, MAX_AMOUNT)
    )
    existing_ids = spark.readStream.schema(f"{KEY} string").parquet(existing_ids_path)
    run_deduplicated_stream(
        requests, KEY, "message_id", process_batch, output, interval, existing_ids
    )
    spark.catalog.refreshTable(table)
    return progress_store.read()


def store_stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring service on a copy of the predictions table and return the inserted rows."""
    model_folder = serving_model_for(spark, data_dir)
    output = new_scratch_path(spark, "service")
    existing_df = read_predictions(spark, data_dir)
    with working_copy(existing_df, f"{output}/predictions") as table:
        messages = stream_table(spark, data_dir, "stream_messages")
        totals = store_predictions(messages, model_folder, table, output).first()
        inserted_df = spark.table(table).filter(
            col("id") > totals.last_id - totals.total_predictions
        )
        return materialize(inserted_df.select("transaction_id", *_prediction_columns()))


def _append_with_ids(scored_df: DataFrame, table: str, last_committed_id: int) -> None:
    already_written_df = scored_df.sparkSession.table(table).filter(
        col("id") > last_committed_id
    )
    last_id = already_written_df.agg(
        coalesce(F.max("id"), lit(last_committed_id))
    ).first()[0]
    if last_id > last_committed_id:
        scored_df = materialize(scored_df.join(already_written_df, KEY, "left_anti"))
    numbered_df = number_rows(scored_df, "id", ["message_id"], start=last_id + 1)
    now = utc_now()
    append_predictions(
        numbered_df.withColumns({"created_at": now, "updated_at": now}), table
    )


def _prediction_columns() -> dict[str, Column]:
    def format_location(first_col: str, second_col: str) -> Column:
        return concat(first_col, lit(", "), second_col)

    # Apply thresholds to the rounded probability so that each stored row is self-consistent.
    probability = col(PROBABILITY_COL).cast("decimal(5,4)")
    return {
        "prediction_timestamp": col("received_at"),
        "amount": col("amt").cast("decimal(10,2)"),
        "merchant_name": col("merchant"),
        "category": col("category"),
        "customer_location": format_location("city", "state"),
        "merchant_location": format_location("sent.merch_lat", "sent.merch_long"),
        "transaction_data": get_json_object("payload", "$.transaction"),
        PROBABILITY_COL: probability,
        "is_fraud": probability > LIVE_THRESHOLD,
        "risk_level": risk_level(probability),
        "confidence_score": confidence(probability).cast("decimal(5,4)"),
    }
