"""Real-time scoring with the main model, using features from each card's stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from swipelens.concurrency import run_concurrently
from swipelens.evaluation.scores import MODEL_COL, PROBABILITY_COL
from swipelens.features.live_history import (
    CARD,
    MOMENT,
    add_live_history,
    to_history_records,
    summarize_cards,
)
from swipelens.functions.risk import risk_level
from swipelens.functions.times import MICROS_PER_DAY, epoch_micros, zone_offset_micros
from swipelens.learning.model import FraudModel
from swipelens.learning.training import HISTORY_CONTEST, train
from swipelens.operators.lookup import join_lookup, filter_by_batch_keys
from swipelens.operators.running import Moments
from swipelens.operators.selection import create_literal_frame
from swipelens.quality.requests import check_requests
from swipelens.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    temporary_tables,
)
from swipelens.sources.stores import BatchLog, KeyedLog
from swipelens.sources.tables import TIME, read_transactions
from swipelens.streaming.predictions import LIVE_THRESHOLD
from swipelens.streaming.results import filter_unanswered
from swipelens.streaming.runner import run_stream, stream_table

RESULTS_SCHEMA = """message_id bigint, transaction_id string, transaction_time double,
    transaction_std double, transaction_avg double, age int, day int, month int, hour int,
    fraud_probability double, is_fraud boolean, risk_level string, model_version string"""
REJECTED_SCHEMA = (
    "message_id bigint, readable boolean, bad_fields array<string>, payload string"
)
# Requests within this lateness threshold are served from recent timestamps, without the archive.
RECENT_MICROS = 2 * MICROS_PER_DAY

_CARDS_SCHEMA = f"{CARD} string, amounts {Moments.TYPE}, latest bigint"
_TIMES_SCHEMA = f"{CARD} string, {MOMENT} bigint"
_BOOTSTRAP_BATCH_ID = -1
_VALIDATION_FIELDS = (
    "message_id",
    "transaction_id",
    "readable",
    "bad_fields",
    "accepted",
)


class CardHistories:
    """Per-card state: a summary, recent timestamps and a full archive for very late events."""

    def __init__(self, spark: SparkSession, folder: str):
        self.cards = KeyedLog(spark, f"{folder}/cards", _CARDS_SCHEMA, CARD)
        self.recent = KeyedLog(spark, f"{folder}/recent", _TIMES_SCHEMA, CARD)
        self.archive = BatchLog(spark, f"{folder}/archive", _TIMES_SCHEMA)

    def with_features(self, transactions: DataFrame, batch_id: int) -> DataFrame:
        summaries = materialize(self.cards.newest(batch_id, transactions))
        event_times = self.recent.read(batch_id, transactions)
        time_bounds = (
            transactions.groupBy(CARD)
            .agg(F.min(MOMENT).alias("earliest"))
            .join(summaries, CARD)
        )
        late_event_cards, metrics = materialize_with_metrics(
            time_bounds.filter(col("earliest") < col("latest") - RECENT_MICROS),
            cards=count("*"),
        )
        if metrics["cards"]:
            event_times = event_times.union(
                filter_by_batch_keys(
                    self.archive.read(batch_id), late_event_cards, CARD
                )
            )
        return add_live_history(transactions, "message_id", summaries, event_times)

    def extend(self, transactions: DataFrame, batch_id: int) -> None:
        previous_summaries = self.cards.newest(batch_id, transactions).toDF(
            CARD, "known", "known_latest"
        )
        merged_columns = {
            "amounts": Moments.merge(col("known"), col("amounts")),
            "latest": greatest("known_latest", "latest"),
        }
        summaries = (
            summarize_cards(transactions)
            .join(previous_summaries, CARD, "left")
            .withColumns(merged_columns)
        )
        self.cards.append(summaries, batch_id)

        def prune_event_times(event_times: DataFrame) -> DataFrame:
            """Keep each card's recent timestamps, plus the latest one before the cutoff."""
            latest_times = materialize(
                self.cards.newest(batch_id + 1).select(CARD, "latest")
            )
            recent_time = when(
                col(MOMENT) >= col("latest") - RECENT_MICROS, col(MOMENT)
            )
            joined_df = join_lookup(event_times, latest_times, [CARD], MOMENT)
            return joined_df.groupBy(CARD, recent_time).agg(F.max(MOMENT).alias(MOMENT))

        new_event_times = transactions.select(CARD, MOMENT).dropna()
        self.recent.append(new_event_times, batch_id, prune_event_times)
        self.archive.write(new_event_times, batch_id)


def initialize_histories(history_df: DataFrame, output: str) -> CardHistories:
    """Open the card histories under ``output``, bootstrapping from ``history_df`` on first use."""
    histories = CardHistories(history_df.sparkSession, f"{output}/histories")
    if not histories.archive.has(_BOOTSTRAP_BATCH_ID):
        with temporary_tables(history_df.sparkSession):
            histories.extend(to_history_records(history_df), _BOOTSTRAP_BATCH_ID)
    return histories


def score_with_histories(
    messages: DataFrame,
    model_folder: str,
    history_df: DataFrame,
    output: str,
    interval: str | None = None,
    threshold: float | None = LIVE_THRESHOLD,
) -> DataFrame:
    """Score each valid request once, append it to its card's history, and quarantine the rest.

    ``history_df`` bootstraps the card histories on the first run. If ``threshold`` is None, the
    threshold tuned during training is used.
    """
    spark = messages.sparkSession
    model = FraudModel.load(spark, model_folder)
    if not model.encoder.recipe.uses_history:
        raise ValueError(f"The model in {model_folder} does not use card histories")
    histories = initialize_histories(history_df, output)
    results_log = BatchLog(spark, f"{output}/results", RESULTS_SCHEMA)
    rejected_log = BatchLog(spark, f"{output}/refused", REJECTED_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = _with_event_time(
            check_requests(
                filter_unanswered(batch_df, batch_id, results_log, rejected_log)
            )
        )
        checked_df = materialize(_prune_columns(requests, model))
        valid_df = checked_df.filter("accepted").drop("payload")
        scored_df = model.score_derived(
            histories.with_features(valid_df, batch_id), "message_id"
        )
        prediction_columns = {
            "is_fraud": model.flags(col(PROBABILITY_COL), threshold),
            "risk_level": risk_level(col(PROBABILITY_COL)),
            MODEL_COL: lit(model.version),
        }
        run_concurrently(
            spark,
            lambda: results_log.write(
                scored_df.withColumns(prediction_columns), batch_id
            ),
            lambda: rejected_log.write(checked_df.filter(~col("accepted")), batch_id),
            lambda: histories.extend(valid_df, batch_id),
        )

    run_stream(messages, process_batch, output, interval)
    return results_log.read()


def score_stream_with_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main model, then score incoming requests using card history features."""
    history_df = read_transactions(spark, data_dir)
    model_folder = new_scratch_path(spark, "model")
    results = create_literal_frame(spark, [], RESULTS_SCHEMA)
    output = new_scratch_path(spark, "served")
    training_result, _ = run_concurrently(
        spark,
        lambda: train(history_df, HISTORY_CONTEST, model_folder),
        lambda: initialize_histories(history_df, output),
    )
    if training_result.model:
        messages = stream_table(spark, data_dir, "stream_messages")
        results = score_with_histories(messages, model_folder, history_df, output)
    return results.drop("transaction_id", MODEL_COL)


def _prune_columns(requests: DataFrame, model: FraudModel) -> DataFrame:
    """Keep only the columns used downstream, as the batch is stored and shuffled several times."""
    required_columns = {
        *_VALIDATION_FIELDS,
        CARD,
        TIME,
        MOMENT,
        "amt",
        "dob",
        *model.encoder.recipe.features,
    }
    rejected_payload = when(~col("accepted"), col("payload")).alias("payload")
    return requests.select(
        *(name for name in requests.columns if name in required_columns),
        rejected_payload,
    )


def _with_event_time(requests: DataFrame) -> DataFrame:
    """Add local event time and UTC epoch microseconds, using ``received_at`` if unparseable."""
    offset = when(
        col(TIME).isNotNull(), zone_offset_micros(col("sent")[TIME])
    ).otherwise(0)
    event_time = coalesce(TIME, "received_at")
    return requests.withColumns(
        {TIME: event_time, MOMENT: epoch_micros(event_time) - offset}
    ).drop("sent")
