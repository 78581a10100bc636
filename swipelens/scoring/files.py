"""Batch scoring of delivered CSV files with a saved model."""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, when

from swipelens.evaluation.scores import MODEL_COL, PROBABILITY_COL
from swipelens.features.live_history import (
    CARD,
    MOMENT,
    add_live_history,
    to_history_records,
    summarize_cards,
)
from swipelens.functions.risk import DECISION_THRESHOLD, risk_level
from swipelens.functions.times import epoch_micros, utc_now
from swipelens.learning.model import FraudModel
from swipelens.learning.training import serving_model_for
from swipelens.operators.lookup import filter_by_batch_keys
from swipelens.paths import require_disjoint_paths
from swipelens.scratch import materialize, new_scratch_path, temporary_tables
from swipelens.sources.deliveries import Delivery, read_lines
from swipelens.sources.files import export
from swipelens.sources.messages import NUMERIC_FIELDS, TEXT_FIELDS
from swipelens.sources.tables import FIELD_NAMES, TIME, table_path

PREDICTION_COLUMNS = (
    "predicted_fraud_probability",
    "predicted_is_fraud",
    "predicted_risk_level",
)


def score_files(
    spark: SparkSession,
    source_path: str,
    model_dir: str,
    output_path: str,
    history_df: DataFrame | None = None,
    threshold: float | None = DECISION_THRESHOLD,
) -> DataFrame:
    """Write each record of a delivery with its prediction, or an error flag if it is unscorable.

    Records are scored as a batch, so the reported processing time is the average per record.
    Models that use card history features require past transactions in ``history_df``. If
    ``threshold`` is None, the threshold tuned during training is used.
    """
    require_disjoint_paths(spark, source_path, output_path)
    model = FraudModel.load(spark, model_dir)
    with temporary_tables(spark):
        records_df = Delivery(read_lines(spark, source_path)).records()
        start_time = time.monotonic()
        scored_df = materialize(_score_records(records_df, model, history_df))
        ms_per_record = (
            1000 * (time.monotonic() - start_time) / max(scored_df.count(), 1)
        )

        has_error = _is_unscorable()
        probability = when(~has_error, col(PROBABILITY_COL))
        prediction_exprs = (
            probability,
            model.flags(probability, threshold),
            risk_level(probability),
        )
        output_cols = {
            "prediction_error": has_error,
            **dict(zip(PREDICTION_COLUMNS, prediction_exprs)),
            MODEL_COL: when(~has_error, model.version),
            "prediction_timestamp": utc_now(),
            "prediction_processing_time_ms": when(~has_error, ms_per_record),
        }
        return export(
            scored_df.withColumns(output_cols).drop(PROBABILITY_COL), output_path
        )


def score_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled history, then score the delivered files and write them as CSV."""
    source_path = table_path(data_dir, "transaction_files")
    output_path = new_scratch_path(spark, "scored") + ".csv"
    scored_df = score_files(
        spark, source_path, serving_model_for(spark, data_dir), output_path
    )
    return scored_df.select(
        "line_id",
        "file_name",
        "trans_num",
        "prediction_error",
        *PREDICTION_COLUMNS,
        MODEL_COL,
    )


def _score_records(
    records_df: DataFrame, model: FraudModel, history_df: DataFrame | None
) -> DataFrame:
    if not model.encoder.recipe.uses_history:
        return model.score(records_df, "line_id")
    if history_df is None:
        raise ValueError(
            f"The model {model.version} needs past transactions for card histories"
        )
    batch_df = materialize(records_df.withColumn(MOMENT, epoch_micros(col(TIME))))
    card_history_df = filter_by_batch_keys(
        to_history_records(history_df), batch_df, CARD
    )
    features_df = add_live_history(
        batch_df, "line_id", summarize_cards(card_history_df), card_history_df
    )
    return model.score_derived(features_df, "line_id").select(
        *records_df.columns, PROBABILITY_COL
    )


def _is_unscorable() -> Column:
    required_cols = [
        name
        for name, field in FIELD_NAMES.items()
        if field in NUMERIC_FIELDS + TEXT_FIELDS
    ]
    return greatest(col("amt") <= 0, *(col(name).isNull() for name in required_cols))
