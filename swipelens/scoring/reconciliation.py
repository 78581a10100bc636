"""Reconciliation of stored predictions with their source transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from swipelens.functions.numbers import null_to_zero
from swipelens.sources.tables import LABEL, ROW_ID, read_predictions, read_transactions


def reconcile(predictions_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Left join each prediction to the first transaction with a matching transaction number.

    Transactions are aggregated to one row per join key first, so a heavily duplicated key causes
    neither join fan-out nor task skew.
    """
    matches_df = transactions_df.groupBy(col("trans_num").alias("transaction_id")).agg(
        count("*").alias("matches"),
        F.min(ROW_ID).alias(ROW_ID),
        min_by(LABEL, ROW_ID).alias("actual_label"),
    )
    return predictions_df.join(matches_df, "transaction_id", "left").select(
        "transaction_id",
        col("is_fraud").alias("predicted_fraud"),
        null_to_zero(col("matches")).alias("match_count"),
        col("matches").isNull().alias("is_orphan"),
        ROW_ID,
        "actual_label",
    )


def reconcile_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to their transactions and flag orphaned predictions."""
    return reconcile(
        read_predictions(spark, data_dir), read_transactions(spark, data_dir)
    )
