"""Backtesting of the rule-based risk score against labelled historical transactions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rint, when

from swipelens.analysis.fraud_rates import fraud_aggregates
from swipelens.features.location import with_distance
from swipelens.features.rules import RULE_STATISTICS, rule_columns
from swipelens.functions.numbers import null_to_zero, safe_divide
from swipelens.operators.statistics import table_statistics
from swipelens.quality.cleaning import clean
from swipelens.quality.validation import validate_table
from swipelens.sources.tables import (
    LABEL,
    TIME,
    is_fraud,
    is_labelled,
    read_transactions,
)


def backtest(
    scored_df: DataFrame, score_col: str = "composite_risk_score"
) -> DataFrame:
    """Compute precision, recall and detected fraud amount at each score threshold.

    Scores are rounded to two decimals, and rows at or above a threshold count as flagged.
    """
    score_bins_df = (
        scored_df.filter(is_labelled())
        .groupBy((rint(col(score_col) * 100) / 100).alias("score"))
        .agg(
            *fraud_aggregates(),
            F.sum(when(is_fraud(), col("amt"))).alias("fraud_amount")
        )
    )
    # Unpartitioned windows are safe here: scores between 0 and 1 yield at most 101 bins.
    cumulative_window = Window.orderBy(desc("score"))
    global_window = Window.partitionBy()
    flagged_count = F.sum("transaction_count").over(cumulative_window)
    true_positives = F.sum("fraud_count").over(cumulative_window)
    return score_bins_df.withColumns(
        {
            "flagged_count": flagged_count,
            "precision_score": true_positives / flagged_count,
            "recall_score": safe_divide(
                true_positives, F.sum("fraud_count").over(global_window)
            ),
            "fraud_amount_caught": null_to_zero(
                F.sum("fraud_amount").over(cumulative_window)
            ),
            "score": col("score").cast("decimal(3,2)"),
        }
    ).drop("fraud_amount")


def rule_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much known fraud each rule score threshold detects in the cleaned history."""
    transactions_df = read_transactions(spark, data_dir)
    validate_table(transactions_df)
    cleaned_df = with_distance(clean(transactions_df, carry=(TIME, LABEL)).rows)
    return backtest(
        cleaned_df.withColumns(
            rule_columns(table_statistics(cleaned_df, RULE_STATISTICS))
        )
    )
