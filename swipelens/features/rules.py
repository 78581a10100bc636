"""Rule-based risk scores for amount, time and distance. No model is required."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from swipelens.features.location import (
    AWAY_THRESHOLD_KM,
    DISTANCE_COL,
    DISTANCE_BANDS,
    with_distance,
)
from swipelens.functions.numbers import flag
from swipelens.functions.times import is_night, is_weekend
from swipelens.operators.selection import alias_columns
from swipelens.operators.statistics import Quantile, Statistics, table_statistics
from swipelens.sources.tables import ROW_ID, TIME, read_transactions

RULE_STATISTICS = {"amt_p90": Quantile("amt", 0.9), "amt_p95": Quantile("amt", 0.95)}


def rule_columns(stats: Statistics) -> dict[str, Column]:
    """Return the rule-based risk score expressions.

    Apply ``with_distance`` to the input first. Null values never increase a score.
    """
    amount = col("amt")
    distance = col(DISTANCE_COL)
    event_time = col(TIME)
    is_high_amount = amount > stats["amt_p90"]
    is_far_from_home = distance > AWAY_THRESHOLD_KM
    night_flag = flag(is_night(event_time))

    amount_risk = (
        when(amount > stats["amt_p95"], 0.8).when(is_high_amount, 0.5).otherwise(0.1)
    )
    time_risk = 0.8 * night_flag + 0.2 * flag(is_weekend(event_time))
    location_risk = (
        when(distance > DISTANCE_BANDS["medium"], 0.6)
        .when(is_far_from_home, 0.4)
        .otherwise(0.1)
    )
    return {
        "amount_risk": amount_risk,
        "time_risk": time_risk,
        "location_risk": location_risk,
        "composite_risk_score": 0.4 * amount_risk
        + 0.3 * time_risk
        + 0.3 * location_risk,
        "risk_score": 0.3 * night_flag
        + 0.4 * flag(is_high_amount)
        + 0.3 * flag(is_far_from_home),
    }


def rule_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction using fixed rules on amount, time and distance."""
    transactions = with_distance(read_transactions(spark, data_dir))
    stats = table_statistics(transactions, RULE_STATISTICS)
    return transactions.select(ROW_ID, *alias_columns(rule_columns(stats)))
