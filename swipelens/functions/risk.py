"""Decision thresholds and risk labels for fraud probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, greatest, when

DECISION_THRESHOLD = 0.5
# Minimum probabilities for the medium and high risk levels.
MEDIUM_RISK, HIGH_RISK = 0.3, 0.7


def risk_level(probability: Column) -> Column:
    return (
        when(probability < MEDIUM_RISK, "LOW")
        .when(probability < HIGH_RISK, "MEDIUM")
        .when(probability.isNotNull(), "HIGH")
    )


def confidence(probability: Column) -> Column:
    """Return the probability of the more likely class."""
    return greatest(probability, 1 - probability)


def display_status(probability: Column) -> Column:
    """Return the short status label shown for a transaction in the live feed."""
    return (
        when(probability > DECISION_THRESHOLD, "FRAUD")
        .when(probability > MEDIUM_RISK, "SUSP")
        .otherwise("NORM")
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
