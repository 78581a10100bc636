"""Logistic regression baseline for benchmarking the tree models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipelens.evaluation.curves import compute_auc_metrics
from swipelens.evaluation.scores import PROBABILITY_COL
from swipelens.features.history import HISTORY_FEATURES, add_card_history
from swipelens.functions.risk import sigmoid
from swipelens.learning.balancing import balanced_weights, count_by_class, row_weight
from swipelens.learning.dataset import IN_TRAINING
from swipelens.learning.newton import fit_logistic
from swipelens.learning.periods import TRAINING_END, is_before
from swipelens.learning.scaling import MIN_MAX, Scaler
from swipelens.operators.selection import create_literal_frame
from swipelens.scratch import materialize
from swipelens.sources.tables import LABEL, ROW_ID, is_labelled, read_transactions

log = logging.getLogger(__name__)

BASELINE_FEATURES = ("amt", "lat", "long", *HISTORY_FEATURES)


def fit_baseline(
    transactions_df: DataFrame, training_end: date = TRAINING_END
) -> tuple[DataFrame, dict]:
    """Fit the baseline and return its test-set scores and a report of its weights and AUCs."""
    features_df = materialize(
        add_card_history(transactions_df)
        .filter(is_labelled())
        .select(
            ROW_ID,
            LABEL,
            is_before(training_end).alias(IN_TRAINING),
            *BASELINE_FEATURES,
        )
        .dropna()
    )
    train_df = features_df.filter(IN_TRAINING)
    class_counts = count_by_class(train_df)
    if len(class_counts) < 2:
        schema = f"{ROW_ID} bigint, {LABEL} int, {PROBABILITY_COL} double"
        return create_literal_frame(transactions_df.sparkSession, [], schema), {}

    scaler = Scaler.fit(train_df, BASELINE_FEATURES)
    weights = balanced_weights(class_counts)
    features = [scaler.scaled(name, MIN_MAX) for name in BASELINE_FEATURES]
    intercept, *coefficients = fit_logistic(
        train_df, col(LABEL), row_weight(weights), features
    )

    log_odds = sum(
        (c * feature for c, feature in zip(coefficients, features)), lit(intercept)
    )
    scored_df = features_df.withColumn(PROBABILITY_COL, sigmoid(log_odds))
    aucs = dict(
        compute_auc_metrics(scored_df, [IN_TRAINING])
        .select(IN_TRAINING, "auc_score")
        .collect()
    )
    report = {
        "class_weights": weights,
        "intercept": intercept,
        "coefficients": dict(zip(BASELINE_FEATURES, coefficients)),
        "training_auc": aucs[True],
        "test_auc": aucs.get(False),
    }
    return (
        scored_df.filter(~col(IN_TRAINING)).select(ROW_ID, LABEL, PROBABILITY_COL),
        report,
    )


def fit_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced logistic baseline to convergence and score the test set."""
    scores_df, report = fit_baseline(read_transactions(spark, data_dir))
    log.info("Logistic baseline: %s", report)
    return scores_df
