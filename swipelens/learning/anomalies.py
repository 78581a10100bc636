"""Isolation forest anomaly detection, standalone and as a pre-filter for boosted trees."""

import logging
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from swipelens.concurrency import run_concurrently
from swipelens.evaluation.curves import compute_auc_metrics
from swipelens.evaluation.metrics import confusion_counts
from swipelens.evaluation.scores import PROBABILITY_COL
from swipelens.functions.risk import DECISION_THRESHOLD
from swipelens.learning import isolation_trees
from swipelens.learning.balancing import FRAUD
from swipelens.learning.classifiers import Classifier, with_probability
from swipelens.learning.dataset import FEATURES, IN_TRAINING, Dataset
from swipelens.learning.isolation_trees import build_tree, path_lengths
from swipelens.learning.training import HISTORY_CONTEST
from swipelens.operators.sampling import SAMPLE_NO, SEED, draw_repeated_samples
from swipelens.operators.selection import alias_columns, create_literal_frame
from swipelens.operators.statistics import Quantile, table_statistics
from swipelens.scratch import materialize
from swipelens.sources.tables import LABEL, ROW_ID, TIME, read_transactions

log = logging.getLogger(__name__)

# Pickle the tree module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(isolation_trees)

TREES, ROWS_PER_TREE = 100, 256
# Combined score assigned to transactions that are not flagged as anomalies.
INLIER_SCORE = 0.001


def fit_isolation_score(
    train_df: DataFrame,
    n_trees: int = TREES,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = SEED,
) -> Column:
    """Fit an isolation forest and return a column expression that scores ``FEATURES``.

    Trees are fitted on the executors, each on its own sample. The forest has about ``n_trees *
    rows_per_tree`` leaves regardless of data size, so it is shipped in the scoring UDF's closure.
    """

    def fit_tree(key: tuple, sample_pdf: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack(sample_pdf.sort_values(ROW_ID)[FEATURES])
        return pd.DataFrame([build_tree(rows, np.random.default_rng([seed, *key]))])

    samples_df = draw_repeated_samples(
        train_df.select(ROW_ID, FEATURES), [], n_trees, rows_per_tree, ROW_ID, seed
    )
    trees_df = samples_df.groupBy(SAMPLE_NO).applyInPandas(
        fit_tree, "feature array<int>, cut array<double>, length array<double>"
    )
    forest = [
        {name: np.array(values) for name, values in tree.asDict().items()}
        for tree in sorted(trees_df.collect())
    ]

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        rows = features.flatten().to_numpy().reshape(len(features), -1)
        return pa.array(
            0.5 ** (sum(path_lengths(tree, rows) for tree in forest) / len(forest))
        )

    return score(FEATURES)


def flag_anomalies(dataset: Dataset) -> Dataset:
    """Add ``anomaly_score`` and ``is_anomaly``, using the training fraud rate as contamination."""
    class_counts = dataset.training_sizes
    scored_df = materialize(
        dataset.rows.withColumn("anomaly_score", fit_isolation_score(dataset.training))
    )
    quantile = Quantile("anomaly_score", 1 - class_counts[FRAUD] / class_counts.total())
    threshold = table_statistics(scored_df.where(IN_TRAINING), {"cut_off": quantile})[
        "cut_off"
    ]
    flagged_df = scored_df.withColumn("is_anomaly", col("anomaly_score") > threshold)
    return replace(dataset, rows=flagged_df)


def run_two_stage_scoring(
    dataset: Dataset, classifier: Classifier
) -> tuple[DataFrame, dict]:
    """Return test-set scores and a metrics report, running the classifier only on anomalies."""
    model, flagged_dataset = run_concurrently(
        dataset.rows.sparkSession,
        partial(classifier.fit, dataset.vectors, dataset.training_sizes),
        partial(flag_anomalies, dataset),
    )
    test_df = flagged_dataset.later
    is_anomaly = col("is_anomaly")
    base_cols = (ROW_ID, LABEL, "is_anomaly")
    anomalies_df = with_probability(test_df.where(is_anomaly), model, PROBABILITY_COL)
    inliers_df = test_df.where(~is_anomaly).select(*base_cols, lit(INLIER_SCORE))
    combined_df = materialize(
        anomalies_df.select(*base_cols, PROBABILITY_COL).union(inliers_df)
    )

    predicted = col(PROBABILITY_COL) > DECISION_THRESHOLD
    report_df = combined_df.agg(
        struct(*alias_columns(confusion_counts(when(is_anomaly, predicted)))).alias(
            "anomalies"
        ),
        struct(*alias_columns(confusion_counts(predicted))).alias("all_rows"),
    ).withColumn(
        "auc_score", compute_auc_metrics(combined_df, []).select("auc_score").scalar()
    )
    predictions_df = combined_df.withColumn("predicted_fraud", predicted)
    scores_df = predictions_df.withColumnRenamed(PROBABILITY_COL, "combined_score")
    return scores_df, report_df.first().asDict(recursive=True)


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions with an isolation forest and flag the most anomalous."""
    dataset = HISTORY_CONTEST.dataset(read_transactions(spark, data_dir))
    if not dataset.training_sizes:
        score_fields = (
            f"{IN_TRAINING} boolean, anomaly_score double, is_anomaly boolean"
        )
        return create_literal_frame(
            spark, [], f"{ROW_ID} bigint, {LABEL} int, {score_fields}"
        )
    return flag_anomalies(dataset).rows.drop(TIME, FEATURES)


def two_stage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in test-period transactions and score only those with boosted trees."""
    dataset = HISTORY_CONTEST.dataset(read_transactions(spark, data_dir))
    if not dataset.smallest_class:
        score_fields = (
            "is_anomaly boolean, combined_score double, predicted_fraud boolean"
        )
        return create_literal_frame(
            spark, [], f"{ROW_ID} bigint, {LABEL} int, {score_fields}"
        )
    scores_df, report = run_two_stage_scoring(
        dataset, HISTORY_CONTEST.candidates["boosted_trees"]
    )
    log.info("Two-stage model: %s", report)
    return scores_df
