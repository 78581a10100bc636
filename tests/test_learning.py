"""Tests for training, tuning and anomaly detection, evaluated on holdout data."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit, rand, randn

from swipelens.definitions import load_sql_definition
from swipelens.learning.anomalies import (
    isolation_forest_scores,
)
from swipelens.learning.baseline import BASELINE_FEATURES, fit_baseline
from swipelens.learning.isolation_trees import build_tree, path_lengths
from swipelens.learning.newton import fit_logistic
from swipelens.sources.tables import TIME, read_transactions
from tests.support import compute_auc_from_rows, collect_by_key, collect_rows, run_sql

CUTOFF = datetime(2024, 9, 1)


@pytest.fixture(scope="module")
def transactions(spark, medium_dir):
    return read_transactions(spark, medium_dir)


@pytest.fixture(scope="module")
def history_rows(medium_dir):
    history_sql = load_sql_definition("card_history_features")
    join_sql = f"FROM card_transactions JOIN ({history_sql}) USING (row_id)"
    return run_sql(f"{join_sql} WHERE is_fraud IN (0, 1)", medium_dir).to_pandas()


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def anomalies(spark, medium_dir):
    return collect_by_key(isolation_forest_scores(spark, medium_dir), "row_id")


def part(rows, **filters):
    return [row for row in rows if filters.items() <= row.items()]


def check_thresholds_and_selection(rows, fixed_thresholds):
    selection_scores = {}
    for name in ("boosted_trees", "random_forest"):
        validation_rows = part(rows, model_name=name, split_name="validation")
        fraud_scores = sorted(
            (r["fraud_probability"] for r in part(validation_rows, is_fraud=1)),
            reverse=True,
        )
        threshold = fixed_thresholds.get(
            name, fraud_scores[int(np.ceil(0.95 * len(fraud_scores))) - 1]
        )
        for row in part(rows, model_name=name):
            assert row["threshold"] == threshold
            assert row["flagged"] == (row["fraud_probability"] >= threshold)
        selection_scores[name] = compute_auc_from_rows(validation_rows) + np.mean(
            [p >= threshold for p in fraud_scores]
        )
    assert {row["model_name"] for row in part(rows, selected=True)} == {
        max(selection_scores, key=selection_scores.get)
    }
    assert compute_auc_from_rows(part(rows, selected=True, split_name="test")) > 0.85
    for label in (0, 1):
        split_sizes = Counter(
            row["split_name"] for row in part(rows, selected=True, is_fraud=label)
        )
        assert abs(split_sizes["validation"] - split_sizes["test"]) <= 1


def test_baseline_matches_numpy_reference(transactions, history_rows):
    complete_pdf = history_rows.dropna(subset=list(BASELINE_FEATURES))
    is_train = (complete_pdf[TIME] < CUTOFF).to_numpy()
    features = complete_pdf[list(BASELINE_FEATURES)].to_numpy(float)
    x = np.c_[
        (features - features[is_train].min(0)) / np.ptp(features[is_train], axis=0),
        np.ones(len(features)),
    ]
    y = complete_pdf.is_fraud.to_numpy(int)[is_train]
    weight = (len(y) / (2 * np.bincount(y)))[y]
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x[is_train] @ beta))
        hessian = (x[is_train].T * (weight * p * (1 - p))) @ x[is_train] + penalty
        beta -= np.linalg.solve(
            hessian, x[is_train].T @ (weight * (p - y)) + penalty @ beta
        )

    scores_df, report = fit_baseline(transactions)
    expected = dict(
        zip(complete_pdf.row_id[~is_train], 1 / (1 + np.exp(-x[~is_train] @ beta)))
    )
    assert dict(scores_df.drop("is_fraud").collect()) == pytest.approx(
        expected, rel=1e-7
    )
    assert report["test_auc"] == pytest.approx(
        compute_auc_from_rows(collect_rows(scores_df))
    )


def test_newtons_method_matches_spark_ml(spark):
    df = spark.range(2000, numPartitions=3).select(
        randn(1).alias("x"), rand(2).alias("y")
    )
    df = df.withColumn("label", (col("x") + randn(3) > 1).cast("int"))
    coefficients = fit_logistic(df, col("label"), lit(1), [col("x"), col("y")])
    estimator = LogisticRegression(regParam=1 / 2000, standardization=False, tol=1e-12)
    model = estimator.fit(df.withColumn("features", array_to_vector(array("x", "y"))))
    assert coefficients == pytest.approx(
        [model.intercept, *model.coefficients], abs=1e-5
    )


def test_outlier_has_shorter_path_length_than_inliers():
    rng = np.random.default_rng(0)
    sample = np.r_[rng.normal(size=(255, 3)), [[9.0, 9.0, 9.0]]]
    lengths = np.mean(
        [path_lengths(build_tree(sample, rng), sample) for _ in range(50)], axis=0
    )
    assert lengths.argmin() == 255 and lengths[255] < 0.4 < 0.9 < np.median(lengths)
    for rows in (np.ones((1, 3)), np.ones((50, 3))):
        assert path_lengths(build_tree(rows, rng), rows) == pytest.approx(1)


def test_anomaly_threshold_matches_training_fraud_rate(anomalies, history_rows):
    train_rows = part(anomalies.values(), in_training=True)
    threshold = np.quantile([row["anomaly_score"] for row in train_rows], 5 / 6)
    assert all(
        row["is_anomaly"] == (row["anomaly_score"] > threshold)
        for row in anomalies.values()
    )
    assert all(0 < row["anomaly_score"] <= 1 for row in anomalies.values())
    holdout_ids = anomalies.keys() & set(
        history_rows[history_rows[TIME] >= CUTOFF].row_id
    )
    assert (
        compute_auc_from_rows([anomalies[key] for key in holdout_ids], "anomaly_score")
        > 0.6
    )
