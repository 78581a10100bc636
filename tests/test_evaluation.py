"""Tests for approximate AUC, sampled stability metrics and the metrics ledger."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from swipelens.evaluation.curves import AUC_TOLERANCE, approx_roc_auc
from swipelens.evaluation.ledger import evaluate_and_record, open_ledger
from swipelens.evaluation.scores import read_holdout
from swipelens.evaluation.stability import measure_stability
from swipelens.sources.tables import read_table
from tests.support import compute_auc_from_rows, collect_by_key, collect_rows


def generate_synthetic_scores(spark, num_rows, fraud_every):
    label = (col("id") % fraud_every == 0).cast("int")
    noise = pmod(F.hash("id"), lit(1000)) / 1000
    return spark.range(num_rows).withColumns(
        {
            "model_version": lit("v"),
            "is_fraud": label,
            "fraud_probability": 0.7 * noise + 0.3 * label,
        }
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_auc_is_within_tolerance_for_tied_and_clustered_scores(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows_by_model = defaultdict(list)
    for row in collect_rows(read_holdout(spark, data_dir)):
        rows_by_model[row["model_version"]].append(row)
    estimates = collect_by_key(approx_roc_auc(spark, data_dir), "model_version")
    assert estimates.keys() == rows_by_model.keys()
    for version, rows in rows_by_model.items():
        fraud_count = sum(row["is_fraud"] for row in rows)
        estimate = estimates[version]
        assert (estimate["fraud_count"], estimate["legit_count"]) == (
            fraud_count,
            len(rows) - fraud_count,
        )
        exact_auc = compute_auc_from_rows(rows) if 0 < fraud_count < len(rows) else 0
        assert estimate["auc_estimate"] == pytest.approx(exact_auc, abs=AUC_TOLERANCE)


def test_stability_metrics_are_null_when_no_sample_contains_fraud(spark):
    scores_df = generate_synthetic_scores(spark, 20_000, fraud_every=20_000)
    rows = measure_stability(scores_df, "id", samples=2, size=3).collect()
    assert [row[2:] for row in rows] == [(None,) * 6] * 5


def test_evaluations_are_appended_to_the_ledger(spark, awkward_dir, tmp_path):
    ledger = open_ledger(spark, str(tmp_path / "ledger"))
    ledger.append(read_table(spark, awkward_dir, "model_metrics"))
    before = collect_by_key(ledger.read(), "id")
    results = collect_by_key(
        evaluate_and_record(read_holdout(spark, awkward_dir), ledger), "model_version"
    )
    after = collect_by_key(ledger.read(), "id")
    assert {key: after.pop(key) for key in before} == before and min(after) > max(
        before
    )
    assert {
        row["model_version"]: float(row["auc_score"]) for row in after.values()
    } == {version: round(row["auc_score"], 4) for version, row in results.items()}
