"""Tests for multi-stage batch jobs."""

import csv
import json
from collections import Counter

import pytest
from swipelens.plans.splits import export_with_splits
from swipelens.scratch import temporary_tables
from swipelens.sources.files import read_json
from swipelens.sources.tables import read_table, read_transactions
from tests.support import (
    collect_by_key,
)

STAGES = ["ingestion", "validation", "cleaning", "feature_engineering", "export"]


def test_splits_are_stratified_disjoint_and_complete(spark, awkward_dir, tmp_path):
    transactions_df = read_transactions(spark, awkward_dir)
    rows_by_id = collect_by_key(
        export_with_splits(transactions_df, str(tmp_path)), "row_id"
    )
    sizes = Counter((row["is_fraud"], row["split_name"]) for row in rows_by_id.values())
    assert all((label in (0, 1)) == (split is not None) for label, split in sizes)
    for label in (0, 1):
        expected_size = (
            sum(
                size for (group_label, _), size in sizes.items() if group_label == label
            )
            / 5
        )
        assert (
            abs(sizes[label, "test"] - expected_size) < 1
            and abs(sizes[label, "validation"] - expected_size) < 1
        )
    for split in ("train", "validation", "test"):
        exported_rows = collect_by_key(
            spark.read.parquet(str(tmp_path / f"{split}.parquet")), "row_id"
        )
        assert exported_rows.keys() == {
            key for key, row in rows_by_id.items() if row["split_name"] == split
        }
    summary = read_json(spark, str(tmp_path / "summary.json"))
    assert summary["row_count"] == len(rows_by_id) == transactions_df.count()
    assert (
        "distance_km" in summary["numeric_columns"] and "job" in summary["text_columns"]
    )
    assert spark.read.csv(
        str(tmp_path / "transactions.csv"), header=True
    ).count() == len(rows_by_id)
