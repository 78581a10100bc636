"""Test class balancing and sampling for exact sizes, uniformity and partition independence."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from swipelens.analysis.geography import map_sample
from swipelens.learning.balancing import (
    oversample,
    oversample_fraud,
    stratified_folds,
    undersample,
    undersample_legitimate,
)
from swipelens.plans.splits import export_analysis_splits
from swipelens.sources.tables import read_transactions, table_path
from tests.support import collect_by_key, collect_rows


def classes(spark, fraud_count, legit_count):
    df = spark.range(fraud_count + legit_count).toDF("row_id")
    return df.withColumn("is_fraud", (col("row_id") < fraud_count).cast("int"))


@pytest.mark.parametrize(
    "query",
    [undersample_legitimate, oversample_fraud, map_sample, export_analysis_splits],
)
def test_sampling_is_independent_of_partitioning_and_row_order(
    spark, medium_dir, tmp_path, query
):
    shuffled_df = (
        read_transactions(spark, medium_dir).repartition(5).sortWithinPartitions("amt")
    )
    shuffled_df.write.parquet(table_path(tmp_path, "card_transactions"))
    assert collect_by_key(query(spark, medium_dir), "row_id") == collect_by_key(
        query(spark, str(tmp_path)), "row_id"
    )


@pytest.mark.parametrize(
    ("frauds", "legitimate", "kept"), [(40, 9000, 200), (40, 90, 90), (0, 9, 0)]
)
def test_undersampling_keeps_up_to_five_legitimate_rows_per_fraud(
    spark, frauds, legitimate, kept
):
    class_counts = Counter(
        row.is_fraud
        for row in undersample(classes(spark, frauds, legitimate)).collect()
    )
    assert (class_counts[1], class_counts[0]) == (frauds, kept)


def test_undersampling_is_uniform_across_id_ranges(spark):
    sampled_rows = (
        undersample(classes(spark, 1000, 50_000)).filter("is_fraud = 0").collect()
    )
    decile_counts = Counter((row.row_id - 1000) // 5000 for row in sampled_rows)
    assert len(decile_counts) == 10 and all(
        420 < count < 580 for count in decile_counts.values()
    )


@pytest.mark.parametrize(
    ("frauds", "legitimate"), [(7, 100), (2, 5001), (9, 4), (0, 5), (5, 0)]
)
def test_oversampling_balances_classes(spark, frauds, legitimate):
    df = classes(spark, frauds, legitimate)
    balanced_df, copies_col = oversample(df)
    expected_counts = dict(df.select("row_id", copies_col).collect())
    assert Counter(row.row_id for row in balanced_df.collect()) == expected_counts
    assert sum(expected_counts.values()) == legitimate + (
        max(frauds, legitimate) if frauds else 0
    )


def test_stratified_folds_split_each_class_evenly(spark):
    df = classes(spark, 11, 100)
    fold_sizes = Counter(
        map(tuple, df.select("is_fraud", stratified_folds(df, 3)).collect())
    )
    assert sorted(fold_sizes.values()) == [3, 4, 4, 33, 33, 34]


def test_map_sample_returns_1000_legitimate_rows(spark, medium_dir):
    transactions = collect_by_key(read_transactions(spark, medium_dir), "row_id")
    sample = collect_rows(map_sample(spark, medium_dir))
    assert sorted(row.pop("sample_no") for row in sample) == list(range(1, 1001))
    assert all(
        (row | {"is_fraud": 0}).items() <= transactions[row["row_id"]].items()
        for row in sample
    )
