"""Tests for feature values and the physical plans of feature queries."""

import re

import pytest
from swipelens.features.core import core_columns, core_statistics
from swipelens.features.history import card_history_features
from swipelens.features.location import geo_features
from swipelens.learning.scaling import STANDARD, Scaler
from swipelens.operators.statistics import table_statistics
from tests.support import create_table_df, make_transactions, get_physical_plan


def test_constant_column_has_null_z_score_across_partitions(spark):
    df = create_table_df(
        spark, "card_transactions", make_transactions(*[{"amt": 0.1}] * 100)
    ).repartition(7)
    stats = table_statistics(df, core_statistics())
    assert df.select(core_columns(stats)["amt_zscore"]).distinct().collect() == [
        (None,)
    ]
    scaled_col = Scaler.fit(df, ["amt"]).scaled("amt", STANDARD)
    assert df.select(scaled_col).first()[0] == pytest.approx(0)


def test_row_features_avoid_shuffles_and_prune_unused_columns(spark, small_dir):
    plan = get_physical_plan(geo_features(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan and "cc_num" not in plan


@pytest.mark.parametrize("query", [card_history_features])
def test_card_windows_shuffle_once_by_card_and_slice(
    spark, awkward_dir, cluster_sized, query
):
    probe_side_plan = get_physical_plan(query(spark, awkward_dir)).split(
        "BroadcastExchange"
    )[0]
    (shuffle,) = re.findall(r"Exchange (.*)", probe_side_plan)
    assert "_slice" in shuffle
