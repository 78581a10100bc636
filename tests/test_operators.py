"""Test distributed operators against brute-force reference implementations."""

import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    exp,
    lit,
    rand,
    randn,
    when,
    xxhash64,
)

from swipelens.operators.lookup import join_lookup, filter_by_batch_keys
from swipelens.operators.quantiles import group_quantiles
from swipelens.operators.running import (
    Max,
    Moments,
    Sum,
    number_rows,
    with_running_aggregates,
)
from swipelens.operators.sampling import (
    SAMPLE_NO,
    draw,
    draw_repeated_samples,
    assign_stratified_splits,
)
from swipelens.operators.slices import MAX_SLICES, SLICE, Slices
from swipelens.operators.statistics import (
    Mode,
    Quantile,
    fit_statistics,
    with_statistics,
)
from tests.support import (
    collect_by_key,
    get_physical_plan,
    collect_rows,
    create_inferred_df,
)


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows: about half share a hot key, and a third of those share a timestamp."""
    rng = random.Random(1)
    return [
        {
            "id": row_id,
            "key": rng.choice(
                ("hot", "hot", "hot", None, "a", f"k{rng.randrange(50)}")
            ),
            "time": rng.choice((7, rng.randrange(100), -rng.randrange(100))),
            "value": rng.choice((None, 1e9, 1e9 + rng.random())),
        }
        for row_id in range(1500)
    ]


def test_slice_size_is_bounded_under_key_and_timestamp_skew(
    spark, skewed, cluster_sized
):
    df = create_inferred_df(spark, skewed)
    sliced_rows = collect_rows(Slices.fit(df, ["key"], ["time", "id"]).assign(df))
    assert (
        max(Counter((row["key"], row[SLICE]) for row in sliced_rows).values())
        < len(skewed) / 16
    )
    hot_key_rows = sorted(
        (row["time"], row["id"], row[SLICE])
        for row in sliced_rows
        if row["key"] == "hot"
    )
    assert [row[2] for row in hot_key_rows] == sorted(row[2] for row in hot_key_rows)


def test_running_aggregates_match_brute_force(spark, skewed, cluster_sized):
    df = create_inferred_df(spark, skewed)
    running_aggs = {
        "rows": Sum(lit(1)),
        "largest": Max("value"),
        "moments": Moments("value"),
    }
    result_df = with_running_aggregates(
        df, Slices.fit(df, ["key"], ["time", "id"]), running_aggs, {"all": Sum("id")}
    )
    results_by_id = collect_by_key(
        result_df.withColumn("std", Moments.sample_deviation(col("moments"))), "id"
    )
    for row in skewed:
        group = [other for other in skewed if other["key"] == row["key"]]
        preceding_rows = [
            other
            for other in group
            if (other["time"], other["id"]) < (row["time"], row["id"])
        ]
        values = [
            other["value"] for other in preceding_rows if other["value"] is not None
        ]
        actual = results_by_id[row["id"]]
        assert (actual["rows"], actual["largest"]) == (
            len(preceding_rows),
            max(values, default=None),
        )
        assert actual["all"] == sum(other["id"] for other in group)
        expected_std = (
            pytest.approx(np.std(values, ddof=1), abs=1e-5) if len(values) > 1 else None
        )
        assert actual["std"] == expected_std


def test_moments_merge_in_linear_time_at_max_slices(spark):
    df = spark.range(2 * MAX_SLICES).withColumn(
        "value", 1e9 + col("id") * col("id") % 97
    )
    key_hash = df.select(xxhash64(lit(0))).first()[0]
    slices = Slices(
        [], ["id"], [Row(_key=key_hash, id=2 * i) for i in range(1, MAX_SLICES)]
    )
    start_time = time.monotonic()
    result_df = with_running_aggregates(
        df, slices, {"earlier": Moments("value")}, {"all": Moments("value")}
    )
    last_row = result_df.orderBy(desc("id")).first()
    assert time.monotonic() - start_time < 60
    values = np.arange(2 * MAX_SLICES) ** 2 % 97
    for moments, window_values in (
        (last_row.earlier, values[:-1]),
        (last_row.all, values),
    ):
        expected = (
            len(window_values),
            1e9 + window_values.mean(),
            window_values.var() * len(window_values),
        )
        assert moments == pytest.approx(expected, rel=1e-9)


def test_number_rows_orders_strings_by_code_point(spark, cluster_sized):
    words = [
        f"{prefix}{n}"
        for prefix in ("", "a", "Z", "é", "\uffee", "\U0001f600")
        for n in range(30)
    ]
    numbered_df = number_rows(
        create_inferred_df(spark, [{"word": word} for word in words]), "n", ["word"]
    )
    assert dict(numbered_df.collect()) == {
        word: n for n, word in enumerate(sorted(words), start=1)
    }


@pytest.mark.parametrize("sliced", [False, True])
def test_table_quantiles_are_exact_after_range_narrowing(spark, request, sliced):
    if sliced:
        request.getfixturevalue("cluster_sized")
    df = spark.range(0, 30_001, numPartitions=7).select(
        exp(randn(1) * 5).alias("skewed"),
        col("id").alias("sorted"),
        when(col("id") % 3 > 0, F.round(randn(2))).alias("tied"),
        when(col("id") % 14 == 0, rand(3)).alias("sparse"),
        lit(None).cast("double").alias("absent"),
    )
    pdf = df.toPandas()
    quantiles = {
        f"{name}_{percentile}": Quantile(name, percentile / 100)
        for name in df.columns
        for percentile in (0, 25, 50, 95, 100)
    }
    for name, value in fit_statistics(df, quantiles).items():
        expected = (
            pdf[quantiles[name].column]
            .astype(float)
            .quantile(quantiles[name].probability)
        )
        assert value == (
            None if np.isnan(expected) else pytest.approx(expected, rel=1e-12)
        ), name


def test_weighted_quantiles_match_quantiles_of_repeated_rows(
    spark, skewed, cluster_sized
):
    weighted_df = create_inferred_df(spark, skewed).withColumn(
        "copies", col("id") % 4 + 1
    )
    actual = dict(
        group_quantiles(weighted_df, ["key"], "time", {"q": 0.3}, "copies").collect()
    )
    for key, value in actual.items():
        times = [
            r["time"] for r in skewed if r["key"] == key for _ in range(r["id"] % 4 + 1)
        ]
        assert value == pytest.approx(np.quantile(times, 0.3))


def test_group_statistics_are_joined_to_every_row(spark):
    texts = {"a": ["y", "x", "y", "x", None], "b": [None]}
    rows = [
        {"group": g, "text": text, "n": n}
        for g in texts
        for n, text in enumerate(texts[g])
    ]
    aggs = {"mode": Mode("text"), "median": Quantile("n", 0.5), "rows": count("*")}
    joined_df, stats = with_statistics(
        create_inferred_df(spark, rows), aggs, ["group"], "n"
    )
    actual = Counter(map(tuple, joined_df.select("group", *stats.values()).collect()))
    assert actual == {("a", "x", 2.0, 5): 5, ("b", None, 0.0, 1): 1}


def test_small_lookup_uses_broadcast_join(spark, skewed):
    joined_df = join_lookup(
        create_inferred_df(spark, skewed),
        create_inferred_df(spark, [{"key": "a", "x": 1}]),
        ["key"],
        "id",
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_large_lookup_uses_salted_join_and_preserves_rows(spark, skewed, cluster_sized):
    names = {"hot": "H", "a": "A", "unused": "U"}
    lookup_df = create_inferred_df(
        spark, [{"key": key, "name": name} for key, name in names.items()]
    )
    joined_df = join_lookup(create_inferred_df(spark, skewed), lookup_df, ["key"], "id")
    assert "Broadcast" not in get_physical_plan(
        joined_df
    ) and "_salt" in get_physical_plan(joined_df)
    assert collect_by_key(joined_df, "id") == {
        row["id"]: row | {"name": names.get(row["key"])} for row in skewed
    }
    assert filter_by_batch_keys(joined_df, lookup_df, "key").count() == sum(
        row["key"] in names for row in skewed
    )


def test_stratified_splits_have_exact_sizes_and_follow_draw_order(spark):
    df = spark.range(60_000).select(
        "id", (col("id") % 10 == 0).cast("int").alias("class")
    )
    split_sizes = {0: [0, 12_345, 1], 1: [5_999, 50]}
    draw_col = draw("id", "test", 1)
    split_col = assign_stratified_splits(df, "class", draw_col, lambda _: split_sizes)
    splits_pdf = df.select(
        "class", draw_col.alias("draw"), split_col.alias("part")
    ).toPandas()
    counts = splits_pdf.groupby(["class", "part"]).size().to_dict()
    assert counts == {
        (0, 1): 12_345,
        (0, 2): 1,
        (0, 3): 41_654,
        (1, 0): 5_999,
        (1, 1): 1,
    }
    assert (
        splits_pdf.sort_values("draw")
        .groupby("class")["part"]
        .is_monotonic_increasing.all()
    )


def test_repeated_samples_have_expected_size_and_low_overlap(spark):
    df = spark.range(5_010).withColumn("group", col("id") < 10)
    grouped_samples = draw_repeated_samples(df, ["group"], 3, 100, "id").groupBy(
        "group", SAMPLE_NO
    )
    samples = {
        (row[0], row[1]): frozenset(row[2])
        for row in grouped_samples.agg(collect_list("id")).collect()
    }
    assert {key: len(ids) for key, ids in samples.items()} == {
        (is_small, sample_no): 10 if is_small else 100
        for is_small in (True, False)
        for sample_no in (1, 2, 3)
    }
    assert len(samples[False, 1] & samples[False, 2]) < 15
