"""Histograms, value frequencies and hourly time series."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, lit, pmod, weekday

from swipelens.analysis.fraud_rates import fraud_aggregates
from swipelens.features.age import AGE_COL, with_age
from swipelens.features.location import distance_km
from swipelens.functions.numbers import bin_number
from swipelens.functions.times import from_epoch_micros
from swipelens.operators.running import Sum, with_running_aggregates
from swipelens.operators.selection import alias_columns, stack_rows
from swipelens.operators.slices import Slices
from swipelens.operators.statistics import table_statistics
from swipelens.scratch import materialize
from swipelens.sources.tables import LABEL, is_fraud, read_labelled, read_transactions

RATE_BINS = 20
MIN_DISTANCE_BIN_ROWS = 10


def compute_histograms(
    labelled: DataFrame,
    measures: Mapping[str, tuple[Column, int]],
    right_closed: bool = False,
) -> DataFrame:
    """Count rows per class and equal-width bin for each (column, bin count) in ``measures``.

    Both classes use the same bin edges, so their histograms can be overlaid.
    """
    values = labelled.select(
        LABEL, *alias_columns({name: m[0] for name, m in measures.items()})
    )
    bounds = table_statistics(
        values,
        {f"{name}_min": F.min(name) for name in measures}
        | {f"{name}_max": F.max(name) for name in measures},
    )

    def build_bin_columns(name: str) -> dict[str, Column]:
        num_bins = measures[name][1]
        min_value, max_value = (
            bounds[f"{name}_{stat}"].cast("double") for stat in ("min", "max")
        )
        bin_index = bin_number(col(name), min_value, max_value, num_bins, right_closed)
        bin_start = min_value + bin_index * (max_value - min_value) / num_bins
        return {"measure": lit(name), "bin_no": bin_index, "bin_start": bin_start}

    return (
        values.select(LABEL, stack_rows(map(build_bin_columns, measures)))
        .filter(col("bin_no").isNotNull())
        .groupBy("measure", LABEL, "bin_no", "bin_start")
        .agg(count("*").alias("row_count"))
    )


def rank_value_counts(
    df: DataFrame, column_limits: Mapping[str, int | None]
) -> DataFrame:
    """Rank each given column's values by frequency, up to its limit (None keeps all values)."""
    string_df = df.select(*(col(name).cast("string") for name in column_limits))
    counts = materialize(
        string_df.unpivot([], list(column_limits), "column_name", "column_value")
        .filter(col("column_value").isNotNull())
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"), (-count("*")).alias("rarity"))
    )
    slices = Slices.fit(counts, ["column_name"], ["rarity", "column_value"])
    ranked = with_running_aggregates(
        counts, slices, {"ahead": Sum(lit(1))}, {"total": Sum("row_count")}
    )
    for name, limit in column_limits.items():
        if limit is not None:
            ranked = ranked.filter(
                (col("column_name") != name) | (col("ahead") < limit)
            )
    return ranked.select(
        "column_name",
        "column_value",
        "row_count",
        (col("row_count") / col("total")).alias("row_share"),
        (col("ahead") + 1).cast("int").alias("value_rank"),
    )


def count_by_hour(transactions: DataFrame) -> DataFrame:
    """Count transactions, including unlabelled ones, per UTC hour. Empty hours are omitted."""
    epoch_seconds = col("unix_time")
    hour_start = from_epoch_micros(col("hour_second") * 1_000_000)
    return (
        transactions.filter(epoch_seconds.isNotNull())
        .groupBy((epoch_seconds - pmod(epoch_seconds, lit(3600))).alias("hour_second"))
        .agg(
            count("*").alias("transaction_count"),
            count_if(is_fraud()).alias("fraud_count"),
        )
        .select(
            hour_start.alias("hour_start"),
            hour(hour_start).alias("hour"),
            weekday(hour_start).alias("day_of_week"),
            "transaction_count",
            "fraud_count",
        )
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class histograms of amount, distance and age with shared bin edges."""
    measures = {
        "amount": (col("amt"), 30),
        "distance": (distance_km(), 50),
        "age": (col(AGE_COL), 30),
    }
    return compute_histograms(with_age(read_labelled(spark, data_dir)), measures)


def fraud_rate_by_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud rate by amount bin and by distance bin, excluding sparse distance bins."""
    measures = {
        "amount": (col("amt"), RATE_BINS),
        "distance": (distance_km(), RATE_BINS),
    }
    has_min_rows = col("transaction_count") >= MIN_DISTANCE_BIN_ROWS
    return (
        compute_histograms(read_labelled(spark, data_dir), measures, right_closed=True)
        .groupBy("measure", "bin_no", "bin_start")
        .agg(*fraud_aggregates(weight="row_count"))
        .filter((col("measure") != "distance") | has_min_rows)
    )


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance, category distribution and the top ten states by transaction count."""
    column_limits = {LABEL: None, "category": None, "state": 10}
    return rank_value_counts(read_transactions(spark, data_dir), column_limits)


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly transaction and fraud counts based on the epoch timestamps."""
    return count_by_hour(read_transactions(spark, data_dir))
