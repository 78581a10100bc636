"""Transaction amount distributions and the financial impact of fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, stddev_pop, when

from swipelens.functions.numbers import iqr_bounds, null_to_zero, safe_divide
from swipelens.functions.text import currency
from swipelens.operators.lookup import join_lookup
from swipelens.operators.quantiles import (
    VALUE,
    WEIGHT,
    quantile,
    value_counts,
    with_ranks,
)
from swipelens.operators.selection import alias_columns, stack_rows
from swipelens.operators.slices import Slices
from swipelens.operators.statistics import Quantile, table_statistics
from swipelens.scratch import materialize
from swipelens.sources.tables import (
    LABEL,
    class_segments,
    is_fraud,
    is_legitimate,
    read_transactions,
)


def describe_amounts(transactions: DataFrame) -> DataFrame:
    """Summarise amounts for all, fraudulent and legitimate rows, filling null statistics with 0."""
    segments = {
        name: when(condition, col("amt"))
        for name, condition in class_segments().items()
    }
    amounts = transactions.select(*alias_columns(segments))
    quartiles = {"q25": 0.25, "median_amount": 0.5, "q75": 0.75}
    stats = table_statistics(
        amounts,
        {
            f"{s}_{name}": Quantile(s, p)
            for s in segments
            for name, p in quartiles.items()
        },
    )
    segment_stats = (
        {
            "segment": lit(segment),
            "amount_count": count(segment),
            "mean_amount": avg(segment),
            "std_amount": stddev_pop(segment),
            "min_amount": F.min(segment),
            **{name: stats[f"{segment}_{name}"].cast("double") for name in quartiles},
            "max_amount": F.max(segment),
        }
        for segment in segments
    )
    return amounts.agg(stack_rows(segment_stats)).fillna(0)


def compute_box_plot_stats(
    transactions: DataFrame, dimensions: tuple[str, ...] = (LABEL, "category")
) -> DataFrame:
    """Compute amount quartiles, whiskers and outlier counts with a single scan of the input."""
    group_cols = ["dimension", "group_value"]
    groups = stack_rows(
        {"dimension": lit(name), "group_value": col(name).cast("string")}
        for name in dimensions
    )
    stacked = transactions.select("amt", groups).filter(col("group_value").isNotNull())
    counts = materialize(value_counts(stacked, group_cols, "amt"))
    quartiles = {
        "q1": quantile(0.25),
        "median_amount": quantile(0.5),
        "q3": quantile(0.75),
    }
    ranked = with_ranks(counts, Slices.fit(counts, group_cols, [VALUE]))
    group_quartiles = materialize(
        ranked.groupBy(*group_cols).agg(*alias_columns(quartiles))
    )

    amount = col(VALUE)
    in_bounds = amount.between(*iqr_bounds(col("q1"), col("q3")))
    return (
        join_lookup(counts, group_quartiles, group_cols, VALUE)
        .groupBy(*group_cols)
        .agg(
            F.sum(WEIGHT).alias("amount_count"),
            *(F.max(name).alias(name) for name in quartiles),
            F.min(when(in_bounds, amount)).alias("lower_whisker"),
            F.max(when(in_bounds, amount)).alias("upper_whisker"),
            null_to_zero(F.sum(when(~in_bounds, col(WEIGHT)))).alias("outlier_count"),
        )
    )


def compute_fraud_impact(transactions: DataFrame) -> DataFrame:
    """Return one row of volumes and mean amounts. Unlabelled rows count only towards totals."""
    fraud_amount = when(is_fraud(), col("amt"))
    volume = null_to_zero(F.sum("amt"))
    fraud_volume = null_to_zero(F.sum(fraud_amount))
    return transactions.agg(
        count("*").alias("total_transactions"),
        count_if(is_fraud()).alias("fraud_transactions"),
        safe_divide(count_if(is_fraud()), count("*")).alias("fraud_rate"),
        volume.alias("total_volume"),
        fraud_volume.alias("fraud_volume"),
        null_to_zero(avg(fraud_amount)).alias("avg_fraud_amount"),
        avg(when(is_legitimate(), col("amt"))).alias("avg_normal_amount"),
        when(volume > 0, fraud_volume / volume)
        .otherwise(0.0)
        .alias("fraud_amount_ratio"),
        currency(fraud_volume).alias("fraud_volume_text"),
    )


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics of transaction amounts, overall and by class."""
    return describe_amounts(read_transactions(spark, data_dir))


def amount_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report box plot statistics of transaction amounts by class and by category."""
    return compute_box_plot_stats(read_transactions(spark, data_dir))


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the financial impact of fraud: volumes, average amounts and share of volume lost."""
    return compute_fraud_impact(read_transactions(spark, data_dir))
