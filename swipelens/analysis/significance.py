"""Statistical significance tests comparing fraudulent and legitimate transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from swipelens.functions.distributions import chi_square_tail, normal_two_sided_tail
from swipelens.functions.numbers import flag, null_to_false, null_to_zero
from swipelens.operators.running import Sum, with_running_aggregates
from swipelens.operators.slices import Slices
from swipelens.scratch import materialize
from swipelens.sources.tables import is_fraud, is_legitimate, read_labelled

SIGNIFICANCE_LEVEL = 0.05


def contingency_table(labelled: DataFrame, column: str) -> DataFrame:
    """Count fraudulent and legitimate transactions for each non-null value of a column."""
    return (
        labelled.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(
            count_if(is_fraud()).alias("frauds"),
            count_if(is_legitimate()).alias("legits"),
        )
    )


def mann_whitney(labelled: DataFrame, column: str) -> DataFrame:
    """Run a two-sided Mann-Whitney U test between classes, with tie and continuity corrections."""
    counts = materialize(contingency_table(labelled, column))
    ranked = with_running_aggregates(
        counts, Slices.fit(counts, [], [column]), {"frauds_below": Sum("frauds")}
    )
    fraud_count = col("frauds")
    legit_count = col("legits")
    tie_count = (fraud_count + legit_count).cast("double")
    totals = ranked.agg(
        null_to_zero(F.sum(legit_count)).alias("legit_count"),
        null_to_zero(F.sum(fraud_count)).alias("fraud_count"),
        null_to_zero(
            F.sum(legit_count * (col("frauds_below") + fraud_count / 2))
        ).alias("u_statistic"),
        when(count("*") > 1, F.sum(tie_count**3 - tie_count)).alias("ties"),
    )
    n1 = col("legit_count").cast("double")
    n2 = col("fraud_count").cast("double")
    n = n1 + n2
    variance = n1 * n2 / 12 * (n + 1 - try_divide("ties", n * (n - 1)))
    deviation = greatest(F.abs(col("u_statistic") - n1 * n2 / 2) - 0.5, lit(0.0))
    stats = totals.withColumn("z_score", try_divide(deviation, sqrt(variance))).drop(
        "ties"
    )
    return _with_significance(stats, normal_two_sided_tail(col("z_score")))


def chi_square(labelled: DataFrame, column: str) -> DataFrame:
    """Run a chi-square test of independence between a column and the class label.

    Applies Yates' correction to 2x2 tables.
    """
    observed = materialize(contingency_table(labelled, column))
    has_both_classes = flag((F.sum("frauds") > 0) & (F.sum("legits") > 0))
    margins = observed.agg(
        struct(
            F.sum("frauds").alias("frauds"),
            F.sum("legits").alias("legits"),
            ((count("*") - 1) * has_both_classes).alias("freedom"),
        )
    )
    margin = col("margins")
    row_total = col("frauds") + col("legits")
    correction = when(margin["freedom"] == 1, 0.5).otherwise(0.0)

    def cell_contribution(label: str) -> Column:
        expected = row_total * (margin[label] / (margin["frauds"] + margin["legits"]))
        deviation = greatest(F.abs(col(label) - expected) - correction, lit(0.0))
        return when(margin["freedom"] > 0, deviation**2 / expected)

    stats = observed.withColumn("margins", margins.scalar()).agg(
        null_to_zero(F.sum(row_total)).alias("row_count"),
        count("*").alias(f"{column}_count"),
        null_to_zero(F.max(margin["freedom"])).alias("degrees_of_freedom"),
        null_to_zero(
            F.sum(cell_contribution("frauds") + cell_contribution("legits"))
        ).alias("chi_square"),
    )
    return _with_significance(
        stats, chi_square_tail(col("chi_square"), col("degrees_of_freedom"))
    )


def amount_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether fraudulent and legitimate amounts differ, using the Mann-Whitney U test."""
    return mann_whitney(read_labelled(spark, data_dir), "amt")


def category_independence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether fraud is independent of category, using the chi-square test."""
    return chi_square(read_labelled(spark, data_dir), "category")


def _with_significance(stats: DataFrame, p_value: Column) -> DataFrame:
    p = col("p_value")
    return stats.withColumn("p_value", p_value).withColumns(
        {"p_value": F.round(p, 6), "significant": null_to_false(p < SIGNIFICANCE_LEVEL)}
    )
