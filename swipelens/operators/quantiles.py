"""Exact, linearly interpolated quantiles.

Spark's ``percentile`` collects every distinct value of a group in one task. These functions
compute value counts first, then locate the target ranks using running totals over slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when

from swipelens.operators.running import Sum, with_running_aggregates
from swipelens.operators.slices import Slices
from swipelens.scratch import materialize_with_metrics

VALUE, WEIGHT = "value", "weight"


def value_counts(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return one row per group and non-null ``VALUE``, with its row count as ``WEIGHT``."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, col(value_col).cast("double").alias(VALUE))
        .agg(F.sum(weight_col or lit(1)).alias(WEIGHT))
    )


def with_ranks(counts_df: DataFrame, slices: Slices, **extra_totals: str) -> DataFrame:
    """Add per-group counts of rows with a smaller value (``below``) and of all rows (``total``)."""
    totals = {
        name: Sum(column) for name, column in {"total": WEIGHT, **extra_totals}.items()
    }
    return with_running_aggregates(counts_df, slices, {"below": Sum(WEIGHT)}, totals)


def ranked_values(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Compute ranked value counts for each group in a single pass over ``df``."""
    counts_df, metrics = materialize_with_metrics(
        value_counts(df, by, value_col, weight_col), rows=count("*")
    )
    return with_ranks(counts_df, Slices.fit(counts_df, by, [VALUE], metrics["rows"]))


def quantile(probability: float) -> Column:
    """Return an aggregate expression that computes a quantile from a group's ranked values."""
    rows_below = col("below")
    position = (col("total") - 1) * probability

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(rows_below <= rank, col(VALUE)))

    lower = value_at_rank(floor(position))
    upper = value_at_rank(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group with non-null values, with one column per named quantile."""
    return (
        ranked_values(df, by, value_col, weight_col)
        .groupBy(*by)
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )
