"""Pearson correlations using pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    hour,
    month,
    row_number,
    sqrt,
    try_divide,
    when,
)

from swipelens.features.age import AGE_COL, with_age
from swipelens.features.location import distance_km
from swipelens.functions.numbers import clamp, null_to_false
from swipelens.operators.selection import alias_columns, create_literal_frame
from swipelens.sources.tables import LABEL, TIME, read_transactions

STRONG_CORRELATION_THRESHOLD = 0.7

_PAIR_SCHEMA = "column_a string, column_b string"
_PAIR_SUMS_SCHEMA = f"""{_PAIR_SCHEMA}, rows double, product double,
    a_sum double, a_squares double, a_min double, a_max double,
    b_sum double, b_squares double, b_min double, b_max double"""


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column pair's correlation, or null if either is constant on their shared rows.

    Each task computes partial sums per pair using matrix products. Values are mean-centred
    first to limit precision loss for columns with a large mean and low variance.
    """
    names = sorted(columns)
    numeric_df = df.select(*(col(name).cast("double") for name in names))
    means = np.array(numeric_df.agg(*map(avg, names)).first(), dtype=float)
    a, b = np.triu_indices(len(names), 1)
    pairs = {"column_a": [names[i] for i in a], "column_b": [names[i] for i in b]}

    def compute_pair_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = np.column_stack(batch.columns) - means
            valid_mask = ~np.isnan(centred)
            x = np.where(valid_mask, centred, 0.0)
            present = valid_mask.astype(float)
            pair_stats = {"rows": present.T @ present, "product": x.T @ x}
            # Entry [i, j] aggregates column j over the rows where column i is not missing.
            column_stats = {
                "sum": present.T @ x,
                "squares": present.T @ x**2,
                "min": np.array(
                    [np.fmin.reduce(centred[k], initial=np.inf) for k in valid_mask.T]
                ),
                "max": np.array(
                    [np.fmax.reduce(centred[k], initial=-np.inf) for k in valid_mask.T]
                ),
            }
            yield pa.record_batch(
                pairs
                | {name: matrix[a, b] for name, matrix in pair_stats.items()}
                | {f"a_{name}": matrix[b, a] for name, matrix in column_stats.items()}
                | {f"b_{name}": matrix[a, b] for name, matrix in column_stats.items()}
            )

    correlations = (
        numeric_df.mapInArrow(compute_pair_sums, _PAIR_SUMS_SCHEMA)
        .groupBy(*pairs)
        .agg(
            F.sum("rows").cast("long").alias("pair_count"),
            _pearson().alias("correlation"),
        )
    )
    pair_rows = (dict(zip(pairs, pair)) for pair in combinations(names, 2))
    all_pairs = create_literal_frame(df.sparkSession, pair_rows, _PAIR_SCHEMA)
    return all_pairs.join(correlations, list(pairs), "left").fillna({"pair_count": 0})


def rank_target_correlations(
    correlations: DataFrame, target: str, rank_col: str
) -> DataFrame:
    """Rank the correlations that involve ``target`` by descending absolute value."""
    a = col("column_a")
    b = col("column_b")
    correlation = col("correlation")
    is_rankable = ((a == target) | (b == target)) & correlation.isNotNull()
    window = Window.partitionBy(is_rankable).orderBy(
        F.abs(correlation).desc(), when(a == target, b).otherwise(a)
    )
    return correlations.withColumn(
        rank_col, when(is_rankable, row_number().over(window))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the numeric features and the fraud label, and flag strong ones."""
    derived_cols = {
        "hour": hour(TIME),
        "month": month(TIME),
        "distance_km": distance_km(),
        "age": col(AGE_COL),
    }
    source_cols = ("amt", "city_pop", LABEL, "lat", "long", "merch_lat", "merch_long")
    variables = with_age(read_transactions(spark, data_dir)).select(
        *source_cols, *alias_columns(derived_cols)
    )
    is_strong = null_to_false(F.abs("correlation") > STRONG_CORRELATION_THRESHOLD)
    correlations = compute_correlations(variables, variables.columns).withColumn(
        "is_strong", is_strong
    )
    return rank_target_correlations(correlations, LABEL, "fraud_rank")


def _pearson() -> Column:
    row_count = F.sum("rows")

    def sum_squared_deviations(side: str) -> Column:
        sum_squares = F.sum(f"{side}_squares")
        total = F.sum(f"{side}_sum")
        has_variance = F.min(f"{side}_min") < F.max(f"{side}_max")
        return when(has_variance, sum_squares - try_divide(total**2, row_count))

    comoment = F.sum("product") - try_divide(F.sum("a_sum") * F.sum("b_sum"), row_count)
    return clamp(
        try_divide(
            comoment, sqrt(sum_squared_deviations("a") * sum_squared_deviations("b"))
        ),
        -1,
        1,
    )
