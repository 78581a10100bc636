"""Column-level profiling for any table: null counts, distinct counts, distribution and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from swipelens.functions.numbers import (
    iqr_bounds,
    null_to_zero,
    percentage,
    is_numeric_string,
)
from swipelens.operators.selection import create_literal_frame, stack_rows
from swipelens.operators.statistics import Quantile, table_statistics
from swipelens.sources.tables import ROW_ID, read_transactions

FIRST_VALUES = 3
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
# An HLL sketch with 2**14 registers estimates distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The rank error of the approximate quartiles is at most 0.1% of the row count.
QUARTILE_SKETCH_ACCURACY = 1000


def data_columns(df: DataFrame) -> dict[str, Column]:
    """Return all columns except the row ID, keyed by name."""
    return {name: col(f"`{name}`") for name in df.columns if name != ROW_ID}


def numeric_columns(df: DataFrame) -> dict[str, Column]:
    schema = df.schema
    return {
        name: column
        for name, column in data_columns(df).items()
        if isinstance(schema[name].dataType, NumericType)
    }


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts for all columns in a single scan."""
    columns = data_columns(df)
    dtypes = dict(df.dtypes)
    # Unpivot into one value column per data type to preserve types; the other columns stay null.
    distinct_types = dict.fromkeys(["string", *(dtypes[name] for name in columns)])
    value_cols = {dtype: f"slot_{index}" for index, dtype in enumerate(distinct_types)}
    null_cols = {
        value_col: lit(None).cast(dtype) for dtype, value_col in value_cols.items()
    }
    unpivot_expr = stack_rows(
        {
            "column_name": lit(name),
            "present": column.isNotNull(),
            **null_cols,
            value_cols[dtypes[name]]: column,
        }
        for name, column in columns.items()
    )
    is_present = col("present")
    row_count = col("count")
    counts_df = (
        df.select(unpivot_expr)
        .groupBy("column_name", "present", *null_cols)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(when(is_present, row_count)).alias("non_null_count"),
            F.sum(when(~is_present, row_count)).alias("missing_count"),
            count_if(is_present).alias("distinct_count"),
            bool_and(is_numeric_string(col(value_cols["string"]))).alias("all_numbers"),
        )
    )

    string_cols = [column.cast("string") for column in columns.values()]
    ordered_df = df.orderBy(ROW_ID) if ROW_ID in dtypes else df
    first_rows = ordered_df.limit(FIRST_VALUES).select(*string_cols).collect()
    metadata_df = create_literal_frame(
        df.sparkSession,
        (
            {
                "column_name": name,
                "data_type": dtypes[name],
                "first_values": [row[i] for row in first_rows],
            }
            for i, name in enumerate(columns)
        ),
        "column_name string, data_type string, first_values array<string>",
    )
    non_null_count = null_to_zero(col("non_null_count"))
    null_count = null_to_zero(col("missing_count"))
    is_string = col("data_type") == "string"
    return metadata_df.join(counts_df, "column_name", "left").select(
        "column_name",
        "data_type",
        non_null_count.alias("non_null_count"),
        null_count.alias("missing_count"),
        percentage(null_count, non_null_count + null_count)
        .cast("double")
        .alias("missing_pct"),
        null_to_zero(col("distinct_count")).alias("distinct_count"),
        when(is_string, coalesce("all_numbers", lit(True))).alias("could_be_numeric"),
        "first_values",
    )


def estimate_profile(df: DataFrame) -> DataFrame:
    """Estimate distinct counts and quartiles with fixed-size sketches (one scan, no row shuffle)."""
    numeric_cols = numeric_columns(df)

    def build_aggregates(name: str, column: Column) -> dict[str, Column]:
        hashed = when(column.isNotNull(), xxhash64(column))
        quartiles = (
            percentile_approx(
                column, list(QUARTILES.values()), QUARTILE_SKETCH_ACCURACY
            )
            if name in numeric_cols
            else lit(None)
        ).cast("array<double>")
        return {
            "column_name": lit(name),
            "non_null_count": count(column),
            "distinct_estimate": hll_sketch_estimate(
                hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
            ),
            **{quartile: quartiles[index] for index, quartile in enumerate(QUARTILES)},
        }

    return df.agg(
        stack_rows(build_aggregates(*item) for item in data_columns(df).items())
    )


def describe_numbers(df: DataFrame) -> DataFrame:
    """Compute exact summary statistics and 1.5 IQR outlier counts for each numeric column."""
    columns = numeric_columns(df)
    names_by_alias = {f"value_{index}": name for index, name in enumerate(columns)}
    numeric_df = df.select(
        *(
            columns[name].cast("double").alias(alias)
            for alias, name in names_by_alias.items()
        )
    )
    stats = table_statistics(
        numeric_df,
        {
            f"{alias}_{q}": Quantile(alias, p)
            for alias in names_by_alias
            for q, p in QUARTILES.items()
        },
    )

    def build_aggregates(alias: str) -> dict[str, Column]:
        quartiles = {q: stats[f"{alias}_{q}"].cast("double") for q in QUARTILES}
        lower, upper = iqr_bounds(quartiles["q1"], quartiles["q3"])
        outlier_count = count_if(~col(alias).between(lower, upper))
        return {
            "column_name": lit(names_by_alias[alias]),
            "value_count": count(alias),
            "mean_value": avg(alias),
            "std_value": stddev_samp(alias),
            "min_value": F.min(alias),
            **quartiles,
            "max_value": F.max(alias),
            "lower_bound": lower,
            "upper_bound": upper,
            "outlier_count": outlier_count,
            "outlier_pct": try_divide(100 * outlier_count, count("*")),
        }

    return numeric_df.agg(stack_rows(map(build_aggregates, names_by_alias)))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every transaction column: data type, null count, distinct count and first values."""
    return profile_columns(read_transactions(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles of every transaction column in a single scan."""
    return estimate_profile(read_transactions(spark, data_dir))


def numeric_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric transaction column and count its outliers."""
    return describe_numbers(read_transactions(spark, data_dir))
