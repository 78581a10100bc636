"""Row selection and reshaping: top-k, deduplication by key and stacking."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, struct

from swipelens.functions.json_text import literal_rows


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def first_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows for each key.

    Spark also applies the rank limit before the shuffle, so a skewed key shuffles at most
    ``limit`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def stack_rows(projections: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each row into one row per projection. All must have the same column names."""
    return inline(array(*(struct(*alias_columns(columns)) for columns in projections)))


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters and projections reuse instead of recomputing."""
    return df.withColumn(name, explode(array(expr)))


def create_literal_frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(inline(literal_rows(rows, schema)))
