"""Overall data quality scores for a transaction table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
)

from swipelens.concurrency import run_concurrently
from swipelens.functions.numbers import percentage, safe_divide
from swipelens.functions.text import matching_condition_names
from swipelens.operators.selection import alias_columns
from swipelens.quality.profile import data_columns, describe_numbers, profile_columns
from swipelens.quality.rules import TRANSACTION_RULES, Rule, count_violations
from swipelens.quality.validation import out_of_range
from swipelens.scratch import new_scratch_path
from swipelens.sources.files import export, load_transactions, with_missing_columns
from swipelens.sources.tables import ROW_ID, read_transactions, table_path

HIGH_VOLUME_CARD_ROWS = 100
KEY_COLUMNS = ("amt", "category", "state", "lat", "long")
MAX_VALID_AMOUNT = 100_000

# Metric -> (penalty per unit, maximum penalty), deducted from a score of 100.
PENALTIES = {
    "missing_pct": (2, 30),
    "duplicate_pct": (1.5, 20),
    "violating_columns": (5, 25),
    "outlier_columns": (10, 25),
}
# A column is penalized if its outlier percentage exceeds this threshold.
OUTLIER_COLUMN_PCT = 10


def count_duplicates(transactions_df: DataFrame) -> DataFrame:
    """Return one row counting duplicate rows, duplicate transaction numbers and high-volume cards."""
    padded_df = with_missing_columns(transactions_df)
    distinct_count_df = transactions_df.drop(ROW_ID).distinct().agg(F.count("*"))
    high_volume_count_df = (
        padded_df.filter(col("cc_num").isNotNull())
        .groupBy("cc_num")
        .count()
        .agg(count_if(col("count") > HIGH_VOLUME_CARD_ROWS))
    )
    totals_df = padded_df.agg(
        F.count("*").alias("total_records"),
        (F.count("trans_num") - count_distinct("trans_num")).alias(
            "trans_num_duplicates"
        ),
    )
    return totals_df.select(
        "total_records",
        (col("total_records") - distinct_count_df.scalar()).alias("duplicate_records"),
        "trans_num_duplicates",
        high_volume_count_df.scalar().alias("busy_cards"),
    )


def score_dimensions(transactions_df: DataFrame) -> DataFrame:
    """Return one row with completeness, validity and consistency scores between 0 and 1."""

    def mean_pass_rate(conditions: Sequence[Column]) -> Column:
        return safe_divide(
            sum(map(count_if, conditions)), len(conditions) * F.count("*")
        )

    amount = col("amt")
    validity_checks = [
        (amount > 0) & (amount < MAX_VALID_AMOUNT),
        ~out_of_range("lat"),
        ~out_of_range("long"),
    ]
    has_null = greatest(
        *(column.isNull() for column in data_columns(transactions_df).values())
    )
    metrics_df = transactions_df.agg(
        struct(
            count_if(has_null).alias("rows_with_nulls"),
            mean_pass_rate([col(name).isNotNull() for name in KEY_COLUMNS]).alias(
                "completeness"
            ),
            mean_pass_rate(validity_checks).alias("validity"),
        )
    )
    row_count = col("total_records")
    consistency = safe_divide(row_count - col("duplicate_records"), row_count)
    overall_score = (
        col("values.completeness") + col("values.validity") + consistency
    ) / 3
    return (
        count_duplicates(transactions_df)
        .withColumn("values", metrics_df.scalar())
        .select(
            "total_records",
            "values.rows_with_nulls",
            "duplicate_records",
            "trans_num_duplicates",
            "busy_cards",
            "values.completeness",
            "values.validity",
            consistency.alias("consistency"),
            overall_score.alias("overall_score"),
        )
    )


def assess_quality(
    df: DataFrame, output_dir: str, rules: Sequence[Rule] = TRANSACTION_RULES
) -> DataFrame:
    """Write a quality score, recommendations and detail tables to ``output_dir``.

    The detail tables are ``columns`` (types and missing values), ``outliers``, ``duplicates`` and
    ``violations``. Returns the one-row ``summary``, which is empty if the input is empty.
    """
    profile_df, outliers_df, duplicates_df, violations_df = run_concurrently(
        df.sparkSession,
        lambda: export(profile_columns(df), f"{output_dir}/columns"),
        lambda: export(describe_numbers(df), f"{output_dir}/outliers"),
        lambda: export(count_duplicates(df), f"{output_dir}/duplicates"),
        lambda: export(count_violations(df, rules), f"{output_dir}/violations"),
    )

    row_count = col("total_records")
    cell_count = row_count * len(data_columns(df))
    missing_count = profile_df.agg(F.sum("missing_count")).scalar()
    outlier_pcts = transform(
        "outlier_counts", lambda count: percentage(count, row_count)
    )
    metrics = {
        "total_rows": row_count,
        "missing_pct": percentage(missing_count, cell_count).cast("double"),
        "duplicate_pct": percentage(col("duplicate_records"), row_count).cast("double"),
        "violating_columns": violations_df.agg(
            count_distinct("column_name").cast("int")
        ).scalar(),
        "outlier_columns": size(
            F.filter(outlier_pcts, lambda pct: pct > OUTLIER_COLUMN_PCT)
        ),
        "worst_outlier_pct": array_max(outlier_pcts),
    }
    metrics_df = (
        duplicates_df.filter(row_count > 0)
        .withColumn(
            "outlier_counts", outliers_df.agg(collect_list("outlier_count")).scalar()
        )
        .select(*alias_columns(metrics))
    )
    total_penalty = sum(
        least(col(name) * weight, lit(cap)) for name, (weight, cap) in PENALTIES.items()
    )
    summary_df = (
        metrics_df.withColumn("quality_score", F.round(100 - total_penalty, 6))
        .withColumn("recommendations", _recommendations())
        .drop("worst_outlier_pct")
    )
    return export(summary_df, f"{output_dir}/summary")


def quality_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the transactions' completeness, validity and consistency, and count duplicates."""
    return score_dimensions(read_transactions(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality score out of 100 for the transaction table, with recommendations."""
    transactions_df = load_transactions(
        spark, table_path(data_dir, "card_transactions")
    )
    return assess_quality(transactions_df, new_scratch_path(spark, "quality"))


def _recommendations() -> Column:
    score = col("quality_score")
    return matching_condition_names(
        {
            "impute": col("missing_pct") > 5,
            "deduplicate": col("duplicate_pct") > 1,
            "validate": col("violating_columns") > 0,
            "review_outliers": col("worst_outlier_pct") > 15,
            "clean": score < 70,
            "improve": (score >= 70) & (score < 85),
        }
    )
