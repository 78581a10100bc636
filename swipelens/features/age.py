"""Cardholder age features."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from swipelens.functions.numbers import band, flag
from swipelens.functions.times import age_in_years
from swipelens.operators.selection import alias_columns
from swipelens.operators.statistics import Quantile, Statistics, table_statistics
from swipelens.sources.tables import ROW_ID, read_transactions

AGE_COL = "customer_age"
# Compute ages as of a fixed date so that features are reproducible across runs.
AS_OF_DATE = date(2025, 1, 1)
# Upper bound of each age band, in years.
AGE_BANDS = {
    "young": 25,
    "young_adult": 35,
    "middle_aged": 50,
    "senior": 65,
    "elderly": math.inf,
}

AGE_STATISTICS = {"age_median": Quantile(AGE_COL, 0.5)}


def with_age_from_dob(transactions: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """Add ``AGE_COL``, which is null where the date of birth is missing or invalid."""
    return transactions.withColumn(AGE_COL, age_in_years(col("dob"), as_of))


def impute_age(transactions: DataFrame, stats: Statistics) -> DataFrame:
    return transactions.withColumn(AGE_COL, coalesce(AGE_COL, stats["age_median"]))


def with_age(transactions: DataFrame, as_of: date = AS_OF_DATE) -> DataFrame:
    """Add ``AGE_COL``, imputing the input's median age for missing or invalid dates of birth."""
    age_df = with_age_from_dob(transactions, as_of)
    return impute_age(age_df, table_statistics(age_df, AGE_STATISTICS))


def age_columns() -> dict[str, Column]:
    """Return the age feature expressions. The input must contain ``AGE_COL``."""
    age = col(AGE_COL)
    is_young = age < AGE_BANDS["young"]
    is_senior = age >= AGE_BANDS["senior"]
    return {
        AGE_COL: age,
        "age_category": band(age, AGE_BANDS),
        "is_young": flag(is_young),
        "is_senior": flag(is_senior),
        "is_prime_age": flag(~is_young & ~is_senior),
        "age_risk_score": when(is_young, 0.3).when(age > 70, 0.2).otherwise(0.1),
    }


def age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cardholder's age, age band, age flags and age risk score."""
    return with_age(read_transactions(spark, data_dir)).select(
        ROW_ID, *alias_columns(age_columns())
    )
