"""Volume and fraud rate by time, cardholder, category, merchant and card."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    hour,
    lit,
    month,
    struct,
    try_divide,
    weekday,
    when,
)

from swipelens.features.age import AGE_COL, with_age
from swipelens.functions.numbers import band, flag
from swipelens.functions.times import WEEKDAY_NAMES, is_business_hour
from swipelens.operators.quantiles import group_quantiles
from swipelens.operators.running import number_rows
from swipelens.operators.selection import first_per_key, stack_rows, top_k
from swipelens.scratch import materialize
from swipelens.sources.tables import LABEL, TIME, is_fraud, read_labelled

# Upper bound of each reported age group, in years.
AGE_GROUPS = {"18-25": 25, "26-35": 35, "36-50": 50, "51-65": 65, "65+": 100}
MIN_STATE_ROWS = 10
MIN_MERCHANT_ROWS = 5


def fraud_aggregates(weight: str | None = None) -> list[Column]:
    """Build transaction count, fraud count and fraud rate aggregates for labelled rows.

    For pre-aggregated input, ``weight`` names the column holding each row's transaction count.
    """
    if weight:
        transaction_count = F.sum(weight)
        fraud_count = F.sum(col(weight) * col(LABEL))
    else:
        transaction_count = count("*")
        fraud_count = count_if(is_fraud())
    return [
        transaction_count.alias("transaction_count"),
        fraud_count.alias("fraud_count"),
        try_divide(fraud_count, transaction_count).alias("fraud_rate"),
    ]


def fraud_rate_by(
    labelled: DataFrame,
    dimensions: Mapping[str, Column],
    group_col: str = "group_value",
    weight: str | None = None,
) -> DataFrame:
    """Compute fraud metrics for each non-null value of each dimension in a single pass."""
    groups = stack_rows(
        {"dimension": lit(name), group_col: value} for name, value in dimensions.items()
    )
    return (
        labelled.select("*", groups)
        .filter(col(group_col).isNotNull())
        .groupBy("dimension", group_col)
        .agg(*fraud_aggregates(weight))
    )


def fraud_rates_by_time(labelled: DataFrame) -> DataFrame:
    """Compute fraud metrics by time dimension. Null timestamps count only towards ``overall``."""
    time_parts = {"hour": hour(TIME), "weekday": weekday(TIME), "month": month(TIME)}
    counts = labelled.withColumns(time_parts).groupBy(*time_parts, LABEL).count()
    dimensions = {name: col(name) for name in time_parts} | {
        "business_hours": is_business_hour(col("hour")).cast("int"),
        "overall": lit(0),
    }
    label = when(
        col("dimension") == "weekday", get(lit(list(WEEKDAY_NAMES)), "group_no")
    )
    return fraud_rate_by(counts, dimensions, "group_no", weight="count").select(
        "dimension",
        "group_no",
        label.alias("group_label"),
        "transaction_count",
        "fraud_count",
        "fraud_rate",
    )


def fraud_rates_by_cardholder(labelled: DataFrame, max_jobs: int = 10) -> DataFrame:
    """Compute fraud metrics by gender, state, job and age group.

    Excludes states with too few rows and keeps only the top ``max_jobs`` jobs by fraud rate.
    """
    dimensions = {name: col(name) for name in ("gender", "state", "job")}
    dimensions["age_group"] = band(col(AGE_COL), AGE_GROUPS)
    rates = fraud_rate_by(with_age(labelled), dimensions)
    dimension = col("dimension")
    eligible = rates.filter(
        (dimension != "state") | (col("transaction_count") >= MIN_STATE_ROWS)
    )
    # Jobs share one partition key and every other group has its own, so only jobs are limited.
    partition_keys = [dimension, when(dimension != "job", col("group_value"))]
    return first_per_key(
        eligible, partition_keys, [desc("fraud_rate"), "group_value"], max_jobs
    )


def rank_categories(labelled: DataFrame) -> DataFrame:
    """Rank all categories by descending fraud rate, without normalizing their names."""
    categorized = labelled.filter(col("category").isNotNull())
    medians = group_quantiles(categorized, ["category"], "amt", {"median_amount": 0.5})
    categories = materialize(
        categorized.groupBy("category")
        .agg(*fraud_aggregates(), avg("amt").alias("avg_amount"))
        .join(medians, "category", "left")
    )
    ranked = number_rows(
        categories.withColumn("safety", -col("fraud_rate")),
        "risk_rank",
        ["safety", "category"],
    )
    return ranked.select(
        "category",
        "transaction_count",
        "fraud_count",
        (col("transaction_count") - col("fraud_count")).alias("legit_count"),
        "fraud_rate",
        "avg_amount",
        "median_amount",
        col("risk_rank").cast("int"),
    )


def rank_merchants(labelled: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top merchants by fraud rate, with summary metrics across eligible merchants.

    A merchant is eligible if it has at least ``MIN_MERCHANT_ROWS`` transactions.
    """
    eligible = materialize(
        labelled.filter(col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(*fraud_aggregates(), avg("amt").alias("avg_amount"))
        .filter(col("transaction_count") >= MIN_MERCHANT_ROWS)
    )
    overall = eligible.agg(
        struct(
            count("*").alias("eligible_merchants"),
            F.sum(flag(col("fraud_count") > 0)).alias("merchants_with_fraud"),
            avg("fraud_rate").alias("mean_merchant_rate"),
        )
    )
    riskiest = _top_by_fraud_rate(eligible, "merchant", limit)
    return riskiest.withColumn("overall", overall.scalar()).select(
        *riskiest.columns, "overall.*"
    )


def rank_cards(labelled: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top cards by fraud rate, with no minimum transaction count."""
    cards = (
        labelled.filter(col("cc_num").isNotNull())
        .groupBy("cc_num")
        .agg(*fraud_aggregates())
    )
    return _top_by_fraud_rate(cards, "cc_num", limit)


def fraud_rate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and fraud rate by hour, weekday, month and business hours, and overall."""
    return fraud_rates_by_time(read_labelled(spark, data_dir))


def fraud_rate_by_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and fraud rate by state, gender, age group and the ten riskiest jobs."""
    return fraud_rates_by_cardholder(read_labelled(spark, data_dir))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories by fraud rate, with their class counts and mean and median amounts."""
    return rank_categories(read_labelled(spark, data_dir))


def riskiest_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 merchants with the highest fraud rate, among those with enough transactions."""
    return rank_merchants(read_labelled(spark, data_dir))


def riskiest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 cards with the highest fraud rate."""
    return rank_cards(read_labelled(spark, data_dir))


def _top_by_fraud_rate(groups: DataFrame, key: str, limit: int) -> DataFrame:
    ranked = top_k(groups, limit, [desc("fraud_rate"), key], "risk_rank")
    return ranked.select(key, "risk_rank", *groups.drop(key).columns)
