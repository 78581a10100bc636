"""Features derived from card and merchant transaction history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, hour, month, try_divide, when, year

from swipelens.features.age import AS_OF_DATE
from swipelens.functions.times import MICROS_PER_HOUR, epoch_micros, parse_date
from swipelens.operators.running import Max, Moments, Sum, with_running_aggregates
from swipelens.operators.slices import Slices
from swipelens.sources.tables import LABEL, ROW_ID, TIME, read_transactions

HISTORY_FEATURES = (
    "transaction_time",
    "transaction_std",
    "transaction_avg",
    "age",
    "day",
    "month",
    "hour",
)

# Key column and statistics to compute for each entity.
POINT_IN_TIME_SPECS = {
    "card": ("cc_num", ("count", "amt_mean", "amt_std", "amt_max", "fraud_rate")),
    "merchant": ("merchant", ("count", "amt_mean", "fraud_rate")),
}
POINT_IN_TIME_FEATURES = tuple(
    f"{entity}_prior_{stat}"
    for entity, (_, stat_names) in POINT_IN_TIME_SPECS.items()
    for stat in stat_names
)

_TIME_ORDER_COLS = ("_time", ROW_ID)


def add_card_history(
    transactions: DataFrame, as_of_year: int = AS_OF_DATE.year
) -> DataFrame:
    """Add hours since the card's previous transaction, its amount stats, age and calendar fields."""
    timestamped_df = _with_epoch_micros(transactions)
    event_time = col("_time")
    slices = Slices.fit(timestamped_df, ["cc_num"], _TIME_ORDER_COLS)
    history_df = with_running_aggregates(
        timestamped_df,
        slices,
        {"_previous": Max(event_time)},
        {"_amounts": Moments("amt")},
    )

    has_card = col("cc_num").isNotNull()
    amount_moments = col("_amounts")
    features = {
        "transaction_time": when(
            has_card, (event_time - col("_previous")) / MICROS_PER_HOUR
        ),
        "transaction_std": when(has_card, Moments.sample_deviation(amount_moments)),
        "transaction_avg": when(has_card, amount_moments["mean"]),
        **cardholder_and_calendar_columns(as_of_year),
    }
    return history_df.withColumns(features).drop("_time", "_previous", "_amounts")


def cardholder_and_calendar_columns(
    as_of_year: int = AS_OF_DATE.year,
) -> dict[str, Column]:
    """Return the main model's derived features that depend only on the current row."""
    return {
        "age": as_of_year - year(parse_date(col("dob"))),
        "day": dayofmonth(TIME),
        "month": month(TIME),
        "hour": hour(TIME),
    }


def add_point_in_time_features(transactions: DataFrame) -> DataFrame:
    """Add card and merchant statistics computed from prior transactions only.

    This prevents future data and the row's own label from leaking into training.
    """
    df = timestamped_df = _with_epoch_micros(transactions)
    for entity, (key_col, stat_names) in POINT_IN_TIME_SPECS.items():
        has_key_and_time = col(key_col).isNotNull() & col(TIME).isNotNull()
        amount = when(has_key_and_time, col("amt"))
        label = when(has_key_and_time, col(LABEL))
        running_aggs = {
            "_rows": Sum(has_key_and_time.cast("int")),
            "_amounts": Moments(amount),
            "_largest": Max(amount),
            "_frauds": Sum(label),
            "_labelled": Sum(label.isNotNull().cast("int")),
        }
        prior_stats = _prior_stat_columns(has_key_and_time)
        df = (
            with_running_aggregates(
                df,
                Slices.fit(timestamped_df, [key_col], _TIME_ORDER_COLS),
                running_aggs,
            )
            .withColumns(
                {f"{entity}_prior_{stat}": prior_stats[stat] for stat in stat_names}
            )
            .drop(*running_aggs)
        )
    return df.drop("_time")


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven derived features of the main model."""
    return add_card_history(read_transactions(spark, data_dir)).select(
        ROW_ID, *HISTORY_FEATURES
    )


def past_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time card and merchant statistics for each transaction."""
    return add_point_in_time_features(read_transactions(spark, data_dir)).select(
        ROW_ID, *POINT_IN_TIME_FEATURES
    )


def _with_epoch_micros(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("_time", epoch_micros(col(TIME)))


def _prior_stat_columns(has_key_and_time: Column) -> dict[str, Column]:
    amount_moments = when(has_key_and_time, col("_amounts"))
    return {
        "count": when(has_key_and_time, col("_rows")).otherwise(0),
        "amt_mean": amount_moments["mean"],
        "amt_std": Moments.sample_deviation(amount_moments),
        "amt_max": when(has_key_and_time, col("_largest")),
        "fraud_rate": when(has_key_and_time, try_divide("_frauds", "_labelled")),
    }
