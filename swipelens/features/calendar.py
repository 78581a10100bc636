"""Calendar and time-of-day features derived from the transaction timestamp."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    quarter,
    weekday,
    when,
)

from swipelens.functions.json_text import literal
from swipelens.functions.numbers import clamp, flag
from swipelens.functions.times import (
    completed_years,
    is_business_hour,
    is_night,
    is_weekend,
    parse_date,
)
from swipelens.operators.selection import alias_columns
from swipelens.sources.messages import decode_requests
from swipelens.sources.tables import ROW_ID, TIME, read_table, read_transactions

# Period of each cyclical calendar field.
CYCLE_PERIODS = {"hour": 24, "day_of_week": 7, "month": 12}
# Default age for requests without a valid date of birth, and the cap on computed ages.
DEFAULT_AGE, MAX_AGE = 35, 120


def basic_time_columns() -> dict[str, Column]:
    """Return the four time features required for scoring."""
    event_time = col(TIME)
    return {
        "hour": F.hour(event_time),
        "day_of_week": weekday(event_time),
        "is_weekend": flag(is_weekend(event_time)),
        "is_night": flag(is_night(event_time)),
    }


def calendar_columns() -> dict[str, Column]:
    """Return calendar fields, time-of-day and time-of-month flags, and cyclical encodings."""
    time_cols = basic_time_columns()
    hour, day = time_cols["hour"], dayofmonth(TIME)
    columns = {
        "hour": hour,
        "day_of_week": time_cols["day_of_week"],
        "day_of_month": day,
        "month": month(TIME),
        "quarter": quarter(TIME),
        "is_weekend": time_cols["is_weekend"],
        "is_night": time_cols["is_night"],
        "is_late_night": time_cols["is_night"],
        "is_business_hours": flag(is_business_hour(hour)),
        "is_early_morning": flag(hour.between(6, 9)),
        "is_evening": flag(hour.between(18, 22)),
        "is_month_start": flag(day <= 3),
        "is_mid_month": flag(day.between(14, 16)),
        "is_month_end": flag(day >= 28),
    }
    for field, period in CYCLE_PERIODS.items():
        for trig_fn in (math.sin, math.cos):
            # Cardinality is low, so a lookup is cheaper than computing and rounding per row.
            lookup = [
                round(trig_fn(math.tau * step / period), 9) + 0.0
                for step in range(period + 1)
            ]
            columns[f"{field}_{trig_fn.__name__}"] = literal(lookup, "array<double>")[
                columns[field]
            ]
    return columns


def request_time_columns() -> dict[str, Column]:
    """Return time features and the cardholder's age at ``received_at`` for decoded requests.

    The time features are null if the timestamp is missing or invalid.
    """
    time_cols = {
        name: when(col(TIME).isNotNull(), c) for name, c in basic_time_columns().items()
    }
    age = completed_years(parse_date(col("dob")), col("received_at").cast("date"))
    return time_cols | {"age": coalesce(clamp(age, 0, MAX_AGE), lit(DEFAULT_AGE))}


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar fields, time-of-day and time-of-month flags, and cyclical encodings."""
    return read_transactions(spark, data_dir).select(
        ROW_ID, *alias_columns(calendar_columns())
    )


def request_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive time and age features from raw requests, whose timestamps may include a time zone."""
    requests = decode_requests(read_table(spark, data_dir, "stream_messages"))
    features = alias_columns(request_time_columns())
    return requests.dropna(subset="sent").select("message_id", *features).distinct()
