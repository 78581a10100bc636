"""Reference times and lookback filters for reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from swipelens.functions.times import hours, moment
from swipelens.sources.prediction_table import PARTITION

SCORED_AT = "prediction_timestamp"


def report_time(df: DataFrame, now: datetime | None, time: str = SCORED_AT) -> Column:
    """Return ``now``, defaulting to the latest timestamp in ``df`` so reports are reproducible."""
    return df.agg(F.max(time)).scalar() if now is None else moment(now)


def filter_last_hours(
    df: DataFrame,
    lookback_hours: int,
    now: datetime | None = None,
    time: str = SCORED_AT,
) -> DataFrame:
    """Return rows strictly newer than ``lookback_hours`` hours ago, pruning older partitions."""
    cutoff = report_time(df, now, time) - hours(lookback_hours)
    if PARTITION in df.columns:
        df = df.filter(col(PARTITION) >= cutoff.cast("date"))
    return df.filter(col(time) > cutoff)


def with_prediction_date(predictions: DataFrame, date_col: str) -> DataFrame:
    """Drop predictions with a null timestamp and add the prediction date as ``date_col``."""
    scored_at = col(SCORED_AT)
    return predictions.filter(scored_at.isNotNull()).withColumn(
        date_col, scored_at.cast("date")
    )
