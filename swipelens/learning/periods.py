"""Cutoff dates for time-based splits: train on earlier data and evaluate on later data."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from swipelens.functions.times import moment
from swipelens.sources.tables import TIME

TRAINING_END = date(2024, 9, 1)
VALIDATION_END = date(2024, 11, 1)


def is_before(cutoff: date) -> Column:
    """Check if ``TIME`` is before ``cutoff``. Null timestamps give null and match neither split."""
    return col(TIME) < moment(cutoff)
