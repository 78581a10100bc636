"""Date and time functions for timezone-naive timestamps (``timestamp_ntz``).

Nothing here uses Spark's timezone-aware timestamp type, so results never depend on the session
or system time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    datediff,
    dayofmonth,
    expr,
    lit,
    make_dt_interval,
    minute,
    month,
    regexp_extract,
    weekday,
    when,
    year,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"
_ZONE = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"


def moment(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, converting timezone-aware values to UTC first."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    return moment(datetime.now(UTC))


def hours(count: int | Column) -> Column:
    return make_dt_interval(lit(0), lit(count))


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return when(text.rlike(rf"\A{_DATE} {_CLOCK}\z"), text.try_cast("timestamp_ntz"))


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as local time. A UTC offset is accepted but ignored."""
    pattern = rf"\A({_DATE}[ T]{_CLOCK}(?:\.\d+)?){_ZONE}?\z"
    return regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def zone_offset_micros(text: Column) -> Column:
    """Return the UTC offset of an ISO 8601 timestamp in microseconds, or 0 if it has none."""
    offset_text = regexp_extract(text, r"([+-]\d\d:\d\d)\z", 1)
    # A failed cast throws an exception internally, and most timestamps have no offset.
    offset = when(offset_text != "", offset_text.try_cast("interval hour to minute"))
    return coalesce(call_function("div", offset, expr(_MICROSECOND)), lit(0))


def epoch_micros(ts: Column) -> Column:
    return call_function("div", ts - moment(_EPOCH), expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    return moment(_EPOCH) + expr(_MICROSECOND) * micros


def truncate(ts: Column, grain: str) -> Column:
    """Truncate a timestamp to the start of its ``minute``, ``hour`` or ``day``."""
    time_parts = {"day": [], "hour": [F.hour(ts)], "minute": [F.hour(ts), minute(ts)]}[
        grain
    ]
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(lit(0), *time_parts)


def is_night(ts: Column) -> Column:
    return ~F.hour(ts).between(6, 22)


def is_weekend(ts: Column) -> Column:
    return weekday(ts) >= 5


def is_business_hour(hour: Column) -> Column:
    return hour.between(9, 17)


def age_in_years(dob: Column, as_of: date) -> Column:
    """Compute fractional age from a date-of-birth string, or null if the date is invalid."""
    return datediff(lit(as_of.isoformat()).cast("date"), parse_date(dob)) / 365.25


def completed_years(dob: Column, as_of: Column) -> Column:
    """Compute age in whole years. In non-leap years a 29 February birthday falls on 1 March."""

    def month_day(day: Column) -> Column:
        return month(day) * 100 + dayofmonth(day)

    return year(as_of) - year(dob) - (month_day(as_of) < month_day(dob)).cast("int")
