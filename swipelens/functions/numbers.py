"""Numeric parsing and arithmetic that returns null or zero where Spark would raise an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    floor,
    lit,
    rint,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_numeric_string(text: Column) -> Column:
    return text.rlike(DECIMAL_NUMBER)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number. Return null for other input, e.g. ``NaN`` or ``$41.20``."""
    return when(is_numeric_string(text), finite_or_null(text.try_cast("double")))


def parse_whole(text: Column, data_type: str) -> Column:
    """Parse an integer in any decimal notation, e.g. ``1.0`` or ``1e3``.

    Return null if the value is not an integer or overflows ``data_type``.
    """
    magnitude = F.abs(text.try_cast("double"))
    decimal_value = text.try_cast("decimal(38,18)")
    fallback = when(magnitude == 0, lit(0)).when(
        magnitude.between(1, 1e19),
        when(decimal_value % 1 == 0, decimal_value.try_cast(data_type)),
    )
    return when(is_numeric_string(text), coalesce(text.try_cast(data_type), fallback))


def is_whole(number: Column) -> Column:
    return number == rint(number)


def null_to_false(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def null_to_zero(number: Column) -> Column:
    return coalesce(number, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 where it is undefined."""
    return null_to_zero(try_divide(numerator, denominator))


def stable_stddev(column: str, population: bool = False) -> Column:
    """Return the standard deviation, forced to exactly 0 for a constant column.

    This keeps callers from dividing by floating-point noise.
    """
    stddev = stddev_pop(column) if population else stddev_samp(column)
    return stddev * flag(F.min(column) < F.max(column))


def decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide using decimal arithmetic so that exact halves round correctly."""
    return try_divide(numerator.cast("decimal(26,6)"), denominator)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a decimal percentage of ``total``, rounded half up to two places."""
    return F.round(decimal_ratio(part * 100, total), 2)


def clamp(
    value: Column, min_value: Column | float, max_value: Column | float
) -> Column:
    """Clamp the value to the given range, preserving nulls."""
    return (
        when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )


def band(value: Column, upper_bounds: Mapping[str, float]) -> Column:
    """Return the label of the right-closed bin containing the value. Values <= 0 map to null."""
    label = when(value <= 0, lit(None).cast("string"))
    for name, upper_bound in upper_bounds.items():
        label = label.when(value <= upper_bound, name)
    return label


def iqr_bounds(
    q1: Column, q3: Column, lower_factor: float = 1.5, upper_factor: float = 1.5
) -> tuple[Column, Column]:
    """Return outlier bounds at multiples of the IQR, rounded to remove floating-point noise."""
    iqr = q3 - q1
    return F.round(q1 - lower_factor * iqr, 6), F.round(q3 + upper_factor * iqr, 6)


def bin_number(
    value: Column,
    min_value: Column,
    max_value: Column,
    bins: int,
    right_closed: bool = False,
) -> Column:
    """Return the value's zero-based index in equal-width bins from ``min_value`` to ``max_value``."""
    position = try_divide(bins * (value - min_value), max_value - min_value)
    bin_index = ceil(position) - 1 if right_closed else floor(position)
    return when(value.isNotNull(), clamp(null_to_zero(bin_index), 0, bins - 1)).cast(
        "int"
    )
