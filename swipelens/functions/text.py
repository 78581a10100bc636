"""Text normalization, formatting and CSV parsing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    concat,
    format_number,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    upper,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_QUOTED_SEGMENT = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf'(?:{_QUOTED_SEGMENT}|(?!"))[^,]*+'


def normalize_text(text: Column) -> Column:
    """Trim surrounding whitespace and convert to uppercase."""
    return upper(btrim(text, lit(WHITE_SPACE)))


def currency(amount: Column) -> Column:
    """Format an amount as currency, e.g. ``$12,345.60``."""
    return concat(lit("$"), format_number(amount, 2))


def percent(share: Column, decimals: int = 2) -> Column:
    """Format a fraction as a percentage, e.g. ``3.50%``."""
    return concat(format_number(share * 100, decimals), lit("%"))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(*names), "")


def quotes_are_closed(line: Column) -> Column:
    """Check that every quoted field in a CSV line has a closing quote."""
    return ~line.contains('"') | line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def csv_value(field: Column) -> Column:
    """Unquote and unescape a field from ``csv_fields``, returning null if it is empty."""
    unquoted = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return (
        when(field.isin("", '""'), lit(None))
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )
