"""JSON number normalization and literal columns built from JSON."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    transform,
    when,
)

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_TOKEN = rf'(?s)(?:"(?:[^"\\]++|\\.)*+"?|[^"\d-]++)++|{_NUMBER}|.'


def with_exact_numbers(text: Column) -> Column:
    """Replace every number in a JSON string with the canonical form ``[0,"digits e exponent"]``.

    Equal numbers get the same representation regardless of digit count, and it cannot collide with
    any other value. The result is valid JSON if and only if the input is.
    """
    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    return array_join(transform(tokens, _normalize_number_token), "")


def _normalize_number_token(token: Column) -> Column:
    def extract_group(pattern: str) -> Column:
        return regexp_extract(token, pattern, 1)

    fraction = extract_group(r"\.(\d+)")
    raw_exponent = extract_group(r"[eE](.+)")
    digits = ltrim(concat(extract_group(r"(\d+)"), fraction), lit("0"))
    parsed_exponent = when(raw_exponent == "", lit(0)).otherwise(
        raw_exponent.try_cast("decimal(36,0)")
    )
    shift = length(digits) - length(fraction)
    exponent = coalesce(
        (parsed_exponent + shift).cast("string"), concat_ws("+", raw_exponent, shift)
    )
    normalized = concat(
        extract_group("^(-?)"), rtrim(digits, lit("0")), lit("e"), exponent
    )
    replacement = concat(
        lit('[0,"'), when(digits == "", "0").otherwise(normalized), lit('"]')
    )
    return when(token.rlike(r"\A-?\d"), replacement).otherwise(token)


def literal(value: Any, data_type: str) -> Column:
    """Build an array or map literal, passing it to Spark in one call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_rows(rows: Iterable[Mapping], schema: str) -> Column:
    """Build a literal array of structs with the given schema, e.g. ``"name string, size int"``."""
    return literal(list(rows), f"array<struct<{schema}>>")
