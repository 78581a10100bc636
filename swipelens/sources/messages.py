"""Parsing of scoring requests of the form ``{"transaction_id": ..., "transaction": {...}}``."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    struct,
    when,
)

from swipelens.functions.numbers import parse_double
from swipelens.functions.times import parse_local_timestamp
from swipelens.operators.selection import with_column_computed_once, alias_columns
from swipelens.sources.tables import TIME

# The 19 fields of a scoring request.
NUMERIC_FIELDS = ("amt", "lat", "long", "city_pop", "merch_lat", "merch_long")
TEXT_FIELDS = (
    "cc_num",
    "merchant",
    "category",
    "first",
    "last",
    "gender",
    "street",
    "city",
    "state",
    "zip",
    "job",
    "dob",
    "merch_zipcode",
)

# Read fields as strings because producers send both quoted and unquoted numbers.
_TRANSACTION_FIELDS = ", ".join(
    f"`{field}` string" for field in (*NUMERIC_FIELDS, *TEXT_FIELDS, TIME)
)
MESSAGE_FIELDS = f"transaction_id string, transaction struct<{_TRANSACTION_FIELDS}>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def with_json_object(
    df: DataFrame, name: str, json_text: Column, schema: str
) -> DataFrame:
    """Add a struct column, null unless the text is one complete JSON object matching ``schema``."""
    return _with_json(df, name, json_text, schema, is_array=False)


def with_json_array(
    df: DataFrame, name: str, json_text: Column, schema: str
) -> DataFrame:
    """Add an array column, null unless the text is one complete JSON array of ``schema`` objects."""
    return _with_json(df, name, json_text, schema, is_array=True)


def _with_json(
    df: DataFrame, name: str, json_text: Column, schema: str, is_array: bool
) -> DataFrame:
    """Parse JSON strictly into column ``name``, rejecting trailing content.

    Spark stops parsing after the first value and would accept ``{} junk``, so the text is wrapped
    in a two-element array that ends with a sentinel. The array and sentinel use a random key, so a
    payload that closes the array early can neither forge the sentinel nor reopen the array.
    """
    sentinel_key = f"_{uuid.uuid4().hex}"
    sentinel = f'{{"{sentinel_key}":true}}'
    element_type = f"struct<{schema}, {sentinel_key} boolean>"
    if is_array:
        sentinel = f"[{sentinel}]"
        element_type = f"array<{element_type}>"
    wrapped = concat(lit(f'{{"{sentinel_key}":['), json_text, lit(f",{sentinel}]}}"))
    parsed = from_json(
        wrapped,
        f"{sentinel_key} array<{element_type}>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )

    elements = col(name)[sentinel_key]
    has_sentinel = (get(get(elements, 1), 0) if is_array else get(elements, 1))[
        sentinel_key
    ]
    is_valid = has_sentinel & col(name)["unparsed"].isNull()
    return with_column_computed_once(df, name, parsed).withColumn(
        name, when(is_valid, elements[0])
    )


def decode_requests(messages_df: DataFrame) -> DataFrame:
    """Parse each payload into request columns, with nulls for missing or invalid values.

    ``readable`` is true if the payload is a complete JSON object. ``sent`` holds the raw
    transaction fields as strings and is null if there is no transaction object. A missing
    transaction time defaults to ``received_at``.
    """
    payload = col("payload")
    request = col("_request")
    envelope = col("_envelope")
    parsed_df = with_json_object(messages_df, "_request", payload, MESSAGE_FIELDS)
    # Reparse the few failed payloads as envelopes, in case only the nested transaction is invalid.
    failed_payload = when(request.isNull(), payload)
    parsed_df = with_json_object(
        parsed_df, "_envelope", failed_payload, "transaction_id string"
    )
    requests_df = parsed_df.select(
        *messages_df.columns,
        (request.isNotNull() | envelope.isNotNull()).alias("readable"),
        coalesce(request["transaction_id"], envelope["transaction_id"]).alias(
            "transaction_id"
        ),
        request["transaction"].alias("sent"),
    )
    raw_fields = col("sent")
    event_time = when(raw_fields[TIME].isNull(), col("received_at")).otherwise(
        parse_local_timestamp(raw_fields[TIME])
    )
    typed_fields = {
        field: parse_double(raw_fields[field]) for field in NUMERIC_FIELDS
    } | {TIME: event_time}
    return with_column_computed_once(
        requests_df, "_typed", struct(*alias_columns(typed_fields))
    ).select(
        *requests_df.columns,
        "_typed.*",
        *(raw_fields[field].alias(field) for field in TEXT_FIELDS),
    )
