"""Validation and duplicate detection for scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, md5, to_json, when

from swipelens.functions.json_text import with_exact_numbers
from swipelens.functions.numbers import null_to_false, is_whole
from swipelens.functions.text import matching_condition_names
from swipelens.operators.lookup import join_lookup
from swipelens.operators.selection import with_column_computed_once
from swipelens.scratch import materialize, new_scratch_path
from swipelens.sources.files import export
from swipelens.sources.messages import (
    NUMERIC_FIELDS,
    TEXT_FIELDS,
    decode_requests,
    with_json_object,
)
from swipelens.sources.tables import read_table


def check_requests(messages_df: DataFrame) -> DataFrame:
    """Decode messages and add ``accepted`` and ``bad_fields`` (null for unparseable payloads)."""
    field_checks = {
        field: col(field).isNotNull() for field in sorted(NUMERIC_FIELDS + TEXT_FIELDS)
    }
    field_checks |= {
        "amt": null_to_false(col("amt") > 0),
        "city_pop": null_to_false(is_whole(col("city_pop"))),
    }
    invalid_fields = matching_condition_names(
        {field: ~is_valid for field, is_valid in field_checks.items()}
    )
    checked_df = with_column_computed_once(
        decode_requests(messages_df),
        "bad_fields",
        when(col("readable"), invalid_fields),
    )
    return checked_df.withColumn(
        "accepted", null_to_false(array_size("bad_fields") == 0)
    )


def validate_requests(messages_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Return one validation result per message and quarantine rejected ones with their payload."""
    rejected_payload = when(~col("accepted"), col("payload")).alias("payload")
    results_df = materialize(
        check_requests(messages_df)
        .select("message_id", "readable", "bad_fields", "accepted", rejected_payload)
        .distinct()
    )
    export(results_df.filter(~col("accepted")).drop("accepted"), quarantine_path)
    return results_df.drop("payload")


def fingerprint_requests(messages_df: DataFrame) -> DataFrame:
    """Return each message's content hash, with the first message ID and count for that hash.

    Spark serializes a variant with sorted keys and consistent escaping. It would round some
    numbers, so those are normalized as text before parsing.
    """
    normalized_payload = with_exact_numbers(col("payload"))
    parsed_df = with_json_object(
        messages_df, "request", normalized_payload, "transaction variant"
    )
    content_df = with_column_computed_once(
        parsed_df, "content", to_json("request.transaction")
    )
    fingerprints_df = materialize(
        content_df.filter(col("content").startswith("{"))
        .select("message_id", md5("content").alias("fingerprint"))
        .distinct()
    )
    counts_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("message_id").alias("first_message_id"), count("*").alias("same_count")
    )
    return join_lookup(
        fingerprints_df, materialize(counts_df), ["fingerprint"], "message_id"
    )


def validate_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the 19-field schema and list its invalid fields."""
    messages_df = read_table(spark, data_dir, "stream_messages")
    return validate_requests(messages_df, new_scratch_path(spark, "refused-requests"))


def request_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify duplicate requests by content, regardless of JSON formatting."""
    return fingerprint_requests(read_table(spark, data_dir, "stream_messages"))
