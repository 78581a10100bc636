"""Ingestion of delivered CSV files whose headers vary between files.

A delivery is a table of lines: ``line_id``, ``file_name`` and ``line_text``, where a file's lowest
``line_id`` is its header. Spark's CSV reader applies one column order to all files, so this module
maps fields using each file's own header. Lines are parsed in their existing partitions, regardless
of file size.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from swipelens.functions.numbers import parse_double, parse_whole
from swipelens.functions.text import csv_fields, csv_value, quotes_are_closed
from swipelens.functions.times import parse_time
from swipelens.operators.lookup import join_lookup
from swipelens.operators.running import Sum, with_running_aggregates
from swipelens.operators.selection import with_column_computed_once, alias_columns
from swipelens.operators.slices import Slices
from swipelens.scratch import materialize, new_scratch_path
from swipelens.session import apply_default_settings
from swipelens.sources.files import export_all, extension
from swipelens.sources.tables import FIELD_NAMES, SCHEMAS, TRANSACTION_TYPES, read_table


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery's lines from a ``.parquet`` table of lines or from the raw CSV files."""
    reader = apply_default_settings(spark).read
    if extension(path) == "parquet":
        return reader.schema(SCHEMAS["transaction_files"]).parquet(path)
    block_keys = ["file_name", "block_start"]
    raw_df = materialize(
        reader.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("scan_id"),
            col("value").alias("line_text"),
        )
    )
    # Scan IDs are consecutive within a file block, but blocks are read in arbitrary order.
    blocks_df = materialize(
        raw_df.groupBy(*block_keys).agg(
            count("*").alias("lines"), F.min("scan_id").alias("first")
        )
    )
    offsets_df = with_running_aggregates(
        blocks_df, Slices.fit(blocks_df, [], block_keys), {"earlier": Sum("lines")}
    ).select(*block_keys, (col("earlier") - col("first")).alias("shift"))
    return join_lookup(raw_df, materialize(offsets_df), block_keys, "scan_id").select(
        (col("scan_id") + col("shift")).alias("line_id"), "file_name", "line_text"
    )


class Delivery:
    """Parser that splits a delivery's lines into headers, records and malformed lines."""

    def __init__(self, lines: DataFrame):
        header_lines_df = lines.groupBy("file_name").agg(
            F.min("line_id").alias("header_id"),
            min_by("line_text", "line_id").alias("text"),
        )
        header_names = transform(csv_fields(col("text")), csv_value)
        self.headers = materialize(
            header_lines_df.select(
                "file_name", "header_id", header_names.alias("header_names")
            )
        )
        layouts_df = self.headers.select(
            "file_name",
            "header_id",
            size("header_names").alias("field_count"),
            transform(
                lit(list(FIELD_NAMES.values())),
                lambda field: array_position("header_names", field).cast("int") - 1,
            ).alias("positions"),
        )
        body_df = join_lookup(lines, layouts_df, ["file_name"], "line_id").filter(
            "line_id != header_id"
        )
        line = col("line_text")
        self._body = with_column_computed_once(
            body_df, "fields", when(quotes_are_closed(line), csv_fields(line))
        )

    def fields(self) -> DataFrame:
        """Return well-formed lines with one string column per transaction field, null if empty."""
        field_exprs = {
            column: get("fields", col("positions")[index])
            for index, column in enumerate(FIELD_NAMES)
        }
        return (
            self._body.filter(_malformed_reason().isNull())
            .select("line_id", "file_name", *alias_columns(field_exprs))
            .withColumns({name: csv_value(col(name)) for name in field_exprs})
        )

    def records(self) -> DataFrame:
        """Return well-formed lines as typed transactions, with ``line_id`` and ``file_name``."""
        return cast_fields(self.fields())

    def malformed(self) -> DataFrame:
        """Return malformed lines with their rejection reason."""
        checked_df = self._body.select(
            "line_id", "file_name", "line_text", _malformed_reason().alias("reason")
        )
        return checked_df.filter(col("reason").isNotNull())


def cast_fields(df: DataFrame) -> DataFrame:
    """Cast string fields to their declared types; unparseable values become null."""
    parsers = {
        "timestamp_ntz": parse_time,
        "double": parse_double,
        "int": partial(parse_whole, data_type="int"),
        "bigint": partial(parse_whole, data_type="bigint"),
    }
    target_types = {
        name: dtype for name, dtype in TRANSACTION_TYPES.items() if dtype in parsers
    }
    return df.withColumns(
        {name: parsers[dtype](col(name)) for name, dtype in target_types.items()}
    )


def ingest(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write a delivery's ``transactions`` and ``quarantine`` tables under ``output_dir``."""
    delivery = Delivery(lines)
    tables = {"transactions": delivery.records(), "quarantine": delivery.malformed()}
    return export_all(tables, output_dir)[0]


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files into one typed table and quarantine malformed lines."""
    return ingest(
        read_table(spark, data_dir, "transaction_files"),
        new_scratch_path(spark, "ingested"),
    )


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's malformed lines so that the sender can correct them."""
    return Delivery(read_table(spark, data_dir, "transaction_files")).malformed()


def _malformed_reason() -> Column:
    actual_count = size("fields")
    expected_count = col("field_count")
    return (
        when(col("fields").isNull(), "unclosed_quote")
        .when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
    )
