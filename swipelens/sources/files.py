"""Transaction file readers and writers that infer the format from the file extension."""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    to_json,
    unix_micros,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    NumericType,
    StringType,
    TimestampType,
)

from swipelens.concurrency import run_concurrently
from swipelens.functions.numbers import finite_or_null, parse_double, parse_whole
from swipelens.functions.times import from_epoch_micros, parse_local_timestamp
from swipelens.operators.selection import create_literal_frame
from swipelens.paths import exists, has_unrelated_files
from swipelens.scratch import (
    materialize,
    materialize_with_metrics,
    move_table,
    temporary_tables,
)
from swipelens.session import apply_default_settings
from swipelens.sources.tables import FIELD_NAMES, LABEL, ROW_ID, TRANSACTION_TYPES
from swipelens.sources.text_files import CSV_OPTIONS, read_csv, read_json_records

log = logging.getLogger(__name__)

FORMATS = ("csv", "json", "parquet")
# Default names given to an exported DataFrame index column when it is read back.
INDEX_COLUMNS = ("_c0", "Unnamed: 0")
ZIP_COLUMNS = ("zip", "merch_zipcode")


def extension(path: str) -> str:
    return PurePosixPath(path).suffix.lstrip(".").lower()


def load_transactions(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a CSV, JSON or Parquet source as typed transactions. Malformed records are rejected.

    Use ``swipelens.sources.deliveries`` to quarantine malformed CSV lines instead.
    """
    file_format = extension(path)
    if file_format not in FORMATS:
        raise ValueError(
            f"Cannot load {path}: the extension must be one of {', '.join(FORMATS)}"
        )
    _require_source(spark, path)
    if file_format == "parquet":
        typed_df = conform_schema(
            apply_default_settings(spark).read.parquet(path, **options)
        )
        return typed_df if ROW_ID in typed_df.columns else store_with_row_ids(typed_df)
    read_fn = read_csv if file_format == "csv" else read_json_records
    return store_with_row_ids(
        conform_schema(read_fn(apply_default_settings(spark), path, **options))
    )


def ingest_json(spark: SparkSession, path: str) -> DataFrame:
    """Materialize JSON files with exactly the transaction columns, matched by exact field name."""
    _require_source(spark, path)
    schema = ", ".join(f"`{name}` string" for name in (ROW_ID, *FIELD_NAMES.values()))
    typed_df = conform_schema(
        read_json_records(apply_default_settings(spark), path, schema)
    )
    df, metrics = materialize_with_metrics(typed_df, rows=count("*"))
    log.info(
        "Loaded %d rows of %d columns from %s",
        metrics["rows"] or 0,
        len(df.columns),
        path,
    )
    return df


def load_first_available(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load transactions from the first path that exists."""
    for path in paths:
        if exists(spark, path):
            return load_transactions(spark, path)
    raise FileNotFoundError(f"None of these sources exists: {', '.join(paths)}")


def conform_schema(raw_df: DataFrame) -> DataFrame:
    """Rename and cast known columns to the standard schema; invalid values become null.

    Index columns are dropped. Unknown columns are preserved, and missing columns are not added.
    """
    renamed_df = raw_df.drop(*INDEX_COLUMNS).withColumnsRenamed(
        {
            field: column
            for column, field in FIELD_NAMES.items()
            if column not in raw_df.columns
        }
    )
    target_types = {ROW_ID: "bigint", **TRANSACTION_TYPES}
    return renamed_df.withColumns(
        {
            field.name: _cast_column(
                field.name, field.dataType, target_types[field.name]
            )
            for field in renamed_df.schema
            if field.name in target_types
        }
    )


def store_with_row_ids(transactions_df: DataFrame) -> DataFrame:
    """Add row IDs if absent and materialize, so the source is read once and the IDs stay stable."""
    if ROW_ID not in transactions_df.columns:
        transactions_df = transactions_df.select(
            monotonically_increasing_id().alias(ROW_ID), "*"
        )
    return materialize(transactions_df)


def with_missing_columns(transactions_df: DataFrame) -> DataFrame:
    """Add any missing transaction columns as typed nulls."""
    existing_cols = set(transactions_df.columns)
    return transactions_df.withColumns(
        {
            column: lit(None).cast(data_type)
            for column, data_type in TRANSACTION_TYPES.items()
            if column not in existing_cols
        }
    )


def export(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    disposable: bool = False,
) -> DataFrame:
    """Write CSV if the path ends in ``.csv`` and Parquet otherwise, overwriting any prior export.

    An existing export is not overwritten until all new rows have been materialized. In CSV,
    arrays and structs are serialized as JSON. Returns a DataFrame that reads the exported files.

    Set ``disposable`` if ``frame`` is a materialized scratch table that will not be read again.
    Where possible, its files are moved to ``path`` instead of being rewritten.
    """
    file_format, options = (
        ("csv", CSV_OPTIONS) if extension(path) == "csv" else ("parquet", {})
    )
    if file_format == "csv":
        nested_cols = (
            field.name
            for field in frame.schema
            if not isinstance(field.dataType, AtomicType)
        )
        frame = frame.withColumns({name: to_json(f"`{name}`") for name in nested_cols})
    spark = frame.sparkSession
    can_move = disposable and file_format == "parquet" and not partition_by
    moved = can_move and move_table(frame, path)
    if not moved:
        needs_staging = not can_move and exists(spark, f"{path}/*")
        with temporary_tables(spark):
            writer = _safe_overwrite_writer(
                materialize(frame) if needs_staging else frame, path
            )
            writer.options(**options).save(
                path, file_format, partitionBy=[*partition_by]
            )
    reader = spark.read.schema(frame.schema).options(**options, multiLine=True)
    return reader.format(file_format).load(path)


def export_all(tables: Mapping[str, DataFrame], output_dir: str) -> list[DataFrame]:
    """Export DataFrames concurrently, each to ``<output_dir>/<name>``."""
    export_tasks = [
        partial(export, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return run_concurrently(next(iter(tables.values())).sparkSession, *export_tasks)


def write_json(spark: SparkSession, document: Mapping, path: str) -> None:
    """Write one small JSON document to any file system accessible to Spark."""
    json_df = create_literal_frame(
        spark, [{"value": json.dumps(document, default=str)}], "value string"
    )
    _safe_overwrite_writer(json_df, path).text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first().value)


def _require_source(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot load {path}: it does not exist")


def _safe_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains unrelated files."""
    if has_unrelated_files(frame.sparkSession, path):
        raise FileExistsError(
            f"Cannot write to {path}: it holds files that are not an export"
        )
    return frame.write.mode("overwrite")


def _cast_column(name: str, source_type: DataType, target_type: str) -> Column:
    value = col(name)
    text = col(name).cast("string")
    if target_type == "double":
        return (
            finite_or_null(value.cast(target_type))
            if isinstance(source_type, NumericType)
            else parse_double(text)
        )
    if source_type.simpleString() == target_type:
        return value
    if target_type == "timestamp_ntz":
        if isinstance(source_type, TimestampType):
            return from_epoch_micros(unix_micros(value))
        return (
            parse_local_timestamp(value)
            if isinstance(source_type, StringType)
            else value.cast(target_type)
        )
    if target_type == "string":
        if not isinstance(source_type, NumericType):
            return text
        digits = value.try_cast("decimal(38,0)").cast("string")
        width = greatest(length(digits), lit(5 if name in ZIP_COLUMNS else 0))
        return lpad(digits, width, "0")
    int_value = parse_whole(text, target_type)
    return (
        coalesce(int_value, text.try_cast("boolean").cast(target_type))
        if name == LABEL
        else int_value
    )
