"""The main batch job, applied independently to each file in a delivery.

Each stage runs once, grouped by file, instead of looping over the files. This uses the whole
cluster whether a delivery contains one huge file or a million small ones.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    size,
    when,
)

from swipelens.features.builder import add_features
from swipelens.functions.numbers import null_to_zero
from swipelens.operators.lookup import join_lookup
from swipelens.operators.selection import stack_rows
from swipelens.quality.cleaning import clean
from swipelens.quality.validation import InvalidInput, validate_files
from swipelens.scratch import materialize, new_scratch_path, temporary_tables
from swipelens.sources.deliveries import Delivery, cast_fields
from swipelens.sources.files import export
from swipelens.sources.tables import ROW_ID, read_table

log = logging.getLogger(__name__)

_FILE_KEYS = ("file_name",)


def prepare_delivery(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Export the prepared rows of all valid files; raise ``InvalidInput`` if no file is valid.

    Returns one row per file and stage reached, with the stage's output row count.
    """
    delivery = Delivery(lines_df)
    fields_df = materialize(delivery.fields().withColumnRenamed("line_id", ROW_ID))
    validation_df = materialize(validate_files(delivery.headers, fields_df))
    file_count, passed_count = validation_df.agg(count("*"), count_if("passed")).first()
    if not passed_count:
        raise InvalidInput(
            f"None of the {file_count} delivered files passed validation"
        )

    with temporary_tables(lines_df.sparkSession):
        with_status_df = join_lookup(
            cast_fields(fields_df),
            validation_df.select(*_FILE_KEYS, "passed"),
            _FILE_KEYS,
            ROW_ID,
        )
        cleaned_df = clean(
            with_status_df.filter("passed").drop("passed"), by=_FILE_KEYS
        ).rows
        exported_df = export(
            add_features(materialize(cleaned_df), by=_FILE_KEYS), output_path
        )
    log.info(
        "Found %d files, processed %d and wrote %d rows",
        file_count,
        passed_count,
        exported_df.count(),
    )

    written_counts_df = exported_df.groupBy(*_FILE_KEYS).agg(
        count("*").alias("written")
    )
    return _stage_rows(validation_df.join(written_counts_df, list(_FILE_KEYS), "left"))


def prepare_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare each delivered file independently, skip invalid files and report stage results."""
    lines_df = read_table(spark, data_dir, "transaction_files")
    return prepare_delivery(lines_df, new_scratch_path(spark, "prepared-delivery"))


def _stage_rows(files_df: DataFrame) -> DataFrame:
    passed = col("passed")
    record_count = col("record_count")
    written_count = null_to_zero(col("written"))
    stage_row_counts = {
        "ingestion": record_count,
        "validation": when(passed, record_count).otherwise(0),
        "cleaning": written_count,
        "feature_engineering": written_count,
        "export": written_count,
    }
    stages = stack_rows(
        {
            "stage_no": lit(stage_no),
            "stage_name": lit(stage_name),
            "success": passed | lit(stage_name == "ingestion"),
            "row_count": row_count,
        }
        for stage_no, (stage_name, row_count) in enumerate(
            stage_row_counts.items(), start=1
        )
    )
    stage_reached = passed | col("stage_name").isin("ingestion", "validation")
    return (
        files_df.select(
            *_FILE_KEYS, stages, _rejection_reason().alias("message"), passed
        )
        .filter(stage_reached)
        .withColumn(
            "message", when(col("success"), "completed").otherwise(col("message"))
        )
        .drop("passed")
    )


def _rejection_reason() -> Column:
    def format_list(prefix: str, array_col: str) -> Column:
        return when(
            size(array_col) > 0, concat(lit(prefix), array_join(array_col, ", "))
        )

    return concat_ws(
        "; ",
        when(col("record_count") == 0, "no records"),
        format_list("missing columns: ", "missing_columns"),
        format_list("mostly empty columns: ", "sparse_columns"),
    )
