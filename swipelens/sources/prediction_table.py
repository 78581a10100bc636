"""The predictions catalog table, partitioned by prediction date."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from swipelens.paths import exists, glob_paths, qualify_path
from swipelens.sources.tables import SCHEMAS

PARTITION = "prediction_date"
SCHEMA = f"{SCHEMAS['realtime_predictions']}, {PARTITION} date"
# Holds partitions rewritten by a purge. The leading underscore hides it from reads of the root.
REPLACEMENTS_FOLDER = "_purged"

_folders_created_in_this_run: set[str] = set()


def sql_string(text: str) -> str:
    """Quote and escape a SQL string literal for DDL clauses that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_if_absent(spark: SparkSession, table: str, location: str) -> None:
    """Create the external table if missing and recover any existing partitions at ``location``."""
    if spark.catalog.tableExists(table):
        return
    root = qualify_path(spark, location)
    is_new = not exists(spark, location)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) ({SCHEMA}) USING parquet"
        f" PARTITIONED BY ({PARTITION}) LOCATION {sql_string(root)}",
        {"table": table},
    )
    if is_new:
        _folders_created_in_this_run.add(root)
        return
    spark.catalog.recoverPartitions(table)
    markers = sorted(glob_paths(spark, f"{root}/{REPLACEMENTS_FOLDER}/*/*/_SUCCESS"))
    latest_locations = {
        marker.split("/")[-3]: marker.removesuffix("/_SUCCESS") for marker in markers
    }
    for day, partition_location in latest_locations.items():
        set_partition_location(spark, table, day, partition_location)


def get_table_location(spark: SparkSession, table: str) -> str:
    details = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:table)", {"table": table})
    return qualify_path(
        spark, details.filter(col("col_name") == "Location").first().data_type
    )


def was_created_in_this_run(root: str) -> bool:
    return root in _folders_created_in_this_run


def set_partition_location(
    spark: SparkSession, table: str, day: date | str, location: str
) -> None:
    alter_partition(spark, table, "ADD IF NOT EXISTS", day)
    alter_partition(spark, table, "", day, f"SET LOCATION {sql_string(location)}")


def alter_partition(
    spark: SparkSession, table: str, action: str, day: date | str, suffix: str = ""
) -> None:
    partition_spec = f"PARTITION ({PARTITION} = {sql_string(str(day))})"
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:table) {action} {partition_spec} {suffix}",
        {"table": table},
    )
    spark.catalog.refreshTable(table)


def append_predictions(predictions: DataFrame, table: str) -> None:
    """Append rows, splitting large partitions across tasks and writing small ones as one file."""
    dated_df = predictions.withColumn(
        PARTITION, col("prediction_timestamp").cast("date")
    )
    dated_df.to(StructType.fromDDL(SCHEMA)).hint(
        "rebalance", PARTITION
    ).write.insertInto(table)


@contextmanager
def working_copy(predictions: DataFrame, location: str) -> Iterator[str]:
    """Yield the name of a new table containing ``predictions``, and unregister it on exit."""
    spark = predictions.sparkSession
    table = f"predictions_{uuid.uuid4().hex}"
    create_if_absent(spark, table, location)
    try:
        append_predictions(predictions, table)
        yield table
    finally:
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
