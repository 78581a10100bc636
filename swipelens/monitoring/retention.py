"""Retention policy enforcement for the predictions table."""

import logging
import time
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from swipelens.functions.numbers import null_to_false
from swipelens.functions.times import hours, moment
from swipelens.monitoring.periods import SCORED_AT
from swipelens.paths import hadoop_path, glob_paths
from swipelens.scratch import materialize, new_scratch_path
from swipelens.sources.prediction_table import (
    PARTITION,
    REPLACEMENTS_FOLDER,
    alter_partition,
    set_partition_location,
    get_table_location,
    was_created_in_this_run,
    working_copy,
)
from swipelens.sources.stores import SUCCESS_MARKER
from swipelens.sources.tables import read_predictions

log = logging.getLogger(__name__)

RETENTION_DAYS = 7


def purge(
    spark: SparkSession,
    table: str,
    retention_days: int = RETENTION_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """Delete predictions older than ``retention_days`` as of ``now`` and return a per-day report.

    ``now`` defaults to the latest prediction timestamp. Each affected partition is repointed to a
    new folder containing its retained rows, if any. Late-arriving rows and re-registering the table
    cannot restore deleted rows, and the purge can be interrupted at any point without data loss.

    Files are physically deleted only from folders the library created in the same run. For other
    tables, superseded folders are logged for cleanup by their owner or storage lifecycle rules.
    """
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table, so purging it could not be undone"
        )
    spark.catalog.refreshTable(table)
    predictions = spark.table(table)
    scored_at = col(SCORED_AT)
    now = now or predictions.agg(F.max(scored_at)).first()[0]
    is_expired = (
        null_to_false(scored_at < moment(now) - hours(24 * retention_days))
        if now
        else lit(False)
    )
    report = materialize(
        predictions.groupBy(PARTITION).agg(
            count_if(is_expired).alias("deleted_count"),
            count_if(~is_expired).alias("kept_count"),
            F.min(when(~is_expired, scored_at)).alias("oldest_kept"),
        )
    )

    affected_days = report.filter(col("deleted_count") > 0).collect()
    root = get_table_location(spark, table)
    for day in (row[PARTITION] for row in affected_days):
        new_path = f"{root}/{REPLACEMENTS_FOLDER}/{day}/{time.time_ns()}"
        retained_df = spark.table(table).filter((col(PARTITION) == day) & ~is_expired)
        retained_df.drop(PARTITION).write.options(**SUCCESS_MARKER).parquet(new_path)
        set_partition_location(spark, table, day, new_path)
        if was_created_in_this_run(root):
            _delete_superseded_partition(spark, table, root, day)
        else:
            log.warning(
                "All other files of %s under %s are superseded by %s",
                day,
                root,
                new_path,
            )
    log.info("Deleted %d predictions", sum(day.deleted_count for day in affected_days))
    return report


def purge_old_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the seven-day retention policy to a copy of the predictions and report deletions."""
    with working_copy(
        read_predictions(spark, data_dir), new_scratch_path(spark, "predictions")
    ) as table:
        return purge(spark, table)


def _delete_superseded_partition(
    spark: SparkSession, table: str, root: str, day: date
) -> None:
    """Clear the partition's default location and move any retained rows back to it."""
    default_path = f"{root}/{PARTITION}={day}"
    _delete_folder(spark, default_path)
    retained_df = spark.table(table).filter(col(PARTITION) == day).drop(PARTITION)
    if retained_df.isEmpty():
        alter_partition(spark, table, "DROP IF EXISTS", day)
    else:
        retained_df.write.parquet(default_path)
        # From here on, re-registering the table must resolve the partition to its default location.
        for marker in glob_paths(
            spark, f"{root}/{REPLACEMENTS_FOLDER}/{day}/*/_SUCCESS"
        ):
            _delete_folder(spark, marker)
        set_partition_location(spark, table, day, default_path)
    _delete_folder(spark, f"{root}/{REPLACEMENTS_FOLDER}/{day}")


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, location = hadoop_path(spark, folder)
    file_system.delete(location, True)
