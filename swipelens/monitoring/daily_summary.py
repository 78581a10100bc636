"""Daily prediction aggregates, retained after the source predictions are purged."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, struct, when

from swipelens.functions.numbers import decimal_ratio, null_to_zero
from swipelens.functions.times import utc_now
from swipelens.monitoring.dashboard import exact_mean
from swipelens.monitoring.periods import with_prediction_date
from swipelens.operators.selection import first_per_key, alias_columns
from swipelens.scratch import new_scratch_path
from swipelens.sources.stores import Snapshots
from swipelens.sources.tables import SCHEMAS, read_predictions, read_table


def open_summary(spark: SparkSession, path: str) -> Snapshots:
    """Open the summary table. ``row_action`` records how the latest upsert affected each row."""
    return Snapshots(spark, path, f"{SCHEMAS['daily_stats']}, row_action string")


def upsert_daily_summary(predictions: DataFrame, summary: Snapshots) -> DataFrame:
    """Recompute and upsert the summary for each day with predictions, preserving other days."""
    fraud_count = count_if("is_fraud")
    metrics = {
        "total_transactions": count("*"),
        "total_frauds": fraud_count,
        "fraud_rate": decimal_ratio(fraud_count, count("*")).cast("decimal(5,4)"),
        "avg_amount": exact_mean("amount").cast("decimal(10,2)"),
        "avg_processing_time_ms": F.round(exact_mean("processing_time_ms")).cast("int"),
        "last_updated": utc_now(),
    }
    updates_df = (
        with_prediction_date(predictions, "stat_date")
        .groupBy("stat_date")
        .agg(struct(*alias_columns(metrics)).alias("fresh"))
    )
    snapshot_df = summary.read()
    existing_df = first_per_key(
        snapshot_df.dropna(subset="stat_date"), ["stat_date"], [desc("id")]
    ).select("id", "stat_date", struct(*metrics).alias("stored"))

    is_new = col("stored").isNull()
    # An unpartitioned window is safe here: there is only one row per calendar day.
    id_offset = count_if(is_new).over(Window.orderBy("stat_date"))
    new_id = null_to_zero(snapshot_df.agg(F.max("id")).scalar()) + id_offset
    action = (
        when(is_new, "inserted")
        .when(col("fresh").isNull(), "kept")
        .otherwise("updated")
    )
    merged_df = existing_df.join(updates_df, "stat_date", "full").withColumns(
        {
            "id": coalesce("id", new_id),
            "day": coalesce("fresh", "stored"),
            "row_action": action,
        }
    )
    return summary.write(merged_df.select("id", "stat_date", "day.*", "row_action"))


def upsert_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily prediction aggregates into a copy of the stored daily summary."""
    summary = open_summary(spark, new_scratch_path(spark, "daily-stats"))
    summary.write(read_table(spark, data_dir, "daily_stats"))
    return upsert_daily_summary(read_predictions(spark, data_dir), summary).drop(
        "id", "last_updated"
    )
