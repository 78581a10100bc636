"""Running counters and time series aggregated from the prediction stream.

These aggregations use no watermark, because predictions must be counted however late they arrive.
State grows by one row per minute or hour, regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, explode, lit, when

from swipelens.functions.numbers import decimal_ratio, null_to_zero
from swipelens.functions.times import hours, truncate
from swipelens.monitoring.dashboard import bucket_metrics, risk_counts
from swipelens.monitoring.periods import SCORED_AT
from swipelens.operators.selection import first_per_key, alias_columns, stack_rows
from swipelens.scratch import new_scratch_path
from swipelens.sources.stores import Snapshots
from swipelens.streaming.runner import run_stream, stream_table

WINDOW_HOURS = 24

COUNTERS_SCHEMA = "counter_name string, counter_value bigint"
MINUTES_SCHEMA = """bucket_start timestamp_ntz, transaction_count bigint, fraud_count bigint,
    avg_fraud_prob double, avg_amount double"""
ROLLING_SCHEMA = """window_end timestamp_ntz, total_predictions bigint, total_frauds bigint,
    predictions_last_hour bigint, frauds_last_hour bigint, avg_transaction_amount double,
    avg_fraud_probability double, avg_processing_time double, high_risk_count bigint,
    medium_risk_count bigint, low_risk_count bigint"""

_MEANS = {
    "avg_transaction_amount": "amount",
    "avg_fraud_probability": "fraud_probability",
    "avg_processing_time": "processing_time_ms",
}


def keep_counters(
    predictions: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain running counts of predictions, flagged frauds and each risk level."""
    counters_store = Snapshots(
        predictions.sparkSession, f"{output}/counters", COUNTERS_SCHEMA
    )
    counts_by_risk = predictions.groupBy("risk_level").agg(
        count("*").alias("rows"), count_if("is_fraud").alias("frauds")
    )
    increments = [
        (lit("prediction_count"), "rows"),
        (lit("fraud_detected_count"), "frauds"),
        (concat(lit("risk_level:"), "risk_level"), "rows"),
    ]

    def process_batch(totals: DataFrame, batch_id: int) -> None:
        counters = (
            totals.select(
                stack_rows(
                    {"counter_name": name, "by": col(count_col)}
                    for name, count_col in increments
                )
            )
            .groupBy("counter_name")
            .agg(F.sum("by").alias("counter_value"))
        )
        counters_store.write(counters.filter(col("counter_value") > 0), batch_id)

    run_stream(counts_by_risk, process_batch, output, interval, mode="complete")
    return counters_store.read()


def keep_minute_series(
    predictions: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the per-minute time series, upserting the buckets updated by each batch."""
    series_store = Snapshots(
        predictions.sparkSession, f"{output}/series", MINUTES_SCHEMA
    )
    bucket_start = truncate(col(SCORED_AT), "minute").alias("bucket_start")
    minute_metrics = (
        predictions.dropna(subset=SCORED_AT)
        .groupBy(bucket_start)
        .agg(*bucket_metrics())
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        existing_df = series_store.read(before=batch_id).withColumn("age", lit(1))
        combined_df = updates_df.withColumn("age", lit(0)).unionByName(existing_df)
        series_store.write(
            first_per_key(combined_df, ["bucket_start"], ["age"]), batch_id
        )

    run_stream(minute_metrics, process_batch, output, interval, mode="update")
    return series_store.read()


def keep_rolling_figures(
    predictions: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain trailing 24-hour and last-hour metrics at each hour boundary.

    Each prediction is aggregated into a single hourly bucket. Sliding windows are then summed from
    those buckets, which avoids replicating every input row 24 times.
    """
    metrics_store = Snapshots(
        predictions.sparkSession, f"{output}/figures", ROLLING_SCHEMA
    )
    scored_at = col(SCORED_AT)
    hour_start = truncate(scored_at, "hour")
    hour_end = when(scored_at == hour_start, hour_start).otherwise(
        hour_start + hours(1)
    )
    hourly_totals = (
        predictions.dropna(subset=SCORED_AT)
        .groupBy(hour_end.alias("hour_end"))
        .agg(
            count("*").alias("rows"),
            count_if("is_fraud").alias("frauds"),
            *alias_columns(risk_counts()),
            *(F.sum(column).alias(f"{column}_sum") for column in _MEANS.values()),
            *(count(column).alias(f"{column}_count") for column in _MEANS.values()),
        )
    )

    def process_batch(totals: DataFrame, batch_id: int) -> None:
        metrics_store.write(_aggregate_trailing_windows(totals), batch_id)

    run_stream(hourly_totals, process_batch, output, interval, mode="complete")
    return metrics_store.read()


def stream_risk_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions, flagged frauds and risk levels as the predictions arrive."""
    predictions = stream_table(spark, data_dir, "realtime_predictions")
    return keep_counters(predictions, new_scratch_path(spark, "counters"))


def stream_minute_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the per-minute chart series, including late-arriving predictions."""
    predictions = stream_table(spark, data_dir, "realtime_predictions")
    return keep_minute_series(predictions, new_scratch_path(spark, "minutes"))


def stream_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dashboard's trailing 24-hour and last-hour metrics at each hour boundary."""
    predictions = stream_table(spark, data_dir, "realtime_predictions")
    return keep_rolling_figures(predictions, new_scratch_path(spark, "rolling"))


def _aggregate_trailing_windows(hourly_totals: DataFrame) -> DataFrame:
    hour_offset = col("hours_later")

    def sum_last_hour(column: str) -> Column:
        return null_to_zero(F.sum(when(hour_offset == 0, col(column))))

    def mean(column: str) -> Column:
        decimal_mean = decimal_ratio(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))
        return null_to_zero(decimal_mean).cast("double")

    return (
        hourly_totals.withColumn("hours_later", explode(lit(list(range(WINDOW_HOURS)))))
        .groupBy((col("hour_end") + hours(hour_offset)).alias("window_end"))
        .agg(
            F.sum("rows").alias("total_predictions"),
            F.sum("frauds").alias("total_frauds"),
            sum_last_hour("rows").alias("predictions_last_hour"),
            sum_last_hour("frauds").alias("frauds_last_hour"),
            *(mean(column).alias(name) for name, column in _MEANS.items()),
            *(F.sum(name).alias(name) for name in risk_counts()),
        )
    )
