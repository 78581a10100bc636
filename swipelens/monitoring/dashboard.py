"""KPIs, prediction listings and time series for the live dashboard."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    max_by,
    struct,
)

from swipelens.functions.numbers import decimal_ratio, flag, null_to_zero, parse_double
from swipelens.functions.times import hours, truncate
from swipelens.monitoring.periods import SCORED_AT, filter_last_hours, report_time
from swipelens.operators.running import number_rows
from swipelens.operators.selection import alias_columns, stack_rows, top_k
from swipelens.scratch import materialize
from swipelens.sources.messages import with_json_object
from swipelens.sources.tables import read_predictions

RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")
GRAINS = ("minute", "hour", "day")
_LISTING_COLUMNS = (
    SCORED_AT,
    "amount",
    "merchant_name",
    "category",
    "fraud_probability",
)


def exact_mean(column: str) -> Column:
    """Return the mean of a decimal or integer column at higher precision than ``avg``."""
    return decimal_ratio(F.sum(column), count(column))


def risk_counts(levels: Sequence[str] = RISK_LEVELS) -> dict[str, Column]:
    return {
        f"{level.lower()}_risk_count": count_if(col("risk_level") == level)
        for level in levels
    }


def bucket_metrics() -> list[Column]:
    """Return the aggregate expressions for one time bucket of a chart series."""
    return [
        count("*").alias("transaction_count"),
        count_if("is_fraud").alias("fraud_count"),
        exact_mean("fraud_probability").cast("double").alias("avg_fraud_prob"),
        exact_mean("amount").cast("double").alias("avg_amount"),
    ]


def kpi_sums(weight: Column, recent_weight: Column) -> dict[str, Column]:
    """Return the weighted sums used to compute KPIs. Negative weights retract a row."""
    is_fraud = flag(col("is_fraud"))
    values = {
        "total_predictions": weight,
        "total_frauds": weight * is_fraud,
        "predictions_last_hour": recent_weight,
        "frauds_last_hour": recent_weight * is_fraud,
    }
    for name, level in zip(risk_counts(), RISK_LEVELS):
        values[name] = weight * flag(col("risk_level") == level)
    for column in ("fraud_probability", "amount", "processing_time_ms"):
        values[f"{column}_sum"] = weight * col(column)
        values[f"{column}_count"] = weight * flag(isnotnull(column))
    return {name: null_to_zero(F.sum(value)) for name, value in values.items()}


def compute_kpis_from_sums(sums: DataFrame) -> DataFrame:
    def mean(sum_col: str, count_col: str, data_type: str) -> Column:
        return null_to_zero(
            decimal_ratio(col(sum_col), col(count_col).cast("bigint"))
        ).cast(data_type)

    def cast_counts(*names: str) -> dict[str, Column]:
        return {name: col(name).cast("bigint") for name in names}

    kpis = cast_counts("total_predictions", "total_frauds")
    kpis["fraud_rate"] = mean("total_frauds", "total_predictions", "decimal(5,4)")
    for name, column, data_type in (
        ("avg_fraud_probability", "fraud_probability", "decimal(5,4)"),
        ("avg_transaction_amount", "amount", "decimal(10,2)"),
        ("avg_processing_time", "processing_time_ms", "decimal(12,2)"),
    ):
        kpis[name] = mean(f"{column}_sum", f"{column}_count", data_type)
    kpis |= cast_counts("predictions_last_hour", "frauds_last_hour", *risk_counts())
    return sums.select(*alias_columns(kpis))


def compute_kpis(predictions: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return one row of totals, means and risk counts. Means with no input values default to 0."""
    one_hour_ago = report_time(predictions, now) - hours(1)
    with_recency = predictions.withColumn("recent", flag(col(SCORED_AT) > one_hour_ago))
    return compute_kpis_from_sums(
        with_recency.agg(*alias_columns(kpi_sums(lit(1), col("recent"))))
    )


def newest(predictions: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` predictions with a ``recency_rank`` column."""
    timestamped_df = predictions.filter(col(SCORED_AT).isNotNull())
    return top_k(timestamped_df, limit, [desc(SCORED_AT), desc("id")], "recency_rank")


def list_recent(
    predictions: DataFrame,
    limit: int = 50,
    lookback_hours: int = 24,
    now: datetime | None = None,
) -> DataFrame:
    """Return the latest predictions from the last ``lookback_hours`` hours."""
    return newest(filter_last_hours(predictions, lookback_hours, now), limit).select(
        "transaction_id",
        "recency_rank",
        *_LISTING_COLUMNS,
        "is_fraud",
        "risk_level",
        "processing_time_ms",
    )


def list_flagged(predictions: DataFrame, limit: int = 200) -> DataFrame:
    """Return the latest flagged predictions; missing or non-numeric coordinates are null."""
    flagged_df = _with_coordinates(newest(predictions.filter("is_fraud"), limit))
    return flagged_df.select(
        "transaction_id", "recency_rank", *_LISTING_COLUMNS, "risk_level", "lat", "long"
    )


def find_hotspots(predictions: DataFrame) -> DataFrame:
    """Aggregate flagged predictions by exact cardholder location, including the latest merchant."""
    return (
        _with_coordinates(predictions.filter("is_fraud"))
        .dropna(subset=["lat", "long"])
        .groupBy("lat", "long")
        .agg(
            count("*").alias("fraud_count"),
            F.max(SCORED_AT).alias("last_seen"),
            max_by("merchant_name", struct(SCORED_AT, "id")).alias("last_merchant"),
        )
    )


def summarize_risk_levels(
    predictions: DataFrame, lookback_hours: int = 1, now: datetime | None = None
) -> DataFrame:
    """Aggregate the last ``lookback_hours`` hours by risk level, ranked by mean probability."""
    level_stats = materialize(
        filter_last_hours(predictions, lookback_hours, now)
        .groupBy("risk_level")
        .agg(
            count("*").alias("prediction_count"),
            exact_mean("amount").cast("double").alias("avg_amount"),
            exact_mean("fraud_probability").cast("double").alias("avg_probability"),
        )
    )
    ranked_df = number_rows(
        level_stats.withColumn("safety", -col("avg_probability")),
        "rank",
        ["safety", "risk_level"],
    )
    return ranked_df.select(
        *level_stats.columns, col("rank").cast("int").alias("level_rank")
    )


def build_chart_series(
    predictions: DataFrame,
    grains: Sequence[str] = GRAINS,
    lookback_hours: int = 24,
    now: datetime | None = None,
) -> DataFrame:
    """Aggregate the last ``lookback_hours`` hours at each time grain, omitting empty buckets."""
    buckets = stack_rows(
        {"grain": lit(grain), "bucket_start": truncate(col(SCORED_AT), grain)}
        for grain in grains
    )
    recent_df = filter_last_hours(predictions, lookback_hours, now)
    return (
        recent_df.select("*", buckets)
        .groupBy("grain", "bucket_start")
        .agg(*bucket_metrics())
    )


def register_views(predictions: DataFrame) -> None:
    """Register the ``dashboard_metrics`` and ``recent_predictions`` temporary views."""
    compute_kpis(predictions).createOrReplaceTempView("dashboard_metrics")
    newest(predictions, 100).createOrReplaceTempView("recent_predictions")


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs over all predictions and over the last hour."""
    return compute_kpis(read_predictions(spark, data_dir))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 latest predictions from the last 24 hours."""
    return list_recent(read_predictions(spark, data_dir))


def recent_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 200 latest predictions flagged as fraud, with coordinates for the map."""
    return list_flagged(read_predictions(spark, data_dir))


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged predictions per cardholder location for the hotspot map."""
    return find_hotspots(read_predictions(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the last hour's predictions down by risk level."""
    return summarize_risk_levels(read_predictions(spark, data_dir))


def prediction_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build time series for the last 24 hours by minute, hour and day."""
    return build_chart_series(read_predictions(spark, data_dir))


def _with_coordinates(predictions: DataFrame) -> DataFrame:
    payload = col("transaction_data")
    return with_json_object(
        predictions, "sent", payload, "lat string, long string"
    ).withColumns({name: parse_double(col("sent")[name]) for name in ("lat", "long")})
