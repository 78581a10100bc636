"""Raising, storing and listing monitoring alerts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from swipelens.evaluation.ledger import get_latest_entries
from swipelens.evaluation.scores import MODEL_COL
from swipelens.functions.json_text import literal
from swipelens.functions.numbers import decimal_ratio, null_to_false
from swipelens.functions.times import utc_now
from swipelens.monitoring.health import SLOW_MS
from swipelens.monitoring.periods import with_prediction_date, filter_last_hours
from swipelens.operators.lookup import join_lookup
from swipelens.operators.selection import stack_rows
from swipelens.scratch import materialize, new_scratch_path
from swipelens.sources.stores import AppendOnlyTable
from swipelens.sources.tables import SCHEMAS, read_predictions, read_table

# Severity by alert type; unknown types default to low.
SEVERITIES = {
    "model_drift": "high",
    "performance_degradation": "high",
    "high_latency": "medium",
    "system_error": "high",
    "data_quality": "medium",
}

# Model drift: the predicted fraud rate differs from the expected rate by more than the tolerance.
EXPECTED_FRAUD_RATE = Decimal("0.05")
FRAUD_RATE_TOLERANCE = Decimal("0.1")
MIN_PREDICTIONS = 100
# Performance degradation: accuracy is below the minimum, given enough labelled predictions.
MIN_ACCURACY, MIN_VERDICTS = 0.85, 50


@dataclass(frozen=True)
class MetricThreshold:
    """A lower or upper bound on a model version's metric."""

    metric: str
    column: str
    threshold: float
    severity: str
    is_ceiling: bool = False


# Default thresholds applied to every model version.
METRIC_THRESHOLDS = (
    MetricThreshold("accuracy", "accuracy", 0.95, "HIGH"),
    MetricThreshold("precision", "precision_score", 0.85, "MEDIUM"),
    MetricThreshold("response_time", "response_time", 100.0, "MEDIUM", is_ceiling=True),
)


def severity(alert_type: Column) -> Column:
    return coalesce(literal(SEVERITIES, "map<string, string>")[alert_type], lit("low"))


def verdict() -> Column:
    """Return a feedback struct whose maximum is the latest verdict, or null if unlabelled."""
    has_label = col("actual_fraud").isNotNull()
    return when(has_label, struct("reported_at", "feedback_id", "actual_fraud"))


def is_degraded(verdict_count: Column, accuracy: Column) -> Column:
    return (verdict_count >= MIN_VERDICTS) & (accuracy < MIN_ACCURACY)


def run_daily_checks(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Check each day for fraud-rate drift, low accuracy and high latency."""
    verdicts = feedback.groupBy("transaction_id").agg(
        F.max(verdict())["actual_fraud"].alias("actual_fraud")
    )
    dated_df = with_prediction_date(predictions, "check_date")
    with_verdicts = join_lookup(
        dated_df, materialize(verdicts), ["transaction_id"], "id"
    )
    metrics = {
        "model_drift": col("is_fraud").cast("int"),
        "performance_degradation": (col("is_fraud") == col("actual_fraud")).cast("int"),
        "high_latency": col("processing_time_ms"),
    }
    observations = stack_rows(
        {
            "alert_type": lit(name),
            "sample_size": count(metric),
            "observed": decimal_ratio(F.sum(metric), count(metric)),
        }
        for name, metric in metrics.items()
    )
    alert_type = col("alert_type")
    sample_size = col("sample_size")
    observed = col("observed")
    has_drifted = F.abs(observed - lit(EXPECTED_FRAUD_RATE)) > lit(FRAUD_RATE_TOLERANCE)
    should_alert = null_to_false(
        when(
            alert_type == "model_drift", (sample_size >= MIN_PREDICTIONS) & has_drifted
        )
        .when(
            alert_type == "performance_degradation", is_degraded(sample_size, observed)
        )
        .otherwise(observed > SLOW_MS)
    )
    return (
        with_verdicts.groupBy("check_date")
        .agg(observations)
        .withColumns(
            {
                "observed": observed.cast("double"),
                "raised": should_alert,
                "severity": when(should_alert, severity(alert_type)),
            }
        )
    )


def open_alerts(spark: SparkSession, path: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, path, f"{SCHEMAS['monitor_alerts']}, severity string")


def monitor(
    predictions: DataFrame, feedback: DataFrame, alerts: AppendOnlyTable
) -> DataFrame:
    """Run the daily checks, store the alerts they raise, and return all checks.

    Alert IDs are derived from the date and alert type, so reruns are idempotent.
    """
    checks = materialize(run_daily_checks(predictions, feedback))
    raised_alerts = checks.filter("raised").select(
        xxhash64("alert_type", "check_date").alias("alert_id"),
        "alert_type",
        utc_now().alias("raised_at"),
        to_json(struct("check_date", "sample_size", "observed")).alias("alert_data"),
        "severity",
    )
    alerts.append(raised_alerts, unless_stored=["alert_id"])
    return checks


def check_metrics(
    ledger_df: DataFrame,
    predictions: DataFrame,
    rules: Sequence[MetricThreshold] = METRIC_THRESHOLDS,
) -> DataFrame:
    """Return one row per threshold violation in each model version's current metrics."""
    latency = (
        predictions.filter(col(MODEL_COL).isNotNull())
        .groupBy(MODEL_COL)
        .agg(avg("processing_time_ms").alias("response_time"))
    )
    metric_rows = stack_rows(
        {
            "metric": lit(rule.metric),
            "metric_value": col(rule.column).cast("double"),
            "threshold": lit(rule.threshold),
            "severity": lit(rule.severity),
            "is_ceiling": lit(rule.is_ceiling),
        }
        for rule in rules
    )
    value = col("metric_value")
    threshold = col("threshold")
    return (
        get_latest_entries(ledger_df)
        .join(latency, MODEL_COL, "full")
        .select(MODEL_COL, metric_rows)
        .filter(when(col("is_ceiling"), value > threshold).otherwise(value < threshold))
        .drop("is_ceiling")
    )


def list_alerts(
    alerts: DataFrame, lookback_hours: int = 24, now: datetime | None = None
) -> DataFrame:
    """Return deduplicated alerts from the last ``lookback_hours`` hours."""
    recent_df = filter_last_hours(alerts, lookback_hours, now, time="raised_at")
    return recent_df.distinct().withColumn("severity", severity(col("alert_type")))


def raise_monitor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's predictions for drift, low accuracy and high latency, and store alerts."""
    feedback = read_table(spark, data_dir, "prediction_feedback")
    alerts = open_alerts(spark, new_scratch_path(spark, "alerts"))
    return monitor(read_predictions(spark, data_dir), feedback, alerts)


def metric_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on model versions with low recorded accuracy or precision, or high serving latency."""
    ledger_df = read_table(spark, data_dir, "model_metrics")
    return check_metrics(ledger_df, read_predictions(spark, data_dir))


def recent_monitor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monitoring alerts from the last 24 hours with their severity."""
    return list_alerts(read_table(spark, data_dir, "monitor_alerts"))
