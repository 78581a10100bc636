"""Latency and host health metrics for the scoring service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    percentile,
    percentile_approx,
    struct,
    when,
)

from swipelens.functions.numbers import clamp, null_to_zero, safe_divide
from swipelens.monitoring.dashboard import risk_counts
from swipelens.monitoring.periods import with_prediction_date
from swipelens.operators.quantiles import group_quantiles
from swipelens.operators.selection import alias_columns
from swipelens.scratch import materialize
from swipelens.sources.tables import read_predictions, read_table

SLOW_MS = 1000
TAIL_PERCENTILES = {"p95_ms": 0.95, "p99_ms": 0.99}
# Approximate percentiles have a relative rank error of at most 1 / TAIL_SKETCH_ACCURACY.
TAIL_SKETCH_ACCURACY = 2000
# Maps each health score to its input metric and the value at which the score reaches 0.
HEALTH_SCORES = {
    "cpu_score": ("avg_cpu_usage", 100),
    "memory_score": ("avg_memory_usage", 100),
    "response_score": ("avg_response_time", SLOW_MS),
}


def summarize_service(predictions: DataFrame, sample_size: int = 1000) -> DataFrame:
    """Compute totals over all predictions and latency over the last ``sample_size`` received."""
    latency_ms = null_to_zero(col("processing_time_ms"))
    latency = (
        predictions.orderBy(desc("id"))
        .limit(sample_size)
        .agg(
            struct(
                avg(latency_ms).alias("avg_ms"),
                *(
                    percentile(latency_ms, p).alias(name)
                    for name, p in TAIL_PERCENTILES.items()
                ),
                when(avg(latency_ms) > SLOW_MS, "degraded")
                .otherwise("healthy")
                .alias("health"),
            )
        )
    )
    totals = predictions.agg(
        count("*").alias("total_predictions"),
        count_if("is_fraud").alias("fraud_detected"),
        safe_divide(count_if("is_fraud"), count("*")).alias("detection_rate"),
        *alias_columns(risk_counts(("LOW", "MEDIUM", "HIGH"))),
    )
    return totals.withColumn("latency", latency.scalar()).select(
        *totals.columns, "latency.*"
    )


def estimate_daily_latency(predictions: DataFrame) -> DataFrame:
    """Compute daily latency statistics: exact count, mean and max, and approximate p95 and p99."""
    latency_ms = col("processing_time_ms")
    percentiles = percentile_approx(
        latency_ms.cast("double"), list(TAIL_PERCENTILES.values()), TAIL_SKETCH_ACCURACY
    )
    return (
        with_prediction_date(predictions, "prediction_date")
        .filter(latency_ms.isNotNull())
        .groupBy("prediction_date")
        .agg(
            count("*").alias("sample_count"),
            avg(latency_ms).alias("avg_ms"),
            F.max(latency_ms).alias("max_ms"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(TAIL_PERCENTILES)
            ),
        )
    )


def score_hosts(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and score each host's daily health from 0 (overloaded) to 1 (idle)."""
    group_cols = ["host_name", "sample_date"]
    response_col = "response_time_ms"
    samples = materialize(readings.distinct()).withColumn(
        "sample_date", col("sampled_at").cast("date")
    )
    host_stats = samples.groupBy(*group_cols).agg(
        count("*").alias("sample_count"),
        avg("cpu_usage").alias("avg_cpu_usage"),
        avg("memory_usage").alias("avg_memory_usage"),
        avg(response_col).alias("avg_response_time"),
        F.max(response_col).alias("max_response_time"),
    )
    p95_df = group_quantiles(
        samples, group_cols, response_col, {"p95_response_time": 0.95}
    )
    scores = {
        name: clamp(1 - col(metric) / upper_bound, 0.0, 1.0)
        for name, (metric, upper_bound) in HEALTH_SCORES.items()
    }
    overall = sum(scores.values()) / len(scores)
    return host_stats.join(p95_df, group_cols, "left").withColumns(
        scores | {"overall_score": overall}
    )


def serving_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scoring service totals, risk counts, and latency over the last 1000 predictions."""
    return summarize_service(read_predictions(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's tail latency from a fixed-size sketch."""
    return estimate_daily_latency(read_predictions(spark, data_dir))


def system_health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each host's daily health from its CPU, memory and response-time readings."""
    return score_hosts(read_table(spark, data_dir, "system_metrics"))
