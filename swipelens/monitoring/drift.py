"""Drift detection for the distribution of fraud probabilities."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from swipelens.functions.numbers import null_to_zero
from swipelens.monitoring.periods import with_prediction_date
from swipelens.operators.running import Moments
from swipelens.sources.tables import read_predictions

DRIFT_THRESHOLD = 0.2


def drift_score(recent: Column, baseline: Column) -> Column:
    """Score the mean and stddev shift between two ``Moments`` in [0, 1]; 0 if either is missing."""
    stddev = Moments.population_deviation
    total_diff = F.abs(recent["mean"] - baseline["mean"]) + F.abs(
        stddev(recent) - stddev(baseline)
    )
    return least(null_to_zero(total_diff / 2), lit(1.0))


def compute_score_drift(recent: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return one row with the fraud probability drift between two sets of predictions."""
    baseline_moments = baseline.agg(_probability_moments()).scalar()
    moments_df = recent.agg(_probability_moments().alias("recent")).withColumn(
        "baseline", baseline_moments
    )
    return moments_df.select(*_drift_columns())


def compute_daily_score_drift(predictions: DataFrame) -> DataFrame:
    """Compute each day's fraud probability drift, using all preceding days as the baseline."""
    by_day = with_prediction_date(predictions, "prediction_date").groupBy(
        "prediction_date"
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    baseline_window = Window.orderBy("prediction_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    recent = col("recent")
    baseline = col("baseline")
    return (
        by_day.agg(_probability_moments().alias("recent"))
        .withColumn(
            "baseline", Moments.of_parts(recent, lambda agg: agg.over(baseline_window))
        )
        .select(
            "prediction_date",
            recent["n"].alias("prediction_count"),
            recent["mean"].alias("day_mean"),
            Moments.population_deviation(recent).alias("day_std"),
            baseline["mean"].alias("baseline_mean"),
            Moments.population_deviation(baseline).alias("baseline_std"),
            *_drift_columns(),
        )
    )


def daily_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's distribution of fraud probabilities with that of all earlier days."""
    return compute_daily_score_drift(read_predictions(spark, data_dir))


def _probability_moments() -> Column:
    return Moments(col("fraud_probability").cast("double")).of_rows()


def _drift_columns() -> list[Column]:
    score = drift_score(col("recent"), col("baseline"))
    return [score.alias("drift_score"), (score > DRIFT_THRESHOLD).alias("drifted")]
