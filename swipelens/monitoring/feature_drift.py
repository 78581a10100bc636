"""Feature drift between live traffic and the training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    hour,
    lit,
    struct,
    when,
)

from swipelens.features.history import cardholder_and_calendar_columns
from swipelens.features.location import distance_km
from swipelens.functions.numbers import null_to_zero, parse_double
from swipelens.learning.periods import TRAINING_END, is_before
from swipelens.monitoring.periods import SCORED_AT
from swipelens.operators.quantiles import VALUE, ranked_values
from swipelens.operators.selection import alias_columns, stack_rows
from swipelens.scratch import materialize, materialize_with_metrics
from swipelens.sources.messages import with_json_object
from swipelens.sources.prediction_table import PARTITION
from swipelens.sources.tables import TIME, read_predictions, read_transactions

# Features binned by baseline deciles; all other features get one bin per distinct value.
CONTINUOUS_FEATURES = ("amount", "distance", "age")
# Exclusive lower bound on the drift score, in tenths, for each status above "low".
STATUS_THRESHOLD_TENTHS = {"high": 2, "medium": 1}

_BIN_KEYS = ["feature_name", "bin"]


def extract_request_inputs(predictions: DataFrame) -> DataFrame:
    """Extract the available transaction columns from predictions with a non-null timestamp."""
    coordinates = "lat", "long", "merch_lat", "merch_long"
    schema = ", ".join(f"{name} string" for name in (*coordinates, "dob"))
    timestamped_df = predictions.dropna(subset=SCORED_AT)
    return with_json_object(
        timestamped_df, "sent", col("transaction_data"), schema
    ).select(
        col(SCORED_AT).alias(TIME),
        col("amount").cast("double").alias("amt"),
        "category",
        "sent.dob",
        *(parse_double(col("sent")[name]).alias(name) for name in coordinates),
    )


def compute_daily_feature_drift(live: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the total variation distance from the baseline for each day and binned feature.

    The distance is the sum of positive differences in bin proportions, so a day's empty bins need
    no row. Integer arithmetic keeps the status exact at the threshold boundaries.
    """
    bins = _explode_feature_bins(_compute_deciles(baseline))
    baseline_counts, metrics = materialize_with_metrics(
        baseline.select(bins).groupBy(*_BIN_KEYS).agg(count("*").alias("expected")),
        rows=F.sum(when(col("feature_name") == "hour", col("expected"))),
    )
    binned_df = live.select(col(TIME).cast("date").alias(PARTITION), bins)
    live_counts = materialize(
        binned_df.groupBy(PARTITION, *_BIN_KEYS).agg(count("*").alias("found"))
    )
    hourly_counts = live_counts.filter(col("feature_name") == "hour")
    sample_sizes = hourly_counts.groupBy(PARTITION).agg(
        F.sum("found").alias("sample_size")
    )

    sample_size = col("sample_size").cast("decimal(18,0)")
    baseline_size = lit(metrics["rows"] or 0).cast("decimal(18,0)")
    scaled_diff = (
        col("found") * baseline_size - null_to_zero(col("expected")) * sample_size
    )
    numerator = F.sum(greatest(scaled_diff, lit(0)))
    denominator = sample_size * baseline_size
    status_cases = (
        when(10 * numerator > n * denominator, status)
        for status, n in STATUS_THRESHOLD_TENTHS.items()
    )
    return (
        live_counts.filter(baseline_size > 0)
        .join(baseline_counts, _BIN_KEYS, "left")
        .join(sample_sizes, PARTITION)
        .groupBy(PARTITION, "feature_name", "sample_size")
        .agg(
            (numerator.cast("double") / denominator.cast("double")).alias(
                "drift_score"
            ),
            coalesce(*status_cases, lit("low")).alias("drift_status"),
        )
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feature drift between live traffic and the training data."""
    baseline = read_transactions(spark, data_dir).filter(is_before(TRAINING_END))
    return compute_daily_feature_drift(
        extract_request_inputs(read_predictions(spark, data_dir)), baseline
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "amount": col("amt"),
        "hour": hour(TIME),
        "category": col("category"),
        "distance": distance_km(),
        "age": cardholder_and_calendar_columns()["age"],
    }


def _compute_deciles(baseline: DataFrame) -> dict[str, list[float]]:
    values = baseline.select(*alias_columns(_feature_columns())).unpivot(
        [], CONTINUOUS_FEATURES, "feature", VALUE
    )
    conditions = (10 * col("below") < decile * col("total") for decile in range(1, 10))
    bin_edges = array(*(F.max(when(condition, col(VALUE))) for condition in conditions))
    return dict(
        ranked_values(values, ["feature"], VALUE)
        .groupBy("feature")
        .agg(bin_edges)
        .collect()
    )


def _explode_feature_bins(deciles: dict[str, list[float]]) -> Column:
    """Generate one row per feature with its bin, wrapped in a struct to make joins null-safe."""
    bins = _feature_columns()
    for name in CONTINUOUS_FEATURES:
        bins[name] = sum(
            (bins[name] > edge).cast("int") for edge in deciles.get(name, [0.0])
        )
    return stack_rows(
        {"feature_name": lit(name), "bin": struct(value.cast("string").alias("label"))}
        for name, value in bins.items()
    )
