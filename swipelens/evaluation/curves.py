"""ROC and precision-recall curves, AUC metrics and score distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    log,
    log1p,
    try_divide,
    when,
)

from swipelens.evaluation.scores import BY_MODEL, PROBABILITY_COL, read_holdout
from swipelens.functions.numbers import bin_number, safe_divide
from swipelens.operators.lookup import join_lookup
from swipelens.operators.running import Sum, with_running_aggregates
from swipelens.operators.slices import Slices
from swipelens.scratch import materialize
from swipelens.sources.tables import LABEL, is_fraud, is_legitimate

HISTOGRAM_BINS = 50
AUC_TOLERANCE = 0.002
# The log-odds of a double span fewer than 800 units, which bounds the bucket count per model.
BUCKETS_PER_LOG_ODDS = 100


def cumulative_counts(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return cumulative class counts per group, using each distinct probability as a ``threshold``.

    ``frauds`` and ``legits`` count rows exactly at the threshold, ``tp`` and ``fp`` count rows at
    or above it, and ``all_frauds`` and ``all_legits`` are the group totals.
    """
    counts = materialize(
        scores.groupBy(*by, col(PROBABILITY_COL).cast("double").alias("threshold")).agg(
            *_class_count_aggregates()
        )
    ).withColumn("leniency", -col("threshold"))
    return _with_cumulative_counts(counts, Slices.fit(counts, by, ["leniency"]))


def roc_auc() -> Column:
    """Aggregate cumulative counts into ROC AUC. Ties count as half; a single class yields 0."""
    concordant_pairs = F.sum(col("legits") * (col("tp") - col("frauds") / 2))
    return safe_divide(concordant_pairs, _pair_count())


def average_precision() -> Column:
    """Aggregate cumulative counts into the area under the stepwise precision-recall curve."""
    return safe_divide(F.sum(col("frauds") * _precision()), F.max("all_frauds"))


def compute_auc_metrics(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the exact ``auc_score`` and ``average_precision`` for each group."""
    return (
        cumulative_counts(scores, by)
        .groupBy(*by)
        .agg(
            roc_auc().alias("auc_score"), average_precision().alias("average_precision")
        )
    )


def curve_points(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return one curve point per distinct probability, predicting fraud at or above it."""
    total_frauds = col("all_frauds")
    total_legits = col("all_legits")
    return cumulative_counts(scores, by).select(
        *by,
        "threshold",
        "tp",
        "fp",
        safe_divide(col("tp"), total_frauds).alias("recall_score"),
        safe_divide(col("fp"), total_legits).alias("false_positive_rate"),
        _precision().alias("precision_score"),
        (total_frauds / (total_frauds + total_legits)).alias("baseline"),
    )


def estimate_auc(
    scores: DataFrame, by: Sequence[str] = BY_MODEL, tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Estimate ROC AUC within ``tolerance``, normally in one pass with a bounded bucket count.

    Only untied pairs in the same bucket can be misranked, so the same pass also yields an error
    bound. Groups whose scores are too tightly clustered to meet the tolerance fall back to exact
    ranking.
    """
    p = col(PROBABILITY_COL).cast("double")
    log_odds = when(p <= 0, -800).when(p >= 1, 800).otherwise(log(p) - log1p(-p))
    bucket = (-floor(log_odds * BUCKETS_PER_LOG_ODDS)).alias("leniency")
    buckets = scores.groupBy(*by, bucket).agg(
        *_class_count_aggregates(), (F.min(p) < F.max(p)).alias("mixed")
    )
    aggregates = [
        F.max("all_frauds").alias("fraud_count"),
        F.max("all_legits").alias("legit_count"),
        roc_auc().alias("auc_estimate"),
    ]
    max_pair_error = F.sum(when(col("mixed"), col("frauds") * (col("legits") / 2)))
    estimates = materialize(
        _with_cumulative_counts(buckets, Slices(by, ["leniency"]))
        .groupBy(*by)
        .agg(
            *aggregates,
            (safe_divide(max_pair_error, _pair_count()) >= tolerance).alias("crowded"),
        )
    )
    valid_estimates = estimates.filter(~col("crowded")).drop("crowded")
    if estimates.filter("crowded").isEmpty():
        return valid_estimates
    fallback_scores = scores.join(estimates.filter("crowded"), list(by), "left_semi")
    return valid_estimates.unionByName(
        cumulative_counts(fallback_scores, by).groupBy(*by).agg(*aggregates)
    )


def probability_histogram(
    scores: DataFrame, id_col: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build an equal-width histogram per model and class, over that group's probability range."""
    group_cols = [*BY_MODEL, LABEL]
    ranges = scores.groupBy(*group_cols).agg(
        F.min(PROBABILITY_COL).alias("lowest"),
        F.max(PROBABILITY_COL).alias("highest"),
        count("*").alias("rows"),
    )
    min_score = col("lowest")
    max_score = col("highest")
    bin_index = bin_number(col(PROBABILITY_COL), min_score, max_score, bins)
    bin_width = (max_score - min_score) / bins
    return (
        join_lookup(scores, materialize(ranges), group_cols, id_col)
        .groupBy(*group_cols, min_score, max_score, "rows", bin_index.alias("bin_no"))
        .agg(count("*").alias("row_count"))
        .select(
            *group_cols,
            "bin_no",
            (min_score + col("bin_no") * bin_width).alias("bin_start"),
            "row_count",
            (try_divide("row_count", bin_width) / col("rows")).alias("density"),
        )
    )


def score_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC and precision-recall curves."""
    return curve_points(read_holdout(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 without sorting its scores."""
    return estimate_auc(read_holdout(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of predicted probabilities for each model and class."""
    return probability_histogram(read_holdout(spark, data_dir), "score_id")


def _class_count_aggregates() -> list[Column]:
    return [
        count_if(is_fraud()).alias("frauds"),
        count_if(is_legitimate()).alias("legits"),
    ]


def _with_cumulative_counts(counts: DataFrame, slices: Slices) -> DataFrame:
    running_aggs = {"tp": Sum("frauds"), "fp": Sum("legits")}
    total_aggs = {"all_frauds": Sum("frauds"), "all_legits": Sum("legits")}
    return with_running_aggregates(
        counts, slices, running_aggs, total_aggs
    ).withColumns({"tp": col("tp") + col("frauds"), "fp": col("fp") + col("legits")})


def _pair_count() -> Column:
    return F.max("all_frauds").cast("double") * F.max("all_legits")


def _precision() -> Column:
    return col("tp") / (col("tp") + col("fp"))
