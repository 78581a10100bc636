"""Stability of model metrics across random samples of the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from swipelens.evaluation.metrics import HEADLINE_METRICS, evaluate
from swipelens.evaluation.scores import BY_MODEL, MODEL_COL, read_holdout
from swipelens.functions.numbers import stable_stddev
from swipelens.operators.sampling import SAMPLE_NO, draw_repeated_samples
from swipelens.operators.selection import stack_rows
from swipelens.sources.tables import LABEL


def measure_stability(
    scores: DataFrame, id_col: str, samples: int = 10, size: int = 1000
) -> DataFrame:
    """Measure each headline metric's variability over random samples that contain both classes.

    All samples for all models are drawn and evaluated together.
    """
    sampled_scores = draw_repeated_samples(scores, BY_MODEL, samples, size, id_col)
    has_both_classes = (col("tp") + col("fn") > 0) & (col("fp") + col("tn") > 0)
    sample_metrics = evaluate(sampled_scores, [MODEL_COL, SAMPLE_NO]).filter(
        has_both_classes
    )
    models = scores.groupBy(MODEL_COL).agg(
        (F.min(LABEL) < F.max(LABEL)).alias("has_both")
    )

    metric_stats = [
        {
            "metric": lit(metric),
            "mean_value": avg(column),
            "std_value": stable_stddev(column, population=True),
            "min_value": F.min(column),
            "max_value": F.max(column),
            "variation": when(avg(column) == 0, 0.0).otherwise(
                stable_stddev(column, population=True) / avg(column)
            ),
        }
        for metric, column in HEADLINE_METRICS.items()
    ]
    stability = 1 - sum(stats["variation"] for stats in metric_stats) / len(
        metric_stats
    )
    return (
        models.filter("has_both")
        .join(sample_metrics, MODEL_COL, "left")
        .groupBy(MODEL_COL)
        .agg(
            stack_rows(stats | {"stability_score": stability} for stats in metric_stats)
        )
    )


def model_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each model's metrics vary over ten random samples of its test scores."""
    return measure_stability(read_holdout(spark, data_dir), "score_id")
