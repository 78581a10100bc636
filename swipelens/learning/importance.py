"""Feature importance ranking and diagnostics for trained models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number, stddev_pop, when

from swipelens.learning.training import HISTORY_CONTEST, train
from swipelens.operators.selection import create_literal_frame
from swipelens.sources.tables import read_transactions

# A model relies on too few features if the top ten exceed this percentage of total importance,
# or if the fraction of features with nonzero importance is below this minimum.
MAX_LEADING_TEN_PCT, MIN_USED_SHARE = 90, 0.1


def rank_importances(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Rank the ``feature_importances`` from a model's metadata, returning one row per feature."""
    features_df = create_literal_frame(
        spark,
        (
            {"feature_name": name, "importance_pct": 100 * frac}
            for name, frac in importances.items()
        ),
        "feature_name string, importance_pct double",
    )
    pct = col("importance_pct")
    rank = col("importance_rank")
    window = Window.partitionBy()
    top_ten_pct = F.sum(when(rank <= 10, pct)).over(window)
    nonzero_count = count_if(pct > 0).over(window).cast("int")
    ranked_df = features_df.withColumn(
        "importance_rank", row_number().over(Window.orderBy(pct.desc(), "feature_name"))
    )
    return ranked_df.withColumns(
        {
            "leading_ten_pct": top_ten_pct,
            "nonzero_features": nonzero_count,
            "importance_std": stddev_pop(pct).over(window),
            "too_concentrated": top_ten_pct > MAX_LEADING_TEN_PCT,
            "too_few_used": nonzero_count < MIN_USED_SHARE * len(importances),
        }
    )


def feature_importance_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main model's features by importance and flag reliance on too few of them."""
    model = train(read_transactions(spark, data_dir), HISTORY_CONTEST).model
    return rank_importances(
        spark, model.metadata["feature_importances"] if model else {}
    )
