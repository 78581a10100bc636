"""Common input schema for evaluation: model version, true label and predicted probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelens.sources.tables import is_labelled, read_table

MODEL_COL = "model_version"
PROBABILITY_COL = "fraud_probability"
BY_MODEL = (MODEL_COL,)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows that have both a label and a probability."""
    return scores.filter(is_labelled() & col(PROBABILITY_COL).isNotNull())


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))
