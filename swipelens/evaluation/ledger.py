"""Append-only ledger of model evaluation results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last

from swipelens.evaluation.metrics import HEADLINE_METRICS, evaluate
from swipelens.evaluation.scores import MODEL_COL, read_holdout
from swipelens.functions.times import utc_now
from swipelens.operators.running import number_rows
from swipelens.operators.selection import first_per_key
from swipelens.scratch import materialize, new_scratch_path
from swipelens.sources.stores import AppendOnlyTable
from swipelens.sources.tables import SCHEMAS, read_table


def open_ledger(spark: SparkSession, path: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, path, SCHEMAS["model_metrics"])


def evaluate_and_record(scores: DataFrame, ledger: AppendOnlyTable) -> DataFrame:
    """Evaluate each model, append one ledger row per model, and return the full metrics."""
    metrics_df = materialize(evaluate(scores))
    last_id = ledger.read().agg(F.max("id")).first()[0] or 0
    now = utc_now()
    ledger.append(
        number_rows(metrics_df, "id", [MODEL_COL], start=last_id + 1).select(
            "id",
            MODEL_COL,
            *(col(metric).cast("decimal(5,4)") for metric in HEADLINE_METRICS.values()),
            now.alias("training_date"),
            now.alias("created_at"),
        )
    )
    return metrics_df


def get_latest_entries(ledger_df: DataFrame) -> DataFrame:
    """Return the latest ledger entry for each model version."""
    newest_first = [desc_nulls_last("training_date"), desc("id")]
    return first_per_key(
        ledger_df.filter(col(MODEL_COL).isNotNull()), [MODEL_COL], newest_first
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model on its holdout scores and record the results in a copy of the ledger."""
    ledger = open_ledger(spark, new_scratch_path(spark, "model-metrics"))
    ledger.append(read_table(spark, data_dir, "model_metrics"))
    return evaluate_and_record(read_holdout(spark, data_dir), ledger)
