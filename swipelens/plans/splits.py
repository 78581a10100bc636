"""Export of the analysis dataset and its train, validation and test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from swipelens.features.calendar import basic_time_columns
from swipelens.features.location import distance_km
from swipelens.learning.balancing import SPLIT_COL, stratified_split
from swipelens.quality.profile import numeric_columns
from swipelens.scratch import new_scratch_path
from swipelens.sources.files import export, export_all, write_json
from swipelens.sources.tables import LABEL, ROW_ID, TIME, is_labelled, read_transactions

SPLIT_FRACTIONS = {"test": 0.2, "validation": 0.2, "train": 0.6}
_DERIVED_COLUMNS = ("distance_km", "hour", "day_of_week", "is_weekend")


def export_with_splits(transactions_df: DataFrame, output_dir: str) -> DataFrame:
    """Write all rows as Parquet and CSV, each split as Parquet, and a JSON feature summary."""
    feature_exprs = {"distance_km": distance_km(), **basic_time_columns()}
    enriched_df = transactions_df.withColumns(
        {name: feature_exprs[name] for name in _DERIVED_COLUMNS}
    )
    exported_df = export(
        stratified_split(enriched_df, SPLIT_FRACTIONS),
        f"{output_dir}/transactions.parquet",
    )
    splits = {
        f"{name}.parquet": exported_df.filter(col(SPLIT_COL) == name).drop(SPLIT_COL)
        for name in SPLIT_FRACTIONS
    }
    export_all({"transactions.csv": exported_df, **splits}, output_dir)
    write_json(
        exported_df.sparkSession,
        _summarize_features(exported_df.drop(SPLIT_COL)),
        f"{output_dir}/summary.json",
    )
    return exported_df


def export_analysis_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched transactions and return their stratified split assignments."""
    exported_df = export_with_splits(
        read_transactions(spark, data_dir), new_scratch_path(spark, "splits")
    )
    return exported_df.select(ROW_ID, LABEL, *_DERIVED_COLUMNS, SPLIT_COL)


def _summarize_features(transactions_df: DataFrame) -> dict:
    row_count, fraud_rate, start, end = transactions_df.agg(
        count("*"), avg(when(is_labelled(), col(LABEL))), F.min(TIME), F.max(TIME)
    ).first()
    return {
        "numeric_columns": [
            name for name in numeric_columns(transactions_df) if name != LABEL
        ],
        "text_columns": [
            name for name, dtype in transactions_df.dtypes if dtype == "string"
        ],
        "target": LABEL,
        "fraud_rate": fraud_rate,
        "row_count": row_count,
        "date_range": {"start": start, "end": end},
    }
