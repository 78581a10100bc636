"""Schemas and readers for the tables in a data directory. Timestamps are timezone-naive UTC."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipelens.session import apply_default_settings

ROW_ID = "row_id"
TIME = "trans_date_trans_time"
LABEL = "is_fraud"

TRANSACTION_TYPES = {
    TIME: "timestamp_ntz",
    "cc_num": "string",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "string",
    "lat": "double",
    "long": "double",
    "city_pop": "bigint",
    "job": "string",
    "dob": "string",
    "trans_num": "string",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
    LABEL: "int",
    "merch_zipcode": "string",
}

# Maps each transaction column to its field name in source files and scoring requests.
FIELD_NAMES = {column: column for column in TRANSACTION_TYPES} | {
    "first_name": "first",
    "last_name": "last",
}

SCHEMAS = {
    "card_transactions": f"{ROW_ID} bigint, "
    + ", ".join(
        f"{column} {data_type}" for column, data_type in TRANSACTION_TYPES.items()
    ),
    "transaction_files": "line_id bigint, file_name string, line_text string",
    "stream_messages": """
        message_id bigint, channel_name string, received_at timestamp_ntz, payload string""",
    "realtime_predictions": """
        id bigint, transaction_id string, prediction_timestamp timestamp_ntz,
        amount decimal(10,2), merchant_name string, category string, customer_location string,
        merchant_location string, fraud_probability decimal(5,4), is_fraud boolean,
        risk_level string, confidence_score decimal(5,4), model_version string,
        processing_time_ms int, transaction_data string, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "prediction_feedback": """
        feedback_id bigint, transaction_id string, actual_fraud boolean,
        reported_at timestamp_ntz, remark string""",
    "holdout_scores": """
        score_id bigint, model_version string, is_fraud int, fraud_probability double""",
    "system_metrics": """
        host_name string, sampled_at timestamp_ntz, cpu_usage double, memory_usage double,
        response_time_ms double""",
    "monitor_alerts": """
        alert_id bigint, alert_type string, raised_at timestamp_ntz, alert_data string""",
    "model_registry": """
        model_id string, model_version string, model_status string, created_at timestamp_ntz,
        promoted_at timestamp_ntz, updated_at timestamp_ntz, intercept double,
        terms array<struct<feature: string, weight: double>>""",
    "model_metrics": """
        id bigint, model_version string, accuracy decimal(5,4), precision_score decimal(5,4),
        recall_score decimal(5,4), f1_score decimal(5,4), auc_score decimal(5,4),
        training_date timestamp_ntz, created_at timestamp_ntz""",
    "daily_stats": """
        id bigint, stat_date date, total_transactions bigint, total_frauds bigint,
        fraud_rate decimal(5,4), avg_amount decimal(10,2), avg_processing_time_ms int,
        last_updated timestamp_ntz""",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return (
        apply_default_settings(spark)
        .read.schema(SCHEMAS[table])
        .parquet(table_path(data_dir, table))
    )


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "realtime_predictions")


def is_labelled() -> Column:
    return col(LABEL).isin(0, 1)


def is_fraud() -> Column:
    return col(LABEL) == 1


def is_legitimate() -> Column:
    return col(LABEL) == 0


def class_segments() -> dict[str, Column]:
    """Return filter conditions for all rows and for each class, keyed by report segment name."""
    return {"all": lit(True), "fraud": is_fraud(), "legitimate": is_legitimate()}


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions labelled as either fraud or legitimate."""
    return read_transactions(spark, data_dir).filter(is_labelled())
