"""Single-row summary of a labelled transaction dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    hour,
    min_by,
    struct,
    weekday,
    when,
)

from swipelens.analysis.fraud_rates import fraud_aggregates
from swipelens.features.age import AGE_COL, with_age
from swipelens.operators.selection import alias_columns
from swipelens.sources.files import load_first_available, with_missing_columns
from swipelens.sources.tables import (
    LABEL,
    TIME,
    is_fraud,
    is_labelled,
    is_legitimate,
    table_path,
)


def summarize(transactions: DataFrame) -> DataFrame:
    """Return counts, time range, fraud rate, class averages, and time and category highlights."""
    labelled = with_age(with_missing_columns(transactions).filter(is_labelled()))
    totals = labelled.agg(
        *fraud_aggregates(),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        count_distinct("merchant").alias("unique_merchants"),
        *(
            avg(when(in_class, col(column))).alias(f"avg_{name}_{measure}")
            for measure, column in (("amount", "amt"), ("age", AGE_COL))
            for name, in_class in (("fraud", is_fraud()), ("legit", is_legitimate()))
        ),
    ).withColumnRenamed("transaction_count", "total_transactions")
    combined = totals.withColumn("standouts", _compute_highlights(labelled).scalar())
    return combined.select(*totals.columns, "standouts.*")


def explore(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    """Summarise the first source that exists."""
    return summarize(load_first_available(spark, sources))


def exploration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the labelled transactions in ``data_dir``, falling back from Parquet to CSV."""
    parquet_path = table_path(data_dir, "card_transactions")
    return explore(spark, [parquet_path, parquet_path.removesuffix("parquet") + "csv"])


def _compute_highlights(labelled: DataFrame) -> DataFrame:
    dimensions = {
        "hour": hour(TIME),
        "weekday": weekday(TIME),
        "category": col("category"),
    }
    groups = (
        labelled.groupBy(*alias_columns(dimensions), LABEL)
        .count()
        .groupingSets([[name] for name in dimensions], *dimensions)
        .agg(*fraud_aggregates(weight="count"))
    )

    def argmin(dimension: str, measure: Column) -> Column:
        in_dimension = col(dimension).isNotNull()
        return min_by(dimension, when(in_dimension, struct(measure, dimension)))

    rate = col("fraud_rate")
    fraud_count = col("fraud_count")
    highlights = {
        "peak_hour": argmin("hour", -rate),
        "safest_hour": argmin("hour", rate),
        "peak_weekday": argmin("weekday", -rate),
        "safest_weekday": argmin("weekday", rate),
        "riskiest_category": argmin("category", -rate),
        "commonest_fraud_category": argmin("fraud_category", -fraud_count),
        "commonest_fraud_hour": argmin("fraud_hour", -fraud_count),
    }
    fraud_dimensions = {
        f"fraud_{name}": when(fraud_count > 0, col(name))
        for name in ("category", "hour")
    }
    return groups.withColumns(fraud_dimensions).agg(struct(*alias_columns(highlights)))
