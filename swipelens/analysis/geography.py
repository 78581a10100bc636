"""Cardholder locations and home-to-merchant distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, sqrt, var_pop, when

from swipelens.features.location import (
    AWAY_THRESHOLD_KM,
    DISTANCE_COL,
    DISTANCE_BANDS,
    with_distance,
)
from swipelens.functions.text import matching_condition_names
from swipelens.operators.sampling import SAMPLE_NO, sample_rows
from swipelens.operators.selection import create_literal_frame
from swipelens.sources.tables import (
    LABEL,
    ROW_ID,
    class_segments,
    is_labelled,
    is_legitimate,
    read_transactions,
)

MAP_SAMPLE_ROWS = 1000


def describe_geographic_spread(transactions: DataFrame) -> DataFrame:
    """Compute location statistics for all, fraudulent, legitimate, near and far transactions.

    Returns one row per segment, with zeros for empty segments.
    """
    distance = col(DISTANCE_COL)
    segments = class_segments() | {
        "near": distance < DISTANCE_BANDS["very_close"],
        "far": distance > AWAY_THRESHOLD_KM,
    }
    segment_stats = (
        with_distance(transactions.dropna(subset=["lat", "long"]))
        .withColumn("segment", explode(matching_condition_names(segments)))
        .groupBy("segment")
        .agg(
            count("*").alias("row_count"),
            *(
                aggregate(coordinate).alias(f"{coordinate}_{name}")
                for coordinate in ("lat", "long")
                for name, aggregate in (("min", F.min), ("max", F.max), ("mean", avg))
            ),
            sqrt(var_pop("lat") + var_pop("long")).alias("spread"),
            avg(distance).alias("avg_distance"),
            F.max(distance).alias("max_distance"),
            avg(when(is_labelled(), col(LABEL))).alias("fraud_rate"),
        )
    )
    segment_rows = [{"segment": name} for name in segments]
    all_segments = create_literal_frame(
        transactions.sparkSession, segment_rows, "segment string"
    )
    return all_segments.join(segment_stats, "segment", "left").fillna(0)


def geographic_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cardholder locations and purchase distances, overall, by class and by distance."""
    return describe_geographic_spread(read_transactions(spark, data_dir))


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of legitimate transactions, small enough to plot."""
    legitimate = read_transactions(spark, data_dir).filter(is_legitimate())
    points = legitimate.select(ROW_ID, "lat", "long", "amt")
    return sample_rows(points, MAP_SAMPLE_ROWS, ROW_ID).select(
        SAMPLE_NO, *points.columns
    )
