"""Cardholder and merchant location features."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelens.functions.geo import haversine_km, grid_cell, planar_km
from swipelens.functions.numbers import band, flag
from swipelens.operators.selection import alias_columns
from swipelens.sources.tables import ROW_ID, read_transactions

DISTANCE_COL = "customer_merchant_distance"
# Upper bound of each distance band, in kilometres.
DISTANCE_BANDS = {
    "very_close": 10,
    "close": 50,
    "medium": 200,
    "far": 1000,
    "very_far": math.inf,
}
# Transactions farther than this from the cardholder's home get higher risk scores.
AWAY_THRESHOLD_KM = 100
SMALL_TOWN_POPULATION = 10_000

_COORDINATE_COLS = ("lat", "long", "merch_lat", "merch_long")


def distance_km() -> Column:
    """Return the great-circle distance between the cardholder and the merchant."""
    return haversine_km(*map(col, _COORDINATE_COLS))


def with_distance(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn(DISTANCE_COL, distance_km())


def location_columns(merchant_state: Column | None = None) -> dict[str, Column]:
    """Return the location feature expressions. Apply ``with_distance`` to the input first.

    Transactions have no merchant state column. If ``merchant_state`` is omitted, it defaults to the
    first two characters of the merchant's postal code, so numeric codes never match a state.
    """
    distance = col(DISTANCE_COL)
    merchant_zip = col("merch_zipcode")
    if merchant_state is None:
        merchant_state = merchant_zip.substr(1, 2)
    is_same_state = flag(col("state") == merchant_state)
    is_small_town = flag(col("city_pop") < SMALL_TOWN_POPULATION)
    return {
        DISTANCE_COL: distance,
        "planar_distance": planar_km(*map(col, _COORDINATE_COLS)),
        "distance_category": band(distance, DISTANCE_BANDS),
        "is_very_close": flag(distance < DISTANCE_BANDS["very_close"]),
        "is_local": flag(distance < DISTANCE_BANDS["close"]),
        "is_distant": flag(distance > DISTANCE_BANDS["medium"]),
        "same_zip_prefix": flag(col("zip").substr(1, 3) == merchant_zip.substr(1, 3)),
        "same_state": is_same_state,
        "location_risk_score": (
            0.4 * flag(distance > AWAY_THRESHOLD_KM)
            + 0.3 * (1 - is_same_state)
            + 0.3 * is_small_town
        ),
    }


def cluster_columns() -> dict[str, Column]:
    return {
        "location_cluster": grid_cell(col("lat"), col("long")),
        "merch_location_cluster": grid_cell(col("merch_lat"), col("merch_long")),
    }


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cardholder-to-merchant distance, distance bands, proximity flags and a risk score."""
    transactions = with_distance(read_transactions(spark, data_dir))
    return transactions.select(ROW_ID, *alias_columns(location_columns()))


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction's cardholder and merchant locations to 0.1-degree grid cells."""
    return read_transactions(spark, data_dir).select(
        ROW_ID, *alias_columns(cluster_columns())
    )
