"""Scoring with logistic regression coefficients stored in the model registry."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    desc,
    get,
    hour,
    lit,
    log1p,
    transform,
)

from swipelens.evaluation.scores import MODEL_COL, PROBABILITY_COL
from swipelens.features.location import DISTANCE_COL, distance_km
from swipelens.functions.json_text import literal_rows
from swipelens.functions.numbers import flag, null_to_zero
from swipelens.functions.risk import DECISION_THRESHOLD, confidence, risk_level, sigmoid
from swipelens.functions.times import epoch_micros, is_night
from swipelens.sources.tables import ROW_ID, TIME, read_table, read_transactions

log = logging.getLogger(__name__)

REGISTRY_FEATURES = ("amt", "amt_log", "city_pop_log", DISTANCE_COL, "hour", "is_night")
PRODUCTION = "production"

_MODEL_FIELDS = (
    f"{MODEL_COL} string, live_from bigint, intercept double, weights array<double>"
)


def get_production_models(registry_df: DataFrame) -> DataFrame:
    """Return the production models, most recently updated first."""
    production_df = registry_df.filter(col("model_status") == PRODUCTION)
    return production_df.orderBy(desc("updated_at"), desc("model_id"))


def with_linear_score(transactions_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Add the production model's probability and version, or nulls if no such model exists."""
    latest_rows = (
        row.asDict()
        for row in _coefficients(get_production_models(registry_df)).take(1)
    )
    model = get(literal_rows(latest_rows, _MODEL_FIELDS), 0)
    score_cols = {
        PROBABILITY_COL: linear_probability(model, col(TIME)),
        MODEL_COL: model[MODEL_COL],
    }
    return transactions_df.withColumns(score_cols)


def production_model_as_of(
    registry_df: DataFrame, df: DataFrame, event_time: Column
) -> Column:
    """Return the latest model promoted as of ``event_time``, or null before the first promotion.

    Only models that were active within the event time range of ``df`` are collected.
    """
    event_micros = epoch_micros(event_time)
    promoted_micros = epoch_micros(col("promoted_at"))
    start, end = map(lit, df.agg(F.min(event_micros), F.max(event_micros)).first())
    latest_first = desc("promoted_at"), desc("model_id")
    initial_df = (
        registry_df.filter(promoted_micros <= start).orderBy(*latest_first).limit(1)
    )
    active_df = initial_df.union(
        registry_df.filter((promoted_micros > start) & (promoted_micros <= end))
    )
    model_rows = _coefficients(active_df.orderBy(*latest_first)).collect()
    models = literal_rows((model.asDict() for model in model_rows), _MODEL_FIELDS)
    return get(F.filter(models, lambda model: model["live_from"] <= event_micros), 0)


def linear_probability(model: Column, event_time: Column) -> Column:
    """Compute the model's fraud probability for a transaction, treating null features as 0."""
    features = {
        "amt": col("amt"),
        "amt_log": log1p("amt"),
        "city_pop_log": log1p("city_pop"),
        DISTANCE_COL: distance_km(),
        "hour": hour(event_time),
        "is_night": flag(is_night(event_time)),
    }
    terms = (
        model["weights"][i] * null_to_zero(features[name])
        for i, name in enumerate(REGISTRY_FEATURES)
    )
    return sigmoid(sum(terms, model["intercept"]))


def score_in_production(
    transactions_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Score each transaction with the production model; return no rows if no such model exists."""
    if get_production_models(registry_df).isEmpty():
        log.warning("The registry holds no production model, so nothing was scored")
        transactions_df = transactions_df.limit(0)
    probability = col(PROBABILITY_COL)
    return with_linear_score(transactions_df, registry_df).select(
        *(f"`{name}`" for name in transactions_df.columns),
        probability,
        (probability > DECISION_THRESHOLD).alias("predicted_fraud"),
        risk_level(probability).alias("risk_level"),
        confidence(probability).alias("confidence_score"),
        MODEL_COL,
    )


def score_with_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with the registry's current production model."""
    transactions_df = read_transactions(spark, data_dir)
    scored_df = score_in_production(
        transactions_df, read_table(spark, data_dir, "model_registry")
    )
    return scored_df.drop(*transactions_df.drop(ROW_ID).columns)


def _coefficients(registry_df: DataFrame) -> DataFrame:
    """Return each model's weights in ``REGISTRY_FEATURES`` order, ignoring other terms."""

    def sum_feature_weights(feature: Column) -> Column:
        terms = array_sort(F.filter("terms", lambda term: term["feature"] == feature))
        return null_to_zero(
            aggregate(
                terms, lit(0.0), lambda acc, term: acc + null_to_zero(term["weight"])
            )
        )

    return registry_df.select(
        MODEL_COL,
        epoch_micros(col("promoted_at")).alias("live_from"),
        null_to_zero(col("intercept")).alias("intercept"),
        transform(lit(list(REGISTRY_FEATURES)), sum_feature_weights).alias("weights"),
    )
