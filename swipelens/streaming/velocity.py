"""Real-time velocity and spending features for streaming transactions.

A per-key state function would send all of a hot card's rows and history to one task. State is
stored in two logs instead: one summary row per card, and the timestamps of each card's last day of
activity. Each batch reads and writes state only for its own cards and is processed in slices.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from swipelens.concurrency import run_concurrently
from swipelens.features.velocity import AGES, FIRST_GAP_HOURS, trailing_counts
from swipelens.functions.numbers import null_to_false, null_to_zero
from swipelens.functions.times import MICROS_PER_HOUR, epoch_micros
from swipelens.operators.lookup import join_lookup
from swipelens.operators.running import Max, Moments, Sum, with_running_aggregates
from swipelens.operators.selection import alias_columns
from swipelens.operators.slices import Slices
from swipelens.scratch import materialize, materialize_with_metrics, new_scratch_path
from swipelens.sources.stores import BatchLog, KeyedLog
from swipelens.sources.tables import ROW_ID, TIME
from swipelens.streaming.runner import run_stream, stream_table

FEATURES_SCHEMA = """row_id bigint, prior_count bigint, prior_amt_mean double,
    prior_amt_std double, is_late boolean, time_since_last_transaction double,
    transactions_last_hour bigint, transactions_last_day bigint"""
CARDS_SCHEMA = f"cc_num string, rows bigint, amounts {Moments.TYPE}, latest bigint"
RECENT_SCHEMA = "cc_num string, time bigint, rows bigint"

_CARD_KEYS = ["cc_num"]
_MIN_ID_SENTINEL = -(2**63)


def track_velocity(
    transactions: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Compute transaction features from each card's earlier rows. Batches must arrive in ID order."""
    spark = transactions.sparkSession
    feature_log = BatchLog(spark, f"{output}/features", FEATURES_SCHEMA)
    card_state_log = KeyedLog(spark, f"{output}/cards", CARDS_SCHEMA, *_CARD_KEYS)
    activity_log = KeyedLog(spark, f"{output}/recent", RECENT_SCHEMA, *_CARD_KEYS)
    stream_df = transactions.dropna(subset=[*_CARD_KEYS, TIME]).select(
        ROW_ID, *_CARD_KEYS, "amt", epoch_micros(col(TIME)).alias("time")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def drop_expired(activity_df: DataFrame) -> DataFrame:
            latest_times_df = materialize(
                card_state_log.newest(batch_id + 1).select(*_CARD_KEYS, "latest")
            )
            return join_lookup(activity_df, latest_times_df, _CARD_KEYS, "time").filter(
                _is_within_retention()
            )

        def write_features() -> None:
            min_clock = F.min(greatest("time", "latest"))
            enriched_df, metrics = materialize_with_metrics(
                _with_prior_card_stats(batch_df, card_state_df), clock=min_clock
            )
            in_lookback = col("time") > (metrics["clock"] or 0) - max(AGES.values())
            counts_df = _with_trailing_counts(
                enriched_df, activity_log.read(batch_id, batch_df).filter(in_lookback)
            )
            feature_log.write(_select_features(counts_df), batch_id)

        def write_state() -> None:
            card_state_log.append(_update_card_state(batch_df, card_state_df), batch_id)
            activity_df = batch_df.groupBy(*_CARD_KEYS, "time").agg(
                count("*").alias("rows")
            )
            activity_log.append(activity_df, batch_id, drop_expired)

        card_state_df = materialize(card_state_log.newest(batch_id, batch_df))
        run_concurrently(spark, write_features, write_state)

    run_stream(stream_df, process_batch, output, interval)
    return feature_log.read()


def stream_card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-card velocity and spending features for each incoming transaction."""
    transactions = stream_table(spark, data_dir, "card_transactions")
    return track_velocity(transactions, new_scratch_path(spark, "velocity"))


def _card_aggregates() -> dict[str, Sum | Moments | Max]:
    return {"rows": Sum(lit(1)), "amounts": Moments("amt"), "latest": Max("time")}


def _merge_prior_state(df: DataFrame) -> DataFrame:
    merged_cols = {
        name: agg.merge(col("known")[name], col(name))
        for name, agg in _card_aggregates().items()
    }
    return df.withColumns(merged_cols).drop("known")


def _as_prior_state(card_state_df: DataFrame) -> DataFrame:
    return card_state_df.select(*_CARD_KEYS, struct(*_card_aggregates()).alias("known"))


def _with_prior_card_stats(batch_df: DataFrame, card_state_df: DataFrame) -> DataFrame:
    """Enrich each row with aggregates over the same card's previously received transactions."""
    running_stats_df = with_running_aggregates(
        batch_df, Slices.fit(batch_df, _CARD_KEYS, [ROW_ID]), _card_aggregates()
    )
    return _merge_prior_state(
        join_lookup(
            running_stats_df, _as_prior_state(card_state_df), _CARD_KEYS, ROW_ID
        )
    )


def _update_card_state(batch_df: DataFrame, card_state_df: DataFrame) -> DataFrame:
    """Return the updated state of each card in the batch."""
    batch_stats_df = batch_df.groupBy(*_CARD_KEYS).agg(
        *alias_columns({n: agg.of_rows() for n, agg in _card_aggregates().items()})
    )
    return _merge_prior_state(
        batch_stats_df.join(_as_prior_state(card_state_df), _CARD_KEYS, "left")
    )


def _is_within_retention() -> Column:
    """Check whether a timestamp can still fall within a trailing window of an on-time row."""
    return col("time") + max(AGES.values()) > col("latest")


def _with_trailing_counts(enriched_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Add a running count for each age threshold in ``AGES``.

    A card's ``clock`` (its maximum event time so far) never decreases, so sorting by clock and ID
    gives arrival order. Each transaction inserts one marker per threshold into that order: where
    its age by the clock reaches the threshold, or at its own position if it arrived that old.
    """
    time = col("time")
    clock = col("clock")
    age = col("age")
    current_df = enriched_df.withColumns(
        {"clock": greatest(time, "latest"), "weight": lit(1)}
    )
    history_df = activity_df.select(
        *_CARD_KEYS,
        time,
        time.alias("clock"),
        lit(_MIN_ID_SENTINEL).alias(ROW_ID),
        col("rows").alias("weight"),
    )
    markers_df = (
        history_df.union(current_df.select(*history_df.columns))
        .withColumn("age", explode(lit(list(AGES.values()))))
        .withColumns(
            {
                "clock": greatest(clock, time + age),
                "turn": when(time + age > clock, _MIN_ID_SENTINEL).otherwise(
                    col(ROW_ID)
                ),
            }
        )
    )
    events_df = current_df.withColumns(
        {"age": lit(0), "turn": col(ROW_ID)}
    ).unionByName(markers_df, allowMissingColumns=True)
    slices = Slices.fit(events_df, _CARD_KEYS, ["clock", "turn", "age", ROW_ID])
    count_aggs = {
        name: Sum(when(age == threshold, col("weight")))
        for name, threshold in AGES.items()
    }
    return with_running_aggregates(events_df, slices, count_aggs).filter(age == 0)


def _select_features(counts_df: DataFrame) -> DataFrame:
    time = col("time")
    latest = col("latest")
    amounts = col("amounts")
    is_late = null_to_false(time < latest)
    gap_hours = coalesce((time - latest) / MICROS_PER_HOUR, lit(FIRST_GAP_HOURS))
    velocity_cols = {"time_since_last_transaction": gap_hours, **trailing_counts()}
    return counts_df.select(
        ROW_ID,
        null_to_zero(col("rows")).alias("prior_count"),
        amounts["mean"].alias("prior_amt_mean"),
        Moments.sample_deviation(amounts).alias("prior_amt_std"),
        is_late.alias("is_late"),
        *(when(~is_late, value).alias(name) for name, value in velocity_cols.items()),
    )
