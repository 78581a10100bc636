"""The main model's features for incoming payments, computed incrementally from card history.

A payment's history is its card's stored history plus the card's new payments that arrived before
it, regardless of event time. Stored history is passed in as one summary row per card and a table
of payment timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    shiftright,
    when,
)

from swipelens.features.history import cardholder_and_calendar_columns
from swipelens.functions.times import MICROS_PER_HOUR, epoch_micros
from swipelens.operators.lookup import join_lookup
from swipelens.operators.running import Max, Moments, Sum, with_running_aggregates
from swipelens.operators.selection import alias_columns
from swipelens.operators.slices import Slices
from swipelens.scratch import materialize
from swipelens.sources.tables import TIME

CARD, MOMENT = "cc_num", "moment"
# Default age when the cardholder's date of birth cannot be parsed.
DEFAULT_AGE = 40

_HISTORY_LEVEL = -1


def to_history_records(transactions: DataFrame) -> DataFrame:
    """Select card, amount and ``MOMENT`` (epoch microseconds), dropping rows without a card."""
    event_time = epoch_micros(col(TIME)).alias(MOMENT)
    return transactions.dropna(subset=CARD).select(CARD, "amt", event_time)


def summarize_cards(history_df: DataFrame) -> DataFrame:
    return history_df.groupBy(CARD).agg(
        Moments("amt").of_rows().alias("amounts"), F.max(MOMENT).alias("latest")
    )


def add_live_history(
    payments: DataFrame,
    arrival_col: str,
    card_summaries: DataFrame,
    history_timestamps: DataFrame,
) -> DataFrame:
    """Add history features to materialized payments with ``MOMENT`` and a unique ``arrival_col``."""
    slices = Slices.fit(payments, [CARD], [arrival_col])
    running_aggs = {"_place": Sum(lit(1)), "_amounts": Moments("amt")}
    indexed_df = materialize(
        with_running_aggregates(
            payments, slices, running_aggs, {"_arrivals": Sum(lit(1))}
        )
    )
    lookup_df = materialize(card_summaries.select(CARD, col("amounts").alias("_past")))
    enriched_df = join_lookup(indexed_df, lookup_df, [CARD], arrival_col).join(
        _find_previous_timestamps(indexed_df, arrival_col, history_timestamps),
        arrival_col,
        "left",
    )

    for partial_moments in (col("_past"), Moments("amt").of_own_row()):
        enriched_df = enriched_df.withColumn(
            "_amounts", Moments.merge(col("_amounts"), partial_moments)
        )
    has_card = col(CARD).isNotNull()
    row_features = cardholder_and_calendar_columns()
    features = {
        "transaction_time": (col(MOMENT) - col("_previous")) / MICROS_PER_HOUR,
        "transaction_std": when(has_card, Moments.sample_deviation(col("_amounts"))),
        "transaction_avg": when(has_card, col("_amounts")["mean"]),
        **row_features,
        "age": coalesce(row_features["age"], lit(DEFAULT_AGE)),
    }
    return enriched_df.select(
        *(f"`{name}`" for name in payments.columns), *alias_columns(features)
    )


def _find_previous_timestamps(
    indexed_df: DataFrame, arrival_col: str, history_timestamps: DataFrame
) -> DataFrame:
    """Find the latest timestamp in each payment's history at or before its own event time.

    As in a Fenwick tree, the arrivals before index n split into one aligned block per set bit of n.
    Each payment emits query rows for those blocks and the stored history, and data rows for the
    blocks that later payments query. This takes O(log n) rows per payment, even when events arrive
    out of order.
    """
    arrival_index = col("_place")
    level = col("level")
    levels = sequence(lit(_HISTORY_LEVEL), length(F.bin(col("_arrivals") - 1)) - 1)
    block = when(level == _HISTORY_LEVEL, 1).otherwise(
        call_function("shiftright", arrival_index, level)
    )

    def build_block_entries(
        df: DataFrame, block: Column, arrival_id: Column
    ) -> DataFrame:
        columns = {
            "pair": shiftright(block, 1),
            "looks": block % 2,
            arrival_col: arrival_id,
        }
        return df.dropna(subset=[CARD, MOMENT]).select(
            CARD, level, MOMENT, *alias_columns(columns)
        )

    new_entries = build_block_entries(
        indexed_df.withColumn("level", explode(levels)), block, col(arrival_col)
    )
    history_entries = build_block_entries(
        history_timestamps.withColumn("level", lit(_HISTORY_LEVEL)), lit(0), lit(0)
    ).distinct()
    events = materialize(new_entries.union(history_entries))
    slices = Slices.fit(events, [CARD, "level", "pair"], [MOMENT, "looks", arrival_col])
    is_query = col("looks") == 1
    running_max_df = with_running_aggregates(
        events, slices, {"_previous": Max(when(~is_query, col(MOMENT)))}
    )
    return (
        running_max_df.filter(is_query)
        .groupBy(arrival_col)
        .agg(F.max("_previous").alias("_previous"))
    )
