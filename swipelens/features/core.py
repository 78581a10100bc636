"""Transaction amount, city population and categorical features."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log1p,
    lower,
    sqrt,
    try_divide,
    when,
)

from swipelens.functions.json_text import literal
from swipelens.functions.numbers import stable_stddev, flag, is_whole, null_to_zero
from swipelens.operators.lookup import join_lookup, estimated_size_bytes
from swipelens.operators.quantiles import VALUE, WEIGHT, with_ranks
from swipelens.operators.selection import alias_columns, stack_rows
from swipelens.operators.slices import Slices
from swipelens.operators.statistics import (
    Quantile,
    Statistics,
    StatisticSpecs,
    table_statistics,
)
from swipelens.scratch import materialize_with_metrics
from swipelens.sources.tables import ROW_ID, read_transactions

# Risk weight per purchase category; unlisted categories default to 0.
CATEGORY_RISK = {
    "grocery_pos": 1,
    "gas_transport": 2,
    "misc_net": 3,
    "grocery_net": 1,
    "entertainment": 4,
    "misc_pos": 3,
}
# States treated as high-risk.
HIGH_RISK_STATES = ("CA", "FL", "TX", "NY")

# Default percentile rank when there are no other amounts to compare against.
NEUTRAL_RANK = 0.5


def core_statistics() -> StatisticSpecs:
    """Return the specs for the table statistics required by ``core_columns``."""
    return {
        "amt_mean": avg("amt"),
        "amt_std": stable_stddev("amt"),
        "amt_p90": Quantile("amt", 0.9),
        "city_pop_mean": avg("city_pop"),
        "city_pop_std": stable_stddev("city_pop"),
        "city_pop_p80": Quantile("city_pop", 0.8),
    }


def core_columns(stats: Statistics) -> dict[str, Column]:
    """Return the core feature expressions.

    Numeric transforms are null where undefined; flags and the category risk default to 0.
    """
    amount = col("amt")
    population = col("city_pop")
    risk_by_category = literal(CATEGORY_RISK, "map<string, int>")
    return {
        "amt_log": log1p(amount),
        "amt_sqrt": when(amount >= 0, sqrt(amount)),
        "amt_zscore": try_divide(amount - stats["amt_mean"], stats["amt_std"]),
        "city_pop_log": log1p(population),
        "city_pop_zscore": try_divide(
            population - stats["city_pop_mean"], stats["city_pop_std"]
        ),
        "is_high_amount": flag(amount > stats["amt_p90"]),
        "is_round_amount": flag(is_whole(amount)),
        "is_large_city": flag(population > stats["city_pop_p80"]),
        "gender_m": flag(col("gender") == "M"),
        "gender_f": flag(col("gender") == "F"),
        "category_risk": null_to_zero(risk_by_category[lower("category")]),
        "state_high_risk": flag(col("state").isin(*HIGH_RISK_STATES)),
    }


def fit_amount_ranks(
    transactions: DataFrame, by: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds each amount's percentile rank, overall and within its category.

    Ties get their average rank. Only distinct amounts are ranked, so the transactions are never
    sorted, and are not shuffled as long as the distinct amounts are small enough to broadcast.
    """
    category, amount = col("category"), col("amt")
    rank_scopes = stack_rows(
        {"in_category": lit(in_category), "category": when(lit(in_category), category)}
        for in_category in (False, True)
    )
    group_cols = [*by, "in_category", "category"]
    # Null amounts are not ranked, but still count when checking for single-row categories.
    counts, count_metrics = materialize_with_metrics(
        transactions.select(*by, "amt", rank_scopes)
        .groupBy(*group_cols, null_to_zero(amount).alias(VALUE))
        .agg(count(amount).alias(WEIGHT), count("*").alias("rows")),
        amounts=count("*"),
    )
    slices = Slices.fit(counts, group_cols, [VALUE], count_metrics["amounts"])
    ranked_df = with_ranks(counts, slices, group_rows="rows")
    percentile = try_divide(col("below") + (col(WEIGHT) + 1) / 2, "total")
    ranks = ranked_df.filter(~col("in_category") | (col("group_rows") > 1)).select(
        *group_cols, col(VALUE).alias("amt"), percentile.alias("rank")
    )
    ranks, rank_metrics = materialize_with_metrics(
        ranks, size=estimated_size_bytes(ranks)
    )

    def join_rank(
        df: DataFrame, output_col: str, in_category: bool, join_keys: list[str]
    ) -> DataFrame:
        lookup_df = ranks.filter(col("in_category") == in_category).select(
            *join_keys, col("rank").alias(output_col)
        )
        return join_lookup(
            df,
            lookup_df,
            join_keys,
            ROW_ID,
            rank_metrics["size"] or 0,
            source=transactions,
        )

    def add_ranks(df: DataFrame) -> DataFrame:
        df = join_rank(df, "amt_percentile", False, [*by, "amt"])
        df = join_rank(df, "amt_percentile_in_category", True, [*by, "category", "amt"])
        return df.fillna({"amt_percentile_in_category": NEUTRAL_RANK})

    return add_ranks


def core_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add amount, population, gender, category and state features to every transaction."""
    transactions = read_transactions(spark, data_dir)
    stats = table_statistics(transactions, core_statistics())
    return transactions.select(ROW_ID, *alias_columns(core_columns(stats)))


def amount_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each transaction's amount among all transactions and within its category."""
    transactions = read_transactions(spark, data_dir)
    ranked_df = transactions.transform(fit_amount_ranks(transactions))
    return ranked_df.select(ROW_ID, "amt_percentile", "amt_percentile_in_category")
