"""Column-level business rules and their violation counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, length, lit

from swipelens.operators.selection import create_literal_frame, stack_rows
from swipelens.sources.tables import read_transactions


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a column's value, or on its length if ``on_length`` is set."""

    column: str
    lowest: float
    highest: float
    on_length: bool = False
    required: bool = True

    def breaches(self) -> dict[str, Column]:
        value = col(self.column)
        if self.on_length:
            checked_value = length(value)
            min_rule = "too_short"
            max_rule = "too_long"
        else:
            checked_value = value
            min_rule = "below_minimum"
            max_rule = "above_maximum"
        null_check = {"missing": value.isNull()} if self.required else {}
        return null_check | {
            min_rule: checked_value < self.lowest,
            max_rule: checked_value > self.highest,
        }


# Plausibility checks for card transactions.
TRANSACTION_RULES = (
    Rule("amt", 0.01, 10_000),
    Rule("cc_num", 13, 19, on_length=True),
    Rule("lat", -90, 90),
    Rule("long", -180, 180),
    Rule("city_pop", 1, 50_000_000),
)


def count_violations(
    df: DataFrame, rules: Sequence[Rule] = TRANSACTION_RULES
) -> DataFrame:
    """Return one row per violated rule, skipping rules whose column is missing from ``df``."""
    violation_counts = [
        {
            "column_name": lit(rule.column),
            "rule_name": lit(name),
            "violation_count": count_if(is_violated),
        }
        for rule in rules
        if rule.column in df.columns
        for name, is_violated in rule.breaches().items()
    ]
    if not violation_counts:
        schema = "column_name string, rule_name string, violation_count bigint"
        return create_literal_frame(df.sparkSession, [], schema)
    return df.agg(stack_rows(violation_counts)).filter(col("violation_count") > 0)


def business_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each rule on amounts, card numbers, coordinates and populations."""
    return count_violations(read_transactions(spark, data_dir))
