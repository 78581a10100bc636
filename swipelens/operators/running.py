"""Exact running aggregates over groups of any size.

Each slice is aggregated with a regular window. For split keys, the result is merged with partial
aggregates from a table with one row per slice. The input rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    first,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from swipelens.functions.numbers import null_to_zero
from swipelens.operators.slices import SLICE, Slices

AggregateScope = Callable[[Column], Column]


def _group_scope(aggregate: Column) -> Column:
    return aggregate


def _window_scope(window: WindowSpec) -> AggregateScope:
    return lambda aggregate: aggregate.over(window)


@dataclass(frozen=True)
class Sum:
    """Sum of the non-null values, or 0 if there are none."""

    value: Column | str

    def of_rows(self, scope: AggregateScope = _group_scope) -> Column:
        return null_to_zero(scope(F.sum(self.value)))

    @staticmethod
    def of_parts(partial: Column, scope: AggregateScope) -> Column:
        return scope(F.sum(partial))

    @staticmethod
    def merge(left: Column, right: Column) -> Column:
        return null_to_zero(left) + null_to_zero(right)


@dataclass(frozen=True)
class Max:
    """Maximum of the non-null values, or null if there are none."""

    value: Column | str

    def of_rows(self, scope: AggregateScope = _group_scope) -> Column:
        return scope(F.max(self.value))

    @staticmethod
    def of_parts(partial: Column, scope: AggregateScope) -> Column:
        return scope(F.max(partial))

    @staticmethod
    def merge(left: Column, right: Column) -> Column:
        return greatest(left, right)


@dataclass(frozen=True)
class Moments:
    """Count, mean and sum of squared deviations of the non-null values, or null if there are none.

    Partial aggregates are merged with the pairwise update of Chan, Golub and LeVeque. Unlike a
    sum of squares, it is numerically stable when the values are large and close together.
    """

    value: Column | str

    TYPE = "struct<n: bigint, mean: double, squares: double>"

    def of_rows(self, scope: AggregateScope = _group_scope) -> Column:
        n = scope(count(self.value))
        moments = self._struct(
            n, scope(avg(self.value)), scope(var_pop(self.value)) * n
        )
        return when(n > 0, moments)

    def of_own_row(self) -> Column:
        value = col(self.value) if isinstance(self.value, str) else self.value
        return when(
            value.isNotNull(), self._struct(lit(1).cast("bigint"), value, lit(0.0))
        )

    @classmethod
    def of_parts(cls, partial: Column, scope: AggregateScope) -> Column:
        """Combine partial moments, centering the sums on the first mean for numerical stability."""
        origin = coalesce(
            scope(first(partial["mean"], ignorenulls=True)), partial["mean"]
        )
        delta = partial["mean"] - origin
        n = scope(F.sum(partial["n"]))
        delta_sum = scope(F.sum(partial["n"] * delta))
        m2 = (
            scope(F.sum(partial["squares"] + partial["n"] * delta * delta))
            - delta_sum * delta_sum / n
        )
        return when(
            n > 0, cls._struct(n, origin + delta_sum / n, greatest(m2, lit(0.0)))
        )

    @classmethod
    def merge(cls, left: Column, right: Column) -> Column:
        n = left["n"] + right["n"]
        delta = right["mean"] - left["mean"]
        right_weight = right["n"] / n
        m2 = (
            left["squares"]
            + right["squares"]
            + delta * delta * left["n"] * right_weight
        )
        merged = cls._struct(n, left["mean"] + delta * right_weight, m2)
        return when(left.isNull(), right).when(right.isNull(), left).otherwise(merged)

    @staticmethod
    def sample_deviation(moments: Column) -> Column:
        return sqrt(try_divide(moments["squares"], moments["n"] - 1))

    @staticmethod
    def population_deviation(moments: Column) -> Column:
        return sqrt(moments["squares"] / moments["n"])

    @staticmethod
    def _struct(n: Column, mean: Column, m2: Column) -> Column:
        return struct(n.alias("n"), mean.alias("mean"), m2.alias("squares"))


Aggregates = Mapping[str, Sum | Max | Moments]


def with_running_aggregates(
    df: DataFrame,
    slices: Slices,
    before: Aggregates,
    overall: Aggregates | None = None,
    window_overrides: Mapping[str, WindowSpec] | None = None,
) -> DataFrame:
    """Add per-group aggregates: ``before`` over preceding rows, ``overall`` over all rows.

    ``window_overrides`` replaces the window used within a slice, keyed by output column name.
    """
    overall = overall or {}
    aggregates = {**before, **overall}
    sliced_df = slices.assign(df)
    slice_windows = _window_frames(
        slices.window().orderBy(*slices.order), before, overall
    ) | dict(window_overrides or {})
    result_df = sliced_df.withColumns(
        {
            name: aggregate.of_rows(_window_scope(slice_windows[name]))
            for name, aggregate in aggregates.items()
        }
    )
    if not slices.cuts:
        return result_df.drop(SLICE)

    cross_slice_windows = _window_frames(
        Window.partitionBy(*slices.keys).orderBy(SLICE), before, overall
    )
    # At most two rows per slice boundary, so this is safe to broadcast for any input size.
    carry_df = (
        sliced_df.filter(slices.is_split)
        .groupBy(*slices.keys, SLICE)
        .agg(
            *(aggregate.of_rows().alias(name) for name, aggregate in aggregates.items())
        )
        .select(
            struct(*slices.keys, SLICE).alias("_part"),
            struct(
                *(
                    aggregate.of_parts(
                        col(name), _window_scope(cross_slice_windows[name])
                    ).alias(name)
                    for name, aggregate in aggregates.items()
                )
            ).alias("_carried"),
        )
    )
    slice_key = col("_part")
    carry = col("_carried")
    join_conditions = [
        col(name).eqNullSafe(slice_key[name]) for name in (*slices.keys, SLICE)
    ]
    running_columns = {
        name: aggregate.merge(carry[name], col(name))
        for name, aggregate in before.items()
    }
    overall_columns = {name: coalesce(carry[name], col(name)) for name in overall}
    return (
        result_df.join(broadcast(carry_df), join_conditions, "left")
        .withColumns(running_columns | overall_columns)
        .drop(SLICE, "_part", "_carried")
    )


def _window_frames(
    window: WindowSpec, before: Aggregates, overall: Aggregates
) -> dict[str, WindowSpec]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return dict.fromkeys(before, preceding_frame) | dict.fromkeys(
        overall, unbounded_frame
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers within each group. ``df`` is scanned multiple times."""
    numbered_df = with_running_aggregates(
        df, Slices.fit(df, by, order_by), {output_col: Sum(lit(1))}
    )
    return numbered_df.withColumn(output_col, col(output_col) + start)
