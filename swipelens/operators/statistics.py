"""Table-level and per-group statistics for use in row-level expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from swipelens.concurrency import run_concurrently
from swipelens.operators.lookup import join_lookup
from swipelens.operators.quantiles import (
    VALUE,
    quantile,
    ranked_values,
    value_counts,
    with_ranks,
)
from swipelens.operators.selection import alias_columns
from swipelens.operators.slices import Slices
from swipelens.scratch import materialize
from swipelens.session import min_slice_rows

SKETCH_ACCURACY = 1000
# Three times the sketch's rank error. With at least MIN_ROWS_TO_NARROW rows, the bracket is wide
# enough to contain both values used to interpolate a quantile.
BRACKET_MARGIN = 3 / SKETCH_ACCURACY
MIN_ROWS_TO_NARROW = 2 * SKETCH_ACCURACY

_COLUMN = "_column"


@dataclass(frozen=True)
class Quantile:
    """The exact quantile of a column's non-null values."""

    column: str
    probability: float


@dataclass(frozen=True)
class Mode:
    """The most frequent non-null value of a string column; ties resolve to the smallest value."""

    column: str


StatisticSpecs = Mapping[str, Column | Quantile | Mode]
Statistics = Mapping[str, Column]


def fit_statistics(df: DataFrame, specs: StatisticSpecs) -> dict[str, Any]:
    """Compute the requested aggregates, quantiles and modes over all rows.

    Quantiles need two scans and minimal shuffling: a sketch brackets each quantile with lower and
    upper bounds, then only the distinct values within those bounds are counted individually.
    """
    mode_specs = _filter_specs_by_type(specs, Mode)
    if not mode_specs:
        return _fit_numeric_statistics(df, specs)
    numeric_stats, modes_row = run_concurrently(
        df.sparkSession,
        lambda: _fit_numeric_statistics(df, specs),
        _compute_modes(df, mode_specs, ()).first,
    )
    return numeric_stats | modes_row.asDict()


def as_literals(values: Mapping[str, Any]) -> Statistics:
    """Convert fitted values to literal columns."""
    return {name: lit(value) for name, value in values.items()}


def table_statistics(df: DataFrame, specs: StatisticSpecs) -> Statistics:
    return as_literals(fit_statistics(df, specs))


def with_statistics(
    df: DataFrame, specs: StatisticSpecs, by: Sequence[str], salt_by: str
) -> tuple[DataFrame, Statistics]:
    """Return the DataFrame and expressions for the statistics of each row's group.

    If ``by`` is empty, the statistics are literals. Otherwise they are joined as extra columns
    named after the keys of ``specs``, which the caller should drop after use.
    """
    if not by:
        return df, table_statistics(df, specs)
    stats_df = materialize(_group_statistics(df, specs, by))
    return join_lookup(df, stats_df, by, salt_by), {name: col(name) for name in specs}


def _fit_numeric_statistics(df: DataFrame, specs: StatisticSpecs) -> dict[str, Any]:
    quantile_specs = _filter_specs_by_type(specs, Quantile)
    probabilities: dict[str, list[float]] = {}
    for spec in sorted(quantile_specs.values(), key=lambda spec: spec.probability):
        probabilities.setdefault(spec.column, []).append(spec.probability)

    agg_exprs = alias_columns(_filter_specs_by_type(specs, Column))
    agg_exprs += [
        _quantile_sketch(name, probs).alias(f"_sketch_{name}")
        for name, probs in probabilities.items()
    ]
    values = df.agg(*agg_exprs).first().asDict() if agg_exprs else {}
    if quantile_specs:
        sketches = {name: values.pop(f"_sketch_{name}") for name in probabilities}
        values |= (
            _read_quantiles(_rank_brackets(df, sketches), quantile_specs, ())
            .first()
            .asDict()
        )
    return values


def _group_statistics(
    df: DataFrame, specs: StatisticSpecs, by: Sequence[str]
) -> DataFrame:
    stats_dfs = []
    if aggregates := _filter_specs_by_type(specs, Column):
        stats_dfs.append(df.groupBy(*by).agg(*alias_columns(aggregates)))
    if quantile_specs := _filter_specs_by_type(specs, Quantile):
        columns = {
            spec.column: col(spec.column).cast("double")
            for spec in quantile_specs.values()
        }
        ranked_df = ranked_values(
            _unpivot_columns(df, columns, by), [*by, _COLUMN], VALUE
        )
        stats_dfs.append(_read_quantiles(ranked_df, quantile_specs, by))
    if mode_specs := _filter_specs_by_type(specs, Mode):
        stats_dfs.append(_compute_modes(df, mode_specs, by))
    joined_df, *remaining_dfs = stats_dfs
    for stats_df in remaining_dfs:
        joined_df = joined_df.join(stats_df, list(by), "full")
    return joined_df


def _filter_specs_by_type(specs: StatisticSpecs, spec_type: type) -> dict:
    return {name: spec for name, spec in specs.items() if isinstance(spec, spec_type)}


def _unpivot_columns(
    df: DataFrame, columns: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    selected_df = df.select(*by, *alias_columns(columns))
    return selected_df.unpivot(list(by), list(columns), _COLUMN, VALUE)


def _quantile_sketch(column: str, probabilities: Sequence[float]) -> Column:
    edge_probabilities = [
        min(1.0, max(0.0, probability + sign * BRACKET_MARGIN))
        for probability in probabilities
        for sign in (-1, 1)
    ]
    edges = percentile_approx(
        col(column).cast("double"), edge_probabilities, SKETCH_ACCURACY
    )
    return struct(count(column).alias("rows"), edges.alias("edges"))


def _rank_brackets(df: DataFrame, sketches: Mapping[str, Any]) -> DataFrame:
    """Compute ranked value counts per column, slicing only if the brackets may hold many values."""
    columns, max_distinct_values = {}, 0.0
    for name, (row_count, edges) in sketches.items():
        value = col(name).cast("double")
        if row_count < MIN_ROWS_TO_NARROW:
            columns[name], cardinality_bound = value, row_count
        else:
            columns[name] = _clamp_to_brackets(value, edges)
            cardinality_bound = (
                row_count * len(edges) * (BRACKET_MARGIN + 1 / SKETCH_ACCURACY)
            )
        max_distinct_values += cardinality_bound
    clamped_df = _unpivot_columns(df, columns, ())
    if max_distinct_values > min_slice_rows(df.sparkSession):
        return ranked_values(clamped_df, [_COLUMN], VALUE)
    # The counts fit in a single partition, which avoids two more shuffles when ranking them.
    counts_df = value_counts(clamped_df, [_COLUMN], VALUE).coalesce(1)
    return with_ranks(counts_df, Slices([_COLUMN], [VALUE]))


def _clamp_to_brackets(value: Column, edges: Sequence[float]) -> Column:
    """Clamp values outside the brackets to an edge, preserving the ranks within each bracket."""
    lower_bounds = edges[::2]
    upper_bounds = edges[1::2]
    clamped = when(value.isNull(), value)
    for lower, upper, previous_edge in zip(
        lower_bounds, upper_bounds, [lower_bounds[0], *upper_bounds]
    ):
        clamped = clamped.when(value < lower, previous_edge).when(value <= upper, value)
    return clamped.otherwise(upper_bounds[-1])


def _read_quantiles(
    ranked_df: DataFrame, quantile_specs: Mapping[str, Quantile], by: Sequence[str]
) -> DataFrame:
    probabilities = sorted({spec.probability for spec in quantile_specs.values()})
    quantiles_df = ranked_df.groupBy(*by, _COLUMN).agg(
        array(*map(quantile, probabilities)).alias(VALUE)
    )
    pivot_specs = {
        name: (spec.column, col(VALUE)[probabilities.index(spec.probability)])
        for name, spec in quantile_specs.items()
    }
    return _pivot_statistics(quantiles_df, pivot_specs, by)


def _compute_modes(
    df: DataFrame, mode_specs: Mapping[str, Mode], by: Sequence[str]
) -> DataFrame:
    modes_df = (
        _unpivot_columns(
            df, {spec.column: col(spec.column) for spec in mode_specs.values()}, by
        )
        .filter(col(VALUE).isNotNull())
        .groupBy(*by, _COLUMN, VALUE)
        .count()
        .groupBy(*by, _COLUMN)
        .agg(min_by(VALUE, struct(-col("count"), VALUE)).alias(VALUE))
    )
    pivot_specs = {name: (spec.column, col(VALUE)) for name, spec in mode_specs.items()}
    return _pivot_statistics(modes_df, pivot_specs, by)


def _pivot_statistics(
    column_stats_df: DataFrame,
    pivot_specs: Mapping[str, tuple[str, Column]],
    by: Sequence[str],
) -> DataFrame:
    return column_stats_df.groupBy(*by).agg(
        *(
            F.max(when(col(_COLUMN) == column, value)).alias(name)
            for name, (column, value) in pivot_specs.items()
        )
    )
