"""Range partitioning of skewed groups into ordered slices of roughly equal size.

A window partitioned by card or merchant sends all rows of a hot key to one task. This module
detects hot keys from a bounded sample and splits each along its sort order, so that a window can
be partitioned by key and slice instead. Other keys are not split. The sample only affects how
work is distributed, never the results.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    map_from_entries,
    struct,
    when,
    xxhash64,
)

from swipelens.functions.json_text import literal_rows
from swipelens.session import min_slice_rows, shuffle_partitions

SLICE = "_slice"
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 16
SAMPLES_PER_SLICE = 20

_KEY, _POSITION = "_key", "_position"


@dataclass(frozen=True)
class Slices:
    """Range boundaries that split the groups defined by ``keys`` along the ``order`` columns.

    Each boundary in ``cuts`` is a key hash followed by values of the order columns, which must be
    integers, doubles or strings. There are at most ``MAX_SLICES`` boundaries.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[Row] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        row_count: int | None = None,
    ) -> "Slices":
        """Compute slice boundaries from a sample. Counts ``df`` unless ``row_count`` is given."""
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        num_slices = min(
            MAX_SLICES,
            SLICES_PER_PARTITION * shuffle_partitions(spark),
            row_count // min_slice_rows(spark),
        )
        if num_slices < 2:
            return cls(keys, order_by)
        positions_df = df.select(_key_hash(keys).alias(_KEY), *order_by)
        sample = positions_df.sample(
            min(1.0, SAMPLES_PER_SLICE * num_slices / row_count), seed=0
        ).collect()
        step = len(sample) // num_slices + 1
        groups = groupby(sorted(sample, key=_nulls_first_sort_key), key=itemgetter(0))
        return cls(
            keys,
            order_by,
            [boundary for _, group in groups for boundary in list(group)[step::step]],
        )

    @cached_property
    def is_split(self) -> Column:
        """Whether the row's key is split into multiple slices."""
        return _key_hash(self.keys).isin(
            sorted({boundary[0] for boundary in self.cuts})
        )

    def pieces(self) -> Column:
        """Return the number of slices for the row's key."""
        boundary_counts = Counter(boundary[0] for boundary in self.cuts)
        if not boundary_counts:
            return lit(1)
        entries = [
            {"hash": key_hash, "pieces": count + 1}
            for key_hash, count in boundary_counts.items()
        ]
        slice_counts = map_from_entries(
            literal_rows(entries, "hash bigint, pieces int")
        )
        return when(self.is_split, slice_counts[_key_hash(self.keys)]).otherwise(1)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which increases with the sort order within each key."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(0))
        with_position_df = df.withColumn(
            _POSITION, struct(_key_hash(self.keys).alias(_KEY), *self.order)
        )
        fields = with_position_df.schema[_POSITION].dataType.fields
        boundaries = literal_rows(
            (boundary.asDict() for boundary in self.cuts),
            ", ".join(
                f"`{field.name}` {field.dataType.simpleString()}" for field in fields
            ),
        )
        position = col(_POSITION)
        strides = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        slice_index = aggregate(
            lit(strides),
            lit(0),
            lambda acc, stride: acc
            + when(get(boundaries, acc + stride - 1) <= position, stride).otherwise(0),
        )  # Binary search over the sorted boundaries.
        is_split = position[_KEY].isin(sorted({boundary[0] for boundary in self.cuts}))
        return with_position_df.withColumn(
            SLICE, when(is_split, slice_index).otherwise(0)
        ).drop(_POSITION)

    def window(self) -> WindowSpec:
        """Return a window partitioned by key and slice."""
        return Window.partitionBy(*self.keys, SLICE)


def _nulls_first_sort_key(position: Row) -> list[tuple]:
    return [(value is not None, value) for value in position]


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)
