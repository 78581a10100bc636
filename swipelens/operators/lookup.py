"""Skew-aware lookup joins and broadcast size estimation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from swipelens.operators.slices import Slices
from swipelens.session import broadcast_bytes

_SALT = "_salt"
_ROW_OVERHEAD_BYTES = 32


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    lookup_bytes: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a materialized lookup table that has one row per join key.

    The lookup table is broadcast if it is small enough; its size is estimated unless
    ``lookup_bytes`` is given. Otherwise both sides are shuffled, and skewed keys are salted with
    the hash of ``salt_by``. If ``df`` is expensive to compute, pass the ``source`` it was derived
    from to detect skewed keys there instead.
    """
    if is_broadcastable(lookup_df, lookup_bytes):
        joined_df = df.join(broadcast(lookup_df), list(keys), "left")
    else:
        num_salts = Slices.fit(df if source is None else source, keys).pieces()
        salted_df = df.withColumn(_SALT, pmod(F.hash(salt_by), num_salts))
        replicated_df = lookup_df.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        joined_df = salted_df.join(replicated_df.hint("merge"), [*keys, _SALT], "left")
    lookup_columns = [name for name in lookup_df.columns if name not in keys]
    return joined_df.selectExpr(
        *(f"`{name}`" for name in (*df.columns, *lookup_columns))
    )


def filter_by_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of a large history table whose key occurs in a materialized batch.

    If the batch's keys can be broadcast, the history is scanned without a shuffle.
    """
    keys_df = batch_df.select(key)
    return history_df.join(
        broadcast(keys_df) if is_broadcastable(keys_df) else keys_df, key, "left_semi"
    )


def estimated_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of the rows in bytes."""
    return F.sum(sum(map(_field_bytes, df.schema.fields), lit(_ROW_OVERHEAD_BYTES)))


def is_broadcastable(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether a materialized table can be broadcast, estimating its size if not given."""
    if size_bytes is None:
        size_bytes = df.agg(estimated_size_bytes(df)).first()[0] or 0
    return size_bytes <= broadcast_bytes(df.sparkSession)


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        content = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(8)
    else:
        content = to_json(field.name)
    return 16 + coalesce(octet_length(content), lit(0))
