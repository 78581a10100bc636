"""Intermediate tables for corpus jobs, materialized in the cluster's shared storage."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, spark_partition_id

from swipelens.operators.lookup import join_lookup, estimated_size_bytes
from swipelens.scratch import materialize_with_metrics
from swipelens.session import settings

# Shuffle files can be as large as the corpus and are not needed once a table is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with its row count (``rows``) and any other aggregates."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize_with_metrics(df, rows=count("*"), **aggregates)


def stored(df: DataFrame) -> DataFrame:
    return store_with_metrics(df)[0]


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key and a size estimated at write time."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def store(cls, df: DataFrame, *keys: str) -> "Lookup":
        table, metrics = store_with_metrics(df, size=estimated_size_bytes(df))
        return cls(table, keys, metrics["size"] or 0)

    def onto(self, df: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Left-join the lookup to ``df``, broadcasting it if small and salting hot keys otherwise.

        Using the input partition ID as the salt also distributes identical rows.
        """
        salted_df = df.withColumn("_partition", spark_partition_id())
        source = df if source is None else source
        joined_df = join_lookup(
            salted_df, self.table, self.keys, "_partition", self.size, source
        )
        return joined_df.drop("_partition")

    def renamed(self, **renames: str) -> "Lookup":
        columns = (renames.get(name, name) for name in self.table.columns)
        keys = [renames.get(key, key) for key in self.keys]
        return replace(self, table=self.table.toDF(*columns), keys=keys)
