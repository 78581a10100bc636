"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node after its key's
hash. A shard accepts rows, ordered by a second hash, until it reaches capacity. Overflow rows move
clockwise to the next shard with spare capacity. Each pass fills at least one shard and processes
only unassigned rows, which are a few percent of the input after the first pass. Each shard's
candidate rows are numbered in slices, so no single task holds all of them.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from swipelens.functions.json_text import literal
from swipelens.llm.arrays import string_hashes
from swipelens.llm.batches import Columns, with_computed_columns
from swipelens.llm.corpus import pack_row, read_documents, unpack_row
from swipelens.llm.storage import stored, store_with_metrics
from swipelens.operators.running import Sum, with_running_aggregates
from swipelens.operators.slices import Slices
from swipelens.scratch import temporary_tables

_ASSIGNMENT_ORDER = ["priority", "content", "row_number"]
_LOOKUP_BYTES = 8 * 1024


@dataclass(frozen=True)
class Ring:
    points: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(cls, n_shards: int, virtual_nodes: int) -> "Ring":
        """Build a hash ring in which each shard's points are independent of the other shards."""
        node_names = [
            f"{shard}/{node}"
            for shard in range(n_shards)
            for node in range(virtual_nodes)
        ]
        points = string_hashes(pa.array(node_names)).view(np.int64)
        order = np.argsort(points, kind="stable")
        return cls(points[order], order // virtual_nodes)

    def only(self, has_capacity: np.ndarray) -> "Ring":
        mask = has_capacity[self.shards]
        return Ring(self.points[mask], self.shards[mask])

    def locate(self, positions: pa.Array) -> Columns:
        return [
            self.shards.take(
                self.points.searchsorted(positions.to_numpy()), mode="wrap"
            )
        ]


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_column: str = "doc_id",
    weight: Column | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 1024,
) -> DataFrame:
    """Add or overwrite ``shard`` and ``slot``, the row's consecutive index within its shard.

    Shard capacity is ``1 + slack`` times the mean load. By default the load is the row count, and
    counts differ by at most one. With a ``weight`` such as the size in bytes, a shard may exceed
    capacity by less than its last row's weight; null weights and those below 1 count as 1. Higher
    slack means fewer rows are reassigned when shards or rows are added.

    Null keys are hashed like any other key. Rows with the same key start at the same ring position
    and overflow like other rows. The result is independent of input order and partitioning.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Shards and virtual nodes must be positive, and the slack not negative"
        )
    row_weight = lit(1) if weight is None else greatest(weight.cast("bigint"), lit(1))
    with temporary_tables(df.sparkSession) as keep_table:
        unassigned, metrics = store_with_metrics(
            df.select(
                pack_row(),
                xxhash64(key_column).alias("position"),
                xxhash64(lit("priority"), key_column).alias("priority"),
                xxhash64(to_json(struct("*"))).alias("content"),
                monotonically_increasing_id().alias("row_number"),
                row_weight.alias("weight"),
            ),
            weight=F.sum("weight"),
        )
        total_weight = metrics["weight"] or 0
        base_capacity, remainder = divmod(
            total_weight + math.ceil(slack * total_weight), n_shards
        )
        free_capacity = base_capacity + (np.arange(n_shards) < remainder)
        used_slots = np.zeros(n_shards, np.int64)
        ring, assigned_dfs, n_unassigned = (
            Ring.of(n_shards, virtual_nodes),
            [],
            metrics["rows"],
        )
        while n_unassigned or not assigned_dfs:
            candidates = keep_table(
                stored(
                    _assign_candidate_slots(
                        unassigned,
                        n_unassigned,
                        ring.only(free_capacity > 0),
                        free_capacity,
                        used_slots,
                    )
                )
            )
            assigned_dfs.append(candidates.filter("admitted"))
            unassigned = candidates.filter(~col("admitted"))
            n_unassigned = 0
            shard_stats = candidates.groupBy("admitted", "shard").agg(
                F.count("*"), F.sum("weight")
            )
            for is_admitted, shard, count, weight_sum in shard_stats.collect():
                if is_admitted:
                    used_slots[shard] += count
                    free_capacity[shard] -= weight_sum
                else:
                    n_unassigned += count
    return unpack_row(reduce(DataFrame.union, assigned_dfs), "shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file name order matching slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_candidate_slots(
    unassigned: DataFrame,
    n_rows: int,
    ring: Ring,
    free_capacity: np.ndarray,
    used_slots: np.ndarray,
) -> DataFrame:
    candidates = with_computed_columns(
        unassigned, col("position"), ring.locate, "shard int", _LOOKUP_BYTES
    )
    slices = Slices.fit(candidates, ["shard"], _ASSIGNMENT_ORDER, n_rows)
    ranked = with_running_aggregates(
        candidates, slices, {"slot": Sum(lit(1)), "weight_ahead": Sum("weight")}
    )
    return ranked.withColumns(
        {
            "admitted": col("weight_ahead") < _lookup_by_shard(free_capacity),
            "slot": col("slot") + _lookup_by_shard(used_slots),
        }
    )


def _lookup_by_shard(values: np.ndarray) -> Column:
    return literal(values.tolist(), "array<bigint>")[col("shard")]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    # grown_shard is null: with bounded loads, placement after adding a shard depends on all other rows.
    return assign_shards(manifest, 16).withColumn("grown_shard", lit(None).cast("int"))
