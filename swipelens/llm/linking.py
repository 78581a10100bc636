"""Similarity join helpers: exact deduplication, tiled pairwise comparison and component labeling.

Pairs are only materialized within a tile. Each tile emits one row per linked item, with its link
count and one spanning forest edge, so the output size is linear regardless of group density.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from swipelens.functions.numbers import null_to_false, null_to_zero
from swipelens.llm.arrays import run_offsets
from swipelens.llm.batches import limit_arrow_batch_size
from swipelens.llm.components import connected_components, local_roots
from swipelens.llm.storage import Lookup, stored
from swipelens.session import shuffle_partitions

Pairs = tuple[np.ndarray, np.ndarray]
PairFilter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Pairs]


def group_exact_duplicates(
    df: DataFrame, id_column: str, *shared_columns: str
) -> DataFrame:
    """Return one row per ``digest`` with its shared columns. Materialize it to keep ``node`` stable."""
    return (
        df.groupBy("digest")
        .agg(
            F.min(id_column).alias("first_id"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in shared_columns),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def compare_pairs_in_tiles(
    items: DataFrame,
    loads: DataFrame,
    group_keys: Sequence[str],
    pair_filter: PairFilter,
) -> DataFrame:
    """Apply ``pair_filter`` exactly once to each pair in a group and materialize the matches.

    Pairs in the same ``clique`` are known matches and are skipped. ``items`` has one row per
    deduplicated item and group. ``loads`` has the same rows with only the group keys, clique and
    ``load``: the item's size as a fraction of one block (half a tile). Each group is split into as
    many blocks as needed, and each pair of blocks forms a tile. The group's largest clique gets
    dedicated blocks, which do not need to be compared with each other.
    """
    spark = items.sparkSession
    in_largest_clique = null_to_false(col("clique") == col("settled"))
    n_regular_blocks = coalesce("loose_pieces", lit(1))
    n_clique_blocks = coalesce("closed_pieces", lit(0))
    node_hash = F.hash("node")
    block_id = when(
        in_largest_clique, n_regular_blocks + pmod(node_hash, n_clique_blocks)
    ).otherwise(pmod(node_hash, n_regular_blocks))
    n_tiles = when(in_largest_clique, n_regular_blocks).otherwise(
        n_regular_blocks + n_clique_blocks
    )
    paired_block_id = explode(when(n_tiles > 0, sequence(lit(0), n_tiles - 1))).alias(
        "partner"
    )
    tile_keys = [*group_keys, "low", "high"]
    limit_arrow_batch_size(spark)
    return stored(
        _plan_group_splits(loads, group_keys)
        .onto(items, source=loads)
        .select(*items.columns, block_id.alias("piece"), paired_block_id)
        .withColumns(
            {"low": least("piece", "partner"), "high": greatest("piece", "partner")}
        )
        # Set the partition count explicitly: tiles are compute-heavy and must not be coalesced by size.
        .repartition(shuffle_partitions(spark), *tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(
            lambda batches: _compare(batches, tile_keys, pair_filter),
            "node bigint, other bigint, links bigint",
        )
    )


def label_duplicates(nodes: DataFrame, edges: DataFrame) -> Lookup:
    """Build a lookup of ``n_links`` and ``component_id`` by ``digest`` for rows with any links.

    ``leads`` flags the one exact-duplicate group in each component that contains its minimum id.
    """
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    duplicates = stored(
        nodes.join(degrees, "node", "left")
        .join(connected_components(edges).table, "node", "left")
        .select(
            "digest",
            "first_id",
            (col("copies") - 1 + null_to_zero(col("links"))).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
        .filter(col("n_links") > 0)
    )
    min_member = F.min(struct(isnull("first_id"), "first_id", "digest"))
    representatives = duplicates.groupBy("root").agg(
        min_member["first_id"].alias("component_id"),
        min_member["digest"].alias("leader"),
    )
    labeled = Lookup.store(representatives, "root").onto(duplicates)
    is_representative = (col("digest") == col("leader")).alias("leads")
    return Lookup.store(
        labeled.select("digest", "n_links", "component_id", is_representative), "digest"
    )


def with_components(df: DataFrame, id_column: str, duplicates: Lookup) -> DataFrame:
    """Add component labels to every row. Rows without links form singleton components."""
    return duplicates.onto(df).withColumns(
        {
            "n_links": null_to_zero(col("n_links")),
            "component_id": coalesce("component_id", id_column),
        }
    )


def _plan_group_splits(loads: DataFrame, group_keys: Sequence[str]) -> Lookup:
    """Compute the largest clique (``settled``) and block counts for groups exceeding one block."""
    clique_loads = loads.groupBy(*group_keys, "clique").agg(
        F.sum(least("load", lit(0.5))).alias("load")
    )
    largest_clique = F.max(when(isnotnull("clique"), struct("load", "clique"))).alias(
        "largest"
    )
    totals = clique_loads.groupBy(*group_keys).agg(
        F.sum("load").alias("total"), largest_clique
    )
    largest_clique_load = null_to_zero(col("largest.load"))
    splits = totals.filter(col("total") > 1).select(
        *group_keys,
        col("largest.clique").alias("settled"),
        ceil(largest_clique_load).cast("int").alias("closed_pieces"),
        ceil(col("total") - largest_clique_load).cast("int").alias("loose_pieces"),
    )
    return Lookup.store(splits, *group_keys)


def _compare(
    batches: Iterable[pa.RecordBatch], tile_keys: Sequence[str], pair_filter: PairFilter
) -> Iterator[pa.RecordBatch]:
    for tiles in _iter_complete_tiles(batches, tile_keys):
        tile_links = [
            _find_tile_links(tile, pair_filter) for tile in tiles if len(tile) > 1
        ]
        if tile_links := [links for links in tile_links if links is not None]:
            yield pa.record_batch(
                list(np.hstack(tile_links)), ["node", "other", "links"]
            )


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch], tile_keys: Sequence[str]
) -> Iterator[list[pa.RecordBatch]]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        boundaries = run_offsets(*(rows[key].to_numpy() for key in tile_keys)).tolist()
        tiles = [rows[start:end] for start, end in pairwise(boundaries)]
        pending = [tiles.pop()]
        yield tiles
    yield pending


def _find_tile_links(
    tile: pa.RecordBatch, pair_filter: PairFilter
) -> np.ndarray | None:
    n_rows = len(tile)
    on_diagonal = tile["low"][0] == tile["high"][0]
    order_keys = np.arange(n_rows) if on_diagonal else tile["piece"].to_numpy()
    candidate_mask = order_keys[:, None] < order_keys
    if tile["clique"].null_count < n_rows:
        cliques = tile["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
        candidate_mask &= (cliques[:, None] != cliques) | (cliques < 0)
    left, right = pair_filter(tile, *np.nonzero(candidate_mask))
    if not len(left):
        return None
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], n_rows) + np.bincount(
        right, copies[left], n_rows
    )
    roots = nodes[local_roots(n_rows, left, right)]
    return np.array([nodes, roots, link_counts.astype(np.int64)])[:, link_counts > 0]
