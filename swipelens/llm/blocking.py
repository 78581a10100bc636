"""Partition texts into blocks so that every pair of similar texts falls in the same block.

Shingles are ordered globally by descending document frequency. Two texts that share a fraction
``t`` of their shingles must share one beyond the first ``ceil(t * size) - 1`` of either (the
prefix filter of Chaudhuri, Ganti and Kaushik, 2006). A block is a connected component of texts
that pass this filter. Most texts have too many unique shingles to be in any block, and boilerplate
only connects texts that consist almost entirely of it. The ordering does not affect the final links.

Each shingle is counted once, using packed postings shuffled into buckets of bounded size. The most
frequent shingles are counted up front, so their postings can be partitioned by text to avoid skew.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    inline,
    lit,
    row_number,
    xxhash64,
)

from swipelens.llm.arrays import (
    to_list_array,
    to_binary_array,
    parent_indices,
    run_offsets,
    string_bytes,
)
from swipelens.llm.batches import Columns, map_chunks, map_groups
from swipelens.llm.components import connected_components
from swipelens.llm.shingles import shingle_sets
from swipelens.llm.storage import Lookup, stored
from swipelens.session import shuffle_partitions

SHINGLE_STATS_SCHEMA = (
    "n_shingles bigint, repeated array<struct<shingle: bigint, holders: bigint>>"
)
MAX_FREQUENT_SHINGLES = 1 << 20
MIN_POPULAR_HOLDERS = 1000
POSTINGS_PER_BUCKET = 1_500_000

_MIN_REPEATS_PER_CHUNK = 4
_POSTING_DTYPE = np.dtype([("node", "<i8"), ("mark", "<u4")])
_COUNT_UPPER_BOUND = 1 << 40


def take_census(texts: pa.Array, width: int) -> Columns:
    """Count each text's distinct shingles. The first row also lists the chunk's frequent ones."""
    hashes, offsets = shingle_sets(texts, width)
    hashes.sort()
    run_bounds = run_offsets(hashes)
    frequent = np.flatnonzero(np.diff(run_bounds) >= _MIN_REPEATS_PER_CHUNK)
    repeated = pa.StructArray.from_arrays(
        [
            hashes[run_bounds[frequent]].view(np.int64),
            run_bounds[frequent + 1] - run_bounds[frequent],
        ],
        ["shingle", "holders"],
    )
    return np.diff(offsets), to_list_array(
        repeated, np.append(0, np.full(len(texts), len(frequent)))
    )


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size must share with any match."""
    scaled = size * threshold.numerator + threshold.denominator - 1
    return call_function("div", scaled, lit(threshold.denominator))


def build_candidate_blocks(
    texts: DataFrame,
    shingle_stats: DataFrame,
    classes: DataFrame,
    total_shingles: int,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the exact-duplicate classes that may match another class, each with its ``block``."""
    num_partitions = shuffle_partitions(texts.sparkSession)
    num_buckets = num_partitions * (
        total_shingles // (num_partitions * POSTINGS_PER_BUCKET) + 1
    )
    postings = _Postings(
        width, num_buckets, _find_frequent_shingles(shingle_stats, total_shingles)
    )
    text_key = xxhash64("digest")
    keyed = texts.select(text_key.alias("node"), "text")
    packed = map_chunks(keyed, postings.pack, "bucket int, postings binary")
    partitioned = packed.repartitionById(num_partitions, "bucket")
    shared = map_groups(
        partitioned,
        "bucket",
        _shared_postings,
        "node bigint, shingle bigint, holders bigint",
    )

    sizes = classes.select(text_key.alias("node"), "n_shingles")
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    rare_postings = stored(
        shared.withColumn("rank", row_number().over(frequency_window))
        .join(sizes, "node")
        .where(col("rank") >= min_overlap(col("n_shingles"), threshold))
        .select("node", "shingle")
    )
    min_nodes = rare_postings.groupBy("shingle").agg(F.min("node").alias("other"))
    roots = connected_components(
        Lookup.store(min_nodes, "shingle").onto(rare_postings)
    ).table
    endpoints = explode(array("node", "root")).alias("text_key")
    blocks = roots.select(endpoints, col("root").alias("block")).distinct()
    return (
        classes.withColumn("text_key", text_key)
        .join(blocks, "text_key")
        .drop("text_key")
    )


def _find_frequent_shingles(shingle_stats: DataFrame, total_shingles: int) -> pd.Index:
    """Return the frequent shingles in ascending order of frequency.

    Each must account for a minimum share of all postings, which bounds the size of the result.
    """
    min_count = max(MIN_POPULAR_HOLDERS, total_shingles // MAX_FREQUENT_SHINGLES + 1)
    totals = (
        shingle_stats.select(inline("repeated"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("n"))
    )
    frequent = totals.where(col("n") >= min_count).toArrow().sort_by("n")
    return pd.Index(frequent["shingle"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class _Postings:
    """Packs postings into buckets.

    A posting pairs a text's ``node`` with a ``mark``: 32 bits of the shingle hash or, for a
    frequent shingle, its frequency rank.
    """

    width: int
    buckets: int
    popular: pd.Index

    def pack(self, chunk: pa.RecordBatch) -> Columns:
        nodes, first_indices = np.unique(chunk["node"].to_numpy(), return_index=True)
        hashes, offsets = shingle_sets(chunk["text"].take(first_indices), self.width)
        nodes = np.repeat(nodes, np.diff(offsets))
        shingle_keys = hashes.astype(np.uint32)
        buckets = (hashes >> np.uint64(32)).view(np.int64) * self.buckets >> 32

        ranks = self.popular.get_indexer(hashes)
        frequent = np.flatnonzero(ranks >= 0)
        shingle_keys[frequent], buckets[frequent] = (
            ranks[frequent],
            -1 - nodes[frequent] % self.buckets,
        )

        sort_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
        buckets = sort_keys >> 32
        order = sort_keys & 0xFFFFFFFF
        postings = np.empty(len(order), _POSTING_DTYPE)
        postings["node"], postings["mark"] = nodes[order], shingle_keys[order]
        run_bounds = run_offsets(buckets)
        return buckets[run_bounds[:-1]], to_binary_array(
            postings.view(np.uint8), run_bounds * _POSTING_DTYPE.itemsize
        )


def _shared_postings(bucket: pa.Table) -> Columns:
    """Return the postings of shingles found in multiple texts, with their frequency sort key."""
    content, offsets = string_bytes(bucket["postings"].combine_chunks())
    postings = content.view(_POSTING_DTYPE)

    # Deduplicate: copies of a text in different chunks each emit the same run of postings.
    run_bounds = run_offsets(
        postings["node"], parent_indices(offsets // _POSTING_DTYPE.itemsize)
    )
    is_duplicate = pd.Index(postings["node"][run_bounds[:-1]]).duplicated()
    indices = np.flatnonzero(np.repeat(~is_duplicate, np.diff(run_bounds)))
    sort_keys = np.sort(postings["mark"][indices].astype(np.int64) << 31 | indices)
    shingle_keys = sort_keys >> 31
    nodes = postings["node"][sort_keys & 0x7FFFFFFF]

    bucket_id = bucket["bucket"][0].as_py()
    if bucket_id < 0:
        return nodes, -1 - shingle_keys, _COUNT_UPPER_BOUND + shingle_keys
    counts = np.diff(run_offsets(shingle_keys))
    doc_freqs = np.repeat(counts, counts)
    is_shared = doc_freqs > 1
    return (
        nodes[is_shared],
        bucket_id << 32 | shingle_keys[is_shared],
        doc_freqs[is_shared],
    )
