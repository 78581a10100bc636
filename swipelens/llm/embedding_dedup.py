"""Find near-duplicate embeddings: p-stable LSH generates candidates, exact cosine verifies them.

Buckets are first self-joined using 128-bit sketches instead of vectors, so a vector is shuffled
only to buckets where it may have a match. Exact duplicates are collapsed before comparison, and
the dense core of a hot bucket is linked using the bound in ``cliques``. The rest of a hot bucket is
split into tiles, and each pair is counted only in the first hash table where it collides.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_xor,
    col,
    concat,
    count,
    exists,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lpad,
    posexplode,
    size,
    struct,
    unhex,
    xxhash64,
)

from swipelens.llm.arrays import to_list_array, list_lengths
from swipelens.llm.batches import MEGABYTE, Columns, with_computed_columns
from swipelens.llm.cliques import clique_links, find_vector_cliques
from swipelens.llm.corpus import read_embeddings
from swipelens.llm.linking import (
    Pairs,
    compare_pairs_in_tiles,
    group_exact_duplicates,
    label_duplicates,
    with_components,
)
from swipelens.llm.stable_hashing import StableHashing
from swipelens.llm.storage import Lookup, stored, store_with_metrics
from swipelens.scratch import temporary_tables

_BUCKET_KEYS = ["dimension", "table", "bucket"]
_TABLES_PER_BATCH = 8


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors whose double-precision cosine similarity is at least ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with much higher probability. ``tile_vectors``
    bounds memory use without dropping any pairs.
    """

    threshold: float = 0.9
    recall: float = 0.999
    tile_vectors: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be above 0 and up to 1, and the recall below 1"
            )

    def link(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

        ``n_links`` counts the other directly linked rows, including exact duplicates.
        ``component_id`` is the smallest id in the connected component, and is null only if all of
        its ids are null. Rows with that id are marked ``kept``. An ``embedding`` that is null,
        empty or all zeros, or contains a null, NaN or infinity, is never linked. Vectors of
        different dimensions are never linked to each other.
        """
        vector = col("embedding")
        if dict(embeddings.dtypes)["embedding"] != "array<float>":
            vector = vector.cast("array<double>")
        members = embeddings.select(
            col("vec_id").cast("bigint"), vector.alias("vector")
        )
        members = members.withColumn("digest", _digest(col("vector")))
        with temporary_tables(embeddings.sparkSession) as keep:
            valid_members = members.filter(_is_finite_nonzero(col("vector")))
            classes, metrics = store_with_metrics(
                group_exact_duplicates(valid_members, "vec_id", "vector")
            )
            hashing = StableHashing.planned(
                metrics["rows"], self.threshold, self.recall, self.seed
            )
            assignments = stored(self._promising_visits(classes, hashing))
            cliques = find_vector_cliques(
                classes, assignments.filter(isnotnull("count")), self.threshold
            )
            assignments = stored(
                cliques.onto(
                    _drop_redundant_buckets(assignments.drop("count")),
                    source=assignments,
                )
            )
            tile_links = compare_pairs_in_tiles(
                classes.select("node", "copies", "vector").join(assignments, "node"),
                assignments.withColumn("load", lit(2 / self.tile_vectors)),
                _BUCKET_KEYS,
                partial(_filter_by_cosine, hashing, self.threshold),
            )
            duplicates = label_duplicates(
                classes, tile_links.union(clique_links(classes, cliques))
            )
            keep(duplicates.table)
        is_kept = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
        labelled = with_components(members.drop("vector"), "vec_id", duplicates)
        return labelled.select("vec_id", "n_links", "component_id", is_kept)

    def _promising_visits(
        self, classes: DataFrame, hashing: StableHashing
    ) -> DataFrame:
        """Return each vector's buckets that hold a similar sketch or are too large to self-join."""
        hashed = with_computed_columns(
            classes.select("node", "vector", size("vector").alias("dimension")),
            col("vector"),
            partial(_hash_vectors, hashing),
            "buckets array<bigint>, upper bigint, lower bigint",
            MEGABYTE,
        )
        exploded_buckets = posexplode("buckets").alias("table", "bucket")
        assignments = (
            stored(hashed.drop("vector")).select("*", exploded_buckets).drop("buckets")
        )
        hot_buckets = (
            assignments.groupBy("bucket")
            .count()
            .filter(col("count") > self.tile_vectors)
        )
        assignments = Lookup.store(hot_buckets, "bucket").onto(assignments)

        left, right = (
            assignments.filter(isnull("count")).alias(name) for name in ("own", "other")
        )
        hamming_distance = expr(
            "bit_count(own.upper ^ other.upper) + bit_count(own.lower ^ other.lower)"
        )
        is_collision = expr("own.bucket = other.bucket AND own.node != other.node")
        matched = left.join(
            right,
            is_collision & (hamming_distance <= hashing.max_sketch_distance),
            "semi",
        )
        return matched.union(assignments.filter(isnotnull("count"))).select(
            "node", *_BUCKET_KEYS, "count"
        )


def _drop_redundant_buckets(assignments: DataFrame) -> DataFrame:
    """Drop buckets that have exactly the same members as a bucket in an earlier hash table."""
    fingerprint = struct(count("*"), bit_xor(xxhash64("node"))).alias("company")
    bucket_fingerprints = assignments.groupBy(*_BUCKET_KEYS).agg(fingerprint)
    first_buckets = bucket_fingerprints.groupBy("company").agg(
        F.min(struct(*_BUCKET_KEYS)).alias("first")
    )
    unique_buckets = Lookup.store(
        first_buckets.select("first.*", lit(True).alias("wanted")), *_BUCKET_KEYS
    )
    return unique_buckets.onto(assignments).filter("wanted").drop("wanted")


def _is_finite_nonzero(vector: Column) -> Column:
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    return (
        (max_abs > 0) & (max_abs < float("inf")) & ~exists(vector, lambda x: x.isNull())
    )


def _digest(vector: Column) -> Column:
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(salt), vector)), 16, "0") for salt in range(2)
    )
    return unhex(concat(*hex_hashes))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two so squares don't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hash_vectors(hashing: StableHashing, vectors: pa.Array) -> Columns:
    buckets = np.empty((len(vectors), hashing.tables), np.int64)
    sketches = np.empty((len(vectors), 2), np.int64)
    dimensions = list_lengths(vectors)
    for dimension in np.unique(dimensions):
        dimension_mask = dimensions == dimension
        matrix = _to_scaled_matrix(vectors.filter(dimension_mask))
        sketches[dimension_mask] = hashing.sketches(matrix)
        for start in range(0, hashing.tables, _TABLES_PER_BATCH):
            tables = slice(start, start + _TABLES_PER_BATCH)
            buckets[dimension_mask, tables] = hashing.buckets(matrix, tables)
    return (
        to_list_array(buckets.ravel(), hashing.tables * np.arange(len(vectors) + 1)),
        *sketches.T,
    )


def _filter_by_cosine(
    hashing: StableHashing,
    least: float,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> Pairs:
    matrix = _to_scaled_matrix(tile["vector"])
    table = tile["table"][0].as_py()
    for start in range(0, table, _TABLES_PER_BATCH):
        for prev_buckets in hashing.buckets(
            matrix, slice(start, min(start + _TABLES_PER_BATCH, table))
        ).T:
            is_new_pair = prev_buckets[left] != prev_buckets[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
            if not len(left):
                return left, right
    dot_products = matrix @ matrix.T
    squared_norms = dot_products.diagonal()
    is_similar = (
        dot_products[left, right] / np.sqrt(squared_norms[left] * squared_norms[right])
        >= least
    )
    return left[is_similar], right[is_similar]


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group, at a cosine similarity threshold of 0.9."""
    return EmbeddingDedup().link(read_embeddings(spark, data_dir))
