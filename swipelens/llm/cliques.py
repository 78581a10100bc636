"""Detect cliques in large, dense groups of near-duplicates in linear time.

By the triangle inequality, two items within half the maximum distance of the same centroid are
within that distance of each other. Their links can therefore be counted without comparing them,
and only the remaining items need tiled pairwise comparison. Any centroid gives correct links; a
poor one just leaves more pairs to compare.

A clique table has one row per exact-duplicate class in a clique, with ``node`` and ``clique``.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    max_by,
    mode,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from swipelens.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
)
from swipelens.llm.batches import Columns, with_computed_columns
from swipelens.llm.storage import Lookup, stored

# Approximate number of texts sampled per block to choose its centroid's shingles by majority vote.
_CENTROID_SAMPLE_SIZE = 64
_ROUNDING_MARGIN = 1e-9


def text_cliques(sets: DataFrame, threshold: Fraction, crowd: int) -> Lookup:
    """Find the ``shingles`` sets near the centroid of each ``block`` with over ``crowd`` sets.

    The intersection of two sets is at least the centroid minus the shingles each is missing, and
    their union is at most the centroid plus the extra shingles of each. Each set may use half of
    the slack allowed by the threshold.
    """
    num_missing = expr("centre_size - shared")
    num_extra = expr("n_shingles - shared")
    used_slack = num_missing * threshold.denominator + num_extra * threshold.numerator
    slack = col("centre_size") * (threshold.denominator - threshold.numerator)
    return _store_cliques_by_block(
        _with_centroid_overlap(_compute_majority_centroids(sets, crowd), sets).filter(
            2 * used_slack <= slack
        )
    )


def text_stars(sets: DataFrame, threshold: Fraction, crowd: int) -> Lookup:
    """Find the sets that match the hub of each block with over ``crowd`` sets.

    The hub is the set nearest the centroid. Its matches are connected, though not every pair is
    linked, so they can replace a clique when only connected components are needed. They also
    cover far more of a loosely clustered group.
    """
    union_size = expr("n_shingles + centre_size - shared")
    nearest = max_by("shingles", struct(col("shared") / union_size, "node")).alias(
        "centre"
    )
    hubs = (
        _with_centroid_overlap(_compute_majority_centroids(sets, crowd), sets)
        .groupBy("block")
        .agg(nearest)
    )
    is_linked = (
        col("shared") * threshold.denominator >= union_size * threshold.numerator
    )
    return _store_cliques_by_block(
        _with_centroid_overlap(Lookup.store(hubs, "block"), sets).filter(is_linked)
    )


def find_vector_cliques(
    classes: DataFrame, hot_assignments: DataFrame, min_cosine: float
) -> Lookup:
    """Find the vectors within half the maximum angle of their dense group's mean direction.

    ``hot_assignments`` maps nodes to each oversized ``bucket``, with the bucket's ``count``.
    """
    candidates = classes.select("node", "vector").join(
        _assign_dense_groups(hot_assignments), "node"
    )
    normalized = with_computed_columns(
        candidates, col("vector"), _unit_vectors, "unit array<double>"
    )
    normalized = stored(normalized.drop("vector"))
    centroids = (
        normalized.select("clique", posexplode("unit"))
        .groupBy("clique", "pos")
        .agg(F.sum("col").alias("part"))
        .groupBy("clique")
        .agg(
            sort_array(collect_list(struct("pos", "part")))["part"].alias("centre"),
            sqrt(F.sum(expr("part * part"))).alias("length"),
        )
    )
    products = zip_with("unit", "centre", lambda x, y: x * y)
    dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    with_centroids = Lookup.store(centroids, "clique").onto(normalized)
    members = with_centroids.filter(dot_product > half_angle_cosine * col("length"))
    return Lookup.store(members.select("node", "clique"), "node")


def clique_links(classes: DataFrame, cliques: Lookup) -> DataFrame:
    """Return each member's ``links`` count and an edge to one ``other``, like tiled comparison."""
    members = stored(classes.select("node", "copies").join(cliques.table, "node"))
    totals = members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("n")
    )
    links = (col("n") - col("copies")).alias("links")
    return Lookup.store(totals, "clique").onto(members).select("node", "other", links)


def _compute_majority_centroids(sets: DataFrame, crowd: int) -> Lookup:
    large_blocks = Lookup.store(
        sets.groupBy("block").count().filter(col("count") > crowd), "block"
    )
    centroids = (
        large_blocks.onto(sets)
        .filter(pmod(xxhash64("node"), col("count")) < _CENTROID_SAMPLE_SIZE)
        .select("block", "count", explode("shingles").alias("shingle"))
        .groupBy("block", "count", "shingle")
        .agg(count("*").alias("votes"))
        .filter(2 * col("votes") > least("count", lit(_CENTROID_SAMPLE_SIZE)))
        .groupBy("block")
        .agg(collect_list("shingle").alias("centre"))
    )
    return Lookup.store(centroids, "block")


def _with_centroid_overlap(centroids: Lookup, sets: DataFrame) -> DataFrame:
    """Keep sets whose block has a centroid, adding its size and the ``shared`` shingle count."""
    sizes = {
        "centre_size": size("centre").cast("bigint"),
        "shared": size(array_intersect("shingles", "centre")).cast("bigint"),
    }
    return centroids.onto(sets).filter(isnotnull("centre")).withColumns(sizes)


def _store_cliques_by_block(members: DataFrame) -> Lookup:
    return Lookup.store(members.select("node", col("block").alias("clique")), "node")


def _assign_dense_groups(assignments: DataFrame) -> DataFrame:
    """Label each node with its dense group's largest bucket, even if it narrowly misses it."""
    largest_bucket = F.max(struct("count", "bucket"))["bucket"].alias("clique")
    mode_clique = mode("clique", deterministic=True).alias("clique")
    node_cliques = Lookup.store(assignments.groupBy("node").agg(largest_bucket), "node")
    bucket_cliques = Lookup.store(
        node_cliques.onto(assignments).groupBy("bucket").agg(mode_clique), "bucket"
    )
    return bucket_cliques.onto(assignments).groupBy("node").agg(mode_clique)


def _unit_vectors(vectors: pa.Array) -> Columns:
    offsets = lengths_to_offsets(list_lengths(vectors))
    values = vectors.flatten().to_numpy().astype(float)
    starts = offsets[:-1]
    rows = parent_indices(offsets)
    values /= np.maximum.reduceat(np.abs(values), starts)[rows]
    values /= np.sqrt(np.add.reduceat(values * values, starts))[rows]
    return [to_list_array(values, offsets)]
