"""Test Jaccard and cosine similarity joins and connected components against brute force."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from swipelens.definitions import load_sql_definition
from swipelens.llm import blocking
from swipelens.llm.arrays import to_list_array
from swipelens.llm.cliques import text_cliques, text_stars, find_vector_cliques
from swipelens.llm.components import connected_components
from swipelens.llm.embedding_dedup import EmbeddingDedup, embedding_near_dedup
from swipelens.llm.jaccard import JaccardJoin, ngram_jaccard_join, overlap_bounds
from swipelens.llm.shingles import shingle_sets
from swipelens.llm.stable_hashing import StableHashing
from swipelens.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_documents_df,
    split_lowercase_words,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_rows


def brute_force_degrees_and_components(ids, items, are_linked):
    """Return each row's degree and the minimum non-null ID in its connected component."""
    degrees = [0] * len(ids)
    components = [{i} for i in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if are_linked(items[left], items[right]):
            degrees[left] += 1
            degrees[right] += 1
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    non_null_ids = (
        [ids[i] for i in component if ids[i] is not None] for component in components
    )
    return degrees, [min(member_ids, default=None) for member_ids in non_null_ids]


def extract_shingles(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def check_text_similarity(spark, rows, join):
    ids = [row["doc_id"] for row in rows]
    shingles = [extract_shingles(r["text"], join.width) for r in rows]
    threshold = Fraction(str(join.threshold))

    def are_similar(a, b):
        return a and len(a & b) >= threshold * len(a | b)

    degrees, components = brute_force_degrees_and_components(ids, shingles, are_similar)
    actual_df = join.link(
        create_df_with_conflicting_columns(
            create_documents_df(spark, rows), "n_shingles", "component_id", "block"
        )
    )
    expected = zip(ids, map(len, shingles), components, degrees)
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
    return sum(degrees)


def generate_near_duplicate_texts():
    """Generate near-threshold clusters across size bands, a transitive chain and heavy boilerplate."""
    rng = random.Random(0)
    footer, texts = generate_text(rng, 60), []
    for n_words in (12, 36, 68, 132, 400):
        original = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(n_words // 30 + 2))
            for _ in range(14)
        ]
        texts += [
            " ".join(original.split()[: n_words - n_dropped])
            for n_dropped in range(0, n_words // 3, 9)
        ]
    texts += [f"{generate_text(rng, rng.randrange(1, 40))} {footer}" for _ in range(60)]
    chain_words = generate_text(rng, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [texts[0]] * 60 + [texts[20].upper(), texts[20].replace(" ", "\n ")]
    rng.shuffle(texts)
    return texts


def test_jaccard_join_matches_brute_force(
    spark, cluster_sized, tiny_batches, monkeypatch
):
    monkeypatch.setattr(blocking, "MIN_POPULAR_HOLDERS", 12)
    rows = documents(generate_near_duplicate_texts() + EDGE_CASE_TEXTS * 2)
    rows += rows[:5] + [rows[6] | {"doc_id": None}, rows[7] | {"doc_id": 8}]
    rows += documents(["alone and without an id"], doc_id=[None])
    assert check_text_similarity(spark, rows, JaccardJoin(tile_texts=12)) > 4000


@pytest.mark.parametrize(("width", "threshold"), [(1, 0.8), (2, 0.3)])
def test_small_sets_with_many_ties_at_the_threshold(spark, width, threshold):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefghijklmn", k=rng.randint(1, 16)))
        for _ in range(400)
    ]
    assert (
        check_text_similarity(spark, documents(texts), JaccardJoin(width, threshold))
        > 50
    )


def test_jaccard_join_is_exact_at_dense_cluster_core_and_boundary(spark):
    rng = random.Random(3)
    original = generate_text(rng, 132)
    texts = [
        apply_random_edits(rng, original, rng.choice([1, 1, 1, 2, 3]))
        for _ in range(260)
    ]
    texts += [" ".join(original.split()[:-n_dropped]) for n_dropped in range(1, 40)]
    texts += [f"{original} {generate_text(rng, n_added)}" for n_added in range(1, 40)]
    assert (
        check_text_similarity(
            spark, documents(texts + texts[::7]), JaccardJoin(tile_texts=40)
        )
        > 50_000
    )


def test_text_cliques_use_half_the_distance_threshold_and_stars_use_full_threshold(
    spark,
):
    words = [f"w{n}" for n in range(130)]
    texts = [
        " ".join(words[:n]) for n in [100] * 20 + [90, 112, 89, 113, 80, 125, 79, 126]
    ]
    hashes, offsets = shingle_sets(pa.array(texts), 1)
    columns = {"node": range(28), "block": [7] * 28, "n_shingles": np.diff(offsets)}
    shingle_table = pa.table(
        columns | {"shingles": to_list_array(hashes.view(np.int64), offsets)}
    )
    cliques = text_cliques(
        spark.createDataFrame(shingle_table), Fraction(4, 5), crowd=10
    )
    assert dict(cliques.table.collect()) == dict.fromkeys(range(22), 7)
    stars = text_stars(spark.createDataFrame(shingle_table), Fraction(4, 5), crowd=10)
    assert dict(stars.table.collect()) == dict.fromkeys(range(26), 7)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    n_copies = 100_000
    original = generate_text(random.Random(4), 30)
    text_col = concat_ws(" ", lit(original), "id").alias("text")
    actual_df = JaccardJoin().link(
        spark.range(n_copies).select(col("id").alias("doc_id"), text_col)
    )
    assert actual_df.groupBy("component_id", "n_links").count().collect() == [
        (0, n_copies - 1, n_copies)
    ]


def test_bitmaps_give_tight_upper_bound_on_overlap():
    texts = generate_near_duplicate_texts()[:80]
    shingles, (left, right) = [
        extract_shingles(text, 5) for text in texts
    ], np.triu_indices(len(texts), 1)
    bounds = overlap_bounds(*shingle_sets(pa.array(texts), 5), left, right)
    overlaps = np.array([len(shingles[a] & shingles[b]) for a, b in zip(left, right)])
    max_sizes = np.array(
        [max(len(shingles[a]), len(shingles[b])) for a, b in zip(left, right)]
    )
    assert (overlaps <= bounds).all() and (bounds - overlaps < 0.6 * max_sizes).all()


def test_deduplicate_keeps_one_row_per_component(spark):
    rng = random.Random(2)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    texts = [
        apply_random_edits(rng, text, 1),
        text,
        text,
        text,
        other_text,
        other_text,
        generate_text(rng, 9),
        None,
        "",
        "",
    ]
    rows = documents(texts, doc_id=[5, 3, 3, None, None, None, 1, 7, 8, 9])
    docs_df = create_df_with_conflicting_columns(
        create_documents_df(spark, rows), "leads", "n_links"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, None, 1, 7, 8, 9]
    )


def test_deduplicate_matches_brute_force_on_loosely_connected_cluster(spark):
    rng = random.Random(5)
    original = generate_text(rng, 100)
    texts = [
        apply_random_edits(rng, original, rng.choice([1, 1, 2, 2, 3, 4]))
        for _ in range(200)
    ]
    texts += (
        [apply_random_edits(rng, text, 2) for text in texts[:60]]
        + texts[::11]
        + generate_near_duplicate_texts()
    )
    shingles = [extract_shingles(text, 5) for text in texts]
    _, component_ids = brute_force_degrees_and_components(
        range(len(shingles)), shingles, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    deduplicated_df = JaccardJoin(tile_texts=24).deduplicate(
        create_documents_df(spark, documents(texts))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(component_ids)
    )


def test_corpus_jaccard_join_matches_sql_definition(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(medium_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(
            load_sql_definition("ngram_jaccard_join")
        ).to_arrow_table()
    assert_same_rows(
        collect_rows(ngram_jaccard_join(spark, medium_dir)), expected.to_pylist()
    )


def make_vector_with_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def direction(vector):
    if (
        not vector
        or None in vector
        or not all(map(math.isfinite, vector))
        or not any(vector)
    ):
        return None
    return np.array(vector) / math.hypot(*vector)


def check_vector_similarity(actual_df, ids, vectors):
    def are_similar(a, b):
        return (
            a is not None
            and b is not None
            and len(a) == len(b)
            and a @ b >= 0.9 - 1e-15
        )

    degrees, components = brute_force_degrees_and_components(
        ids, list(map(direction, vectors)), are_similar
    )
    expected = [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, degrees, components)
    ]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_embedding_join_matches_brute_force(spark, cluster_sized, tiny_batches):
    rng = np.random.default_rng(0)
    seeds = rng.normal(size=(120, 24))
    arrays = [
        *seeds,
        *(3 * make_vector_with_cosine(rng, seeds[0], 0.96) for _ in range(70)),
        *[seeds[1]] * 40,
    ]
    arrays += [
        make_vector_with_cosine(rng, seed, c)
        for seed in seeds[2:40]
        for c in (0.899999, 0.900001, 0.97)
    ]
    arrays += [seeds[50] * 1e300, seeds[50] * 1e-300, -seeds[50]]
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors = (
        [array.tolist() for array in arrays]
        + invalid_vectors * 2
        + [[3.0, 1.0, 0.0], [3.0, 0.0, 1.0]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    ids = [*ids, ids[60], None]
    vectors = [*vectors, vectors[60], vectors[61]]
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors})
    ).repartition(3)
    dedup = EmbeddingDedup(recall=0.999999, tile_vectors=24)
    check_vector_similarity(
        dedup.link(
            create_df_with_conflicting_columns(
                embeddings_df, "vector", "kept", "bucket"
            )
        ),
        ids,
        vectors,
    )


def test_embedding_join_is_exact_within_and_between_dense_clusters(spark):
    rng = np.random.default_rng(2)
    first_center = rng.normal(size=16)
    centers = [
        first_center,
        make_vector_with_cosine(rng, first_center, 0.87),
        rng.normal(size=16),
        rng.normal(size=12),
    ]
    cosines = [*rng.uniform(0.98, 1, 60), *rng.uniform(0.88, 0.98, 20)]
    vectors = [
        make_vector_with_cosine(rng, center, cosine).tolist()
        for center in centers
        for cosine in cosines
    ]
    vectors += vectors[::9] + [
        (centers[2] * scale).tolist() for scale in (1e300, 1e-160)
    ]
    ids = list(range(len(vectors)))
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors})
    )
    check_vector_similarity(
        EmbeddingDedup(recall=1 - 1e-9, tile_vectors=32).link(embeddings_df),
        ids,
        vectors,
    )


def test_vector_cliques_use_half_the_threshold_angle_across_buckets(spark):
    half_angle = math.acos(0.9) / 2
    angles = [
        0,
        0,
        0,
        0.999 * half_angle,
        -0.999 * half_angle,
        1.001 * half_angle,
        -1.001 * half_angle,
    ]
    vectors = [
        (node, [5 * math.cos(angle), 5 * math.sin(angle)])
        for node, angle in enumerate(angles)
    ]
    vectors_df = spark.createDataFrame(vectors, "node bigint, vector array<double>")
    bucket_rows = [(node, 11, 6) for node in range(1, 7)] + [
        (node, 12, 4) for node in range(4)
    ]
    hot_buckets_df = spark.createDataFrame(
        bucket_rows, "node bigint, bucket bigint, count bigint"
    )
    cliques = find_vector_cliques(vectors_df, hot_buckets_df, 0.9)
    assert dict(cliques.table.collect()) == dict.fromkeys(range(5), 11)


@pytest.mark.parametrize("vectors", [100, 10**5, 10**7])
def test_lsh_meets_target_recall_at_similarity_threshold(vectors):
    rng = np.random.default_rng(1)
    hashing = StableHashing.planned(vectors, 0.9, 0.95, seed=0)
    anchors = rng.normal(size=(2000, 64))
    neighbors = np.array(
        [make_vector_with_cosine(rng, vector, 0.9) for vector in anchors]
    )
    neighbor_collisions, unrelated_collisions = (
        hashing.buckets(anchors) == hashing.buckets(v)
        for v in (neighbors, neighbors[::-1])
    )
    assert neighbor_collisions.any(axis=1).mean() > 0.93
    assert unrelated_collisions.mean() * vectors < 200
    bit_flips = np.bitwise_count(
        (hashing.sketches(anchors) ^ hashing.sketches(neighbors)).view(np.uint64)
    )
    assert bit_flips.sum(axis=1).max() <= hashing.max_sketch_distance


def test_corpus_embedding_dedup_matches_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "embeddings")
    columns = ([row[name] for row in rows] for name in ("vec_id", "embedding"))
    check_vector_similarity(embedding_near_dedup(spark, small_dir), *columns)


def test_empty_tables_have_no_links(spark):
    assert JaccardJoin().link(create_documents_df(spark, [])).isEmpty()
    empty_df = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert EmbeddingDedup().link(empty_df).isEmpty()


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(range(1001, 2001), 1000)
    assert dict(roots.table.collect()) == expected
