"""Test shard balance, hash ring assignment, and that adding a shard reassigns few rows."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from swipelens.llm.sharding import Ring, assign_shards, document_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    create_df_with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows, read_rows


def check_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_hash_ring_assignment_matches_sequential_reference(spark, cluster_sized):
    keys_df = spark.range(203).toDF("doc_id")
    ring = Ring.of(5, 3)
    capacities = [41, 41, 41, 40, 40]
    expected = {}
    points = list(zip(ring.points.tolist(), ring.shards.tolist()))
    hash_cols = xxhash64(lit("priority"), "doc_id"), xxhash64("doc_id")
    pending_rows, loads = (
        sorted(keys_df.select(*hash_cols, "doc_id").collect()),
        Counter(),
    )
    while pending_rows := [row for row in pending_rows if row.doc_id not in expected]:
        available = [
            (point, shard)
            for point, shard in points
            if loads[shard] < capacities[shard]
        ]
        for _, position, key in pending_rows:
            shard = next(
                (shard for point, shard in available if point >= position),
                available[0][1],
            )
            if loads[shard] < capacities[shard]:
                expected[key] = shard, loads[shard]
                loads[shard] += 1
    actual = assign_shards(keys_df.repartition(4), 5, virtual_nodes=3).collect()
    assert {key: (shard, slot) for key, shard, slot in actual} == expected


def test_adding_shard_reassigns_few_rows(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    before_df, after_df = (
        assign_shards(keys_df, n_shards).drop("slot") for n_shards in (8, 9)
    )
    assert before_df.subtract(after_df).count() < 1.5 * 20_000 / 9


def test_balances_shards_with_hot_key_null_keys_and_duplicate_rows(
    spark, cluster_sized
):
    rows = documents(EDGE_CASE_TEXTS[:8] * 15, doc_id=[7, None, 7, 1, 2])
    results = [
        collect_rows(
            assign_shards(
                create_df_with_conflicting_columns(
                    create_documents_df(spark, input_rows, n_partitions),
                    "shard",
                    "weight",
                ),
                4,
            )
        )
        for input_rows, n_partitions in ((rows, 2), (rows[::-1], 5))
    ]
    check_shards_balanced_and_contiguous(results[0], 4)
    assert len(results[0]) == len(rows) and results[0][0]["weight"] == "extra"
    assert sorted(map(repr, results[0])) == sorted(map(repr, results[1]))


def test_weighted_shard_loads_stay_within_slack(spark):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "nullif(id * id % 101, 5) AS size"
    )
    assigned_df = assign_shards(
        docs_df, 6, weight=col("size"), slack=0.05, virtual_nodes=2
    )
    loads = [load for _, load in assigned_df.groupBy("shard").sum("size").collect()]
    assert assigned_df.count() == 2000 and max(loads) < 1.05 * sum(loads) / 6 + 110


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    actual = collect_rows(
        assign_shards(create_documents_df(spark, documents(["text"] * count)), 16)
    )
    assert len(actual) == count
    check_shards_balanced_and_contiguous(actual, 16)


def test_writes_corpus_partitioned_by_shard_and_sorted_by_slot(
    spark, small_dir, tmp_path
):
    manifest_df = document_shards(spark, small_dir)
    actual = collect_by_key(manifest_df, "doc_id")
    check_shards_balanced_and_contiguous(actual.values(), 16)
    expected_sizes = {
        r["doc_id"]: len(r["text"].encode()) + 1
        for r in read_rows(small_dir, "documents")
    }
    assert {doc_id: row["size"] for doc_id, row in actual.items()} == expected_sizes

    write_shards(manifest_df, str(tmp_path / "shards"))
    for shard, count in Counter(row["shard"] for row in actual.values()).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(count))
