"""Test targets against iterative redistribution and sampling against inclusion probabilities."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from swipelens.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    explode_copies,
    source_mix,
    with_word_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    create_df_with_conflicting_columns,
    split_words,
)
from tests.support import (
    collect_by_key,
    get_physical_plan,
    collect_rows,
    read_rows,
    create_inferred_df,
)


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped,
        )
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def check_mix(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
        assert row["size"] == len(split_words(row["text"]))
        assert (
            row["copies"] in (0, 1, 2) and row["taken"] == row["copies"] * row["size"]
        )
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        (actual,) = {(row["source_size"], row["target"]) for row in source_rows}
        assert actual == (sizes[source], pytest.approx(target))
        target_error = abs(sum(row["taken"] for row in source_rows) - target)
        assert target_error <= max(row["size"] for row in source_rows) / 2 + 1e-6


def test_edge_case_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, cluster_sized
):
    rng = random.Random(0)
    sources = ["hot"] * 9 + [None, None, "", "Z", "a", "a", "￿", "😀", "😀", "😀"]
    rows = documents(
        ["w " * rng.randrange(60) for _ in range(400)] + EDGE_CASE_TEXTS[:8],
        source=sources,
    )
    rows += documents(["same row again"] * 200, doc_id=[None], source=["repeats"])
    rows += documents([None, " "], source=["wordless"])
    results = []
    for docs_df in (
        create_documents_df(spark, rows, 2),
        create_documents_df(spark, rows[::-1], 5),
    ):
        sized_df = with_word_counts(
            create_df_with_conflicting_columns(
                docs_df, "size", "target", "level", "weight"
            )
        )
        results.append(
            collect_rows(mix_sources(sized_df, assign_round_robin_weights(docs_df)))
        )
    assert len(results[0]) == len(rows)
    check_mix(results[0])
    assert sorted(map(repr, results[0])) == sorted(map(repr, results[1]))


def test_samples_documents_in_proportion_to_importance(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "IF(id < 10000, 'web', 'unweighted') AS source",
        "10 AS size",
        "array(1, 3, 6, 100, NULL)[id % 5] AS quality",
    )
    weights_df = create_inferred_df(
        spark, [{"source": "web", "weight": 0.3}, {"source": "gone", "weight": 9.0}]
    )
    mixed_df = mix_sources(
        docs_df, weights_df, budget=9500 / 12_000, importance=col("quality")
    )
    mean_copies = dict(
        mixed_df.filter("source = 'web'").groupBy("quality").avg("copies").collect()
    )
    assert mean_copies == pytest.approx(
        {1: 0.25, 3: 0.75, 6: 1.5, 100: 2, None: 0.25}, abs=0.03
    )
    copies_by_source = Counter(row.source for row in explode_copies(mixed_df).collect())
    assert copies_by_source == {"web": 9500}


def test_mixes_corpus_without_python_udfs(spark, medium_dir):
    result_df = source_mix(spark, medium_dir)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    actual = collect_by_key(result_df, "doc_id")
    check_mix(
        [row | actual[row["doc_id"]] for row in read_rows(medium_dir, "documents")]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_when_corpus_has_no_words(spark, texts):
    docs_df = create_documents_df(spark, documents(texts))
    actual = collect_rows(
        mix_sources(with_word_counts(docs_df), assign_round_robin_weights(docs_df))
    )
    assert [(row["target"], row["copies"]) for row in actual] == [(0, 0)] * len(texts)
