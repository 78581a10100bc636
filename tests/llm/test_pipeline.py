"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from swipelens.llm.bpe import BytePairCodec
from swipelens.llm.corpus import DOCUMENT_TYPES
from swipelens.scratch import materialize
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    create_documents_df,
    generate_multilingual_documents,
    create_df_with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows, read_rows


def run_stages_sequentially(spark, rows):
    docs_df = create_documents_df(spark, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert dict(docs_df.dtypes) == DOCUMENT_TYPES
        docs_df = materialize(
            stage(
                spark,
                create_df_with_conflicting_columns(docs_df, "score", "size", "copies"),
                "unused",
            )
        )
        stage_outputs.append(collect_rows(docs_df))
    return stage_outputs


def test_handles_injected_bad_records_and_preserves_clean_documents(spark):
    clean_rows = [
        row | {"source": [None, "a"][row["doc_id"] % 2]}
        for row in generate_multilingual_documents(60, 120)
    ]
    # This is a fake credential for testing.
    secret_row = clean_rows[0] | {
        "text": f"{clean_rows[0]['text']} token = 'q7Xk29fLm3Zp'",
        "n_chars": None,
    }
    near_duplicate = clean_rows[1] | {
        "doc_id": 100,
        "text": apply_random_edits(random.Random(0), clean_rows[1]["text"], 1),
    }
    duplicate_rows = [
        near_duplicate,
        clean_rows[2],
        clean_rows[3] | {"doc_id": None, "lang": None},
    ]
    wordless_rows = documents([None, "", "123 ..."], doc_id=[200, 201, 202])
    rows = [secret_row, *clean_rows[1:], *duplicate_rows, *wordless_rows]
    language_identified, deduplicated, redacted, mixed, encoded = (
        run_stages_sequentially(spark, rows)
    )

    def sort_rows(stage_rows):
        return sorted(stage_rows, key=repr)

    assert sort_rows(language_identified) == sort_rows(
        [secret_row, *clean_rows[1:], *duplicate_rows]
    )
    assert sort_rows(deduplicated) == sort_rows([secret_row, *clean_rows[1:]])
    redacted_text = f"{clean_rows[0]['text']} token = '[SECRET]'"
    assert sort_rows(redacted) == sort_rows(
        [
            secret_row | {"text": redacted_text, "n_chars": len(redacted_text)},
            *clean_rows[1:],
        ]
    )

    word_counts_by_source = Counter()
    for row in mixed:
        assert row in redacted
        word_counts_by_source[row["source"]] += len(split_words(row["text"]))
    assert (
        word_counts_by_source["a"] == 2 * 3600
        and abs(word_counts_by_source[None] - 3600) <= 65
    )

    decoded = BytePairCodec.load().decode(
        pa.array([row["token_ids"] for row in encoded])
    )[0]
    assert sorted(decoded) == sorted(row["text"] for row in mixed)


def test_every_stage_handles_empty_input(spark):
    assert run_stages_sequentially(spark, []) == [[]] * 5


def test_tokenizes_corpus_end_to_end(spark, small_dir):
    encoded = collect_rows(corpus_pipeline.run(spark, small_dir))
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")
    }
    copies_by_text = Counter(texts_by_id[row["doc_id"]] for row in encoded)
    assert (
        len(copies_by_text) > len(texts_by_id) / 2 and max(copies_by_text.values()) == 2
    )
    assert all(row["round_trips"] and row["n_tokens"] > 0 for row in encoded)
