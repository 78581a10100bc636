"""Test document statistics against a brute-force reference, and per-host boilerplate removal."""

import random
from collections import Counter

from swipelens.llm.line_quality import STATISTIC_COLS, QualityRules, line_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_text,
    create_df_with_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key, collect_rows, read_rows


def check_statistics(row, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    expected = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    assert tuple(row[name] for name in STATISTIC_COLS) == expected
    assert row["base_failed"] == (
        len(words) < 50 or 2 * len(repeated_positions) > len(words)
    )
    assert not (row["kept"] and row["base_failed"])


def test_computes_statistics_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab#  \n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    texts.append("a\nbc\n" * 40_000)
    rows = documents(
        texts + EDGE_CASE_TEXTS * 2, doc_id=[None, 1, 2], source=[None, "web"]
    )
    docs_df = create_df_with_conflicting_columns(
        create_documents_df(spark, rows), "n_words", "kept", "host", "lines", "removed"
    )
    actual = collect_rows(QualityRules().assess(docs_df))
    assert len(actual) == len(rows)
    for row in actual:
        check_statistics(row, row["text"])
        assert row["host"] == "extra"
    assert QualityRules().assess(create_documents_df(spark, [])).isEmpty()


def test_removes_lines_only_when_frequent_within_host(spark, cluster_sized):
    rng = random.Random(1)
    menu = generate_text(rng, 100)
    rows = []
    bodies = {}

    def add_documents(source, n_docs, n_words, boilerplate=None):
        for _ in range(n_docs):
            doc_id = len(bodies)
            body = generate_text(rng, n_words)
            variant = (
                f"{boilerplate.upper() if doc_id % 2 else boilerplate}, page {doc_id}!"
                if boilerplate
                else "."
            )
            rows.extend(
                documents([f"{body}\n{variant}\n---"], doc_id=[doc_id], source=[source])
            )
            bodies[doc_id] = body
        return range(len(bodies) - n_docs, len(bodies))

    trimmed_ids = [
        *add_documents("large", 5, 70, menu),
        *add_documents(None, 3, 70, menu),
    ]
    rejected_ids = add_documents("large", 1, 60, menu)
    unchanged_ids = [
        *add_documents("large", 30, 60),
        *add_documents("at the limit", 5, 70, menu),
        *add_documents("two", 2, 70, menu),
    ]
    unchanged_ids += add_documents("at the limit", 15, 60)
    duplicate_rows = [row for row in rows if row["source"] == "two"] * 5

    actual = QualityRules().assess(create_documents_df(spark, rows + duplicate_rows))
    assert actual.count() == len(rows + duplicate_rows)
    actual = collect_by_key(actual.distinct(), "doc_id")
    for doc_id in unchanged_ids:
        assert (
            actual[doc_id]["kept"]
            and actual[doc_id]["cleaned_text"] == actual[doc_id]["text"]
        )
    for doc_id in [*trimmed_ids, *rejected_ids]:
        row = actual[doc_id]
        assert row["cleaned_text"] == f"{bodies[doc_id]}\n---"
        assert (row["n_removed_lines"], row["n_removed_words"]) == (1, 102)
        assert (row["base_failed"], row["kept"]) == (False, doc_id in trimmed_ids)


def test_keeps_most_corpus_documents_that_pass_base_rules(spark, medium_dir):
    actual = collect_by_key(line_quality(spark, medium_dir), "doc_id")
    rows = read_rows(medium_dir, "documents")
    for row in rows:
        check_statistics(actual[row["doc_id"]], row["text"])
    kept_flags = [row["kept"] for row in actual.values() if not row["base_failed"]]
    assert len(actual) == len(rows) and sum(kept_flags) > 0.97 * len(kept_flags)
