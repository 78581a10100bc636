"""Test that license matching ignores formatting but not wording. Copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest

from swipelens.llm.known_licenses import LONG_TEXT_DIGESTS, iter_license_texts
from swipelens.llm.licenses import (
    build_catalogue,
    license_scan,
    read_catalogue,
    scan_licenses,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    create_df_with_conflicting_columns,
)
from tests.support import (
    collect_by_key,
    get_physical_plan,
    read_rows,
    create_inferred_df,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def get_shortest_license_text(license_id):
    variants = [
        text
        for name, text in iter_license_texts()
        if name == license_id and len(text) > 200
    ]
    return min(variants, key=len).strip()


def scan_texts(spark, texts, catalogue=None):
    rows_by_id = collect_by_key(
        scan_licenses(create_documents_df(spark, documents(texts)), catalogue), "doc_id"
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_identifies_every_known_license_text(spark):
    license_ids, texts = zip(*iter_license_texts())
    assert (
        tuple(row["whole_text_license"] for row in scan_texts(spark, texts))
        == license_ids
    )


def test_matching_ignores_formatting_spelling_variants_and_copyright_lines(spark):
    mit = get_shortest_license_text("MIT")
    bsd = get_shortest_license_text("BSD-3-Clause")
    variants = {
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Ada Example\r\n\r\n{mit.upper()}": "MIT",
        "© Example & Co.\n"
        + mit.replace("sublicense", "sub-licence").replace('"', "”"): "MIT",
        textwrap.fill(mit, 18, initial_indent="# ", subsequent_indent="# "): "MIT",
        bsd.replace("HOLDER", "OWNER")
        .replace("1.", "*")
        .replace("2.", "(2)"): "BSD-3-Clause",
        bsd.replace(" and ", " & "): "BSD-3-Clause",
        get_shortest_license_text("Apache-2.0").replace(
            "http:", "https:"
        ): "Apache-2.0",
        "licenced under the GPLv3": "GPL-3.0",
        "Licensed under the LGPL v2.1.": "LGPL-2.1",
        mit.replace("free of charge", "for a fee"): None,
        mit + " You may not use it on Sundays.": None,
        "Not released under the MIT License.": None,
        "Licensed under the Apache License, Version 20.": None,
    }
    actual = scan_texts(spark, list(variants))
    assert [row["whole_text_license"] for row in actual] == list(variants.values())
    assert [row["licenses"] for row in actual] == [
        [name] if name else [] for name in variants.values()
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the system's licence texts"
)
def test_matches_long_licenses_by_digest(spark):
    files = [
        name if (SYSTEM_LICENSES / name).exists() else name[:-2]
        for name in LONG_TEXT_DIGESTS
    ]
    texts = [
        textwrap.indent((SYSTEM_LICENSES / file).read_text().upper(), "// ")
        for file in files
    ]
    assert [row["whole_text_license"] for row in scan_texts(spark, texts)] == list(
        LONG_TEXT_DIGESTS
    )
    (row,) = scan_texts(spark, texts[:1], read_catalogue(spark, str(SYSTEM_LICENSES)))
    assert row["whole_text_license"] == files[0]


def test_detects_embedded_license_notices(spark, cluster_sized):
    header = textwrap.indent(
        f"Copyright 2031 Ada\n\n{get_shortest_license_text('MIT')}", " * ", bool
    )
    text = f"/*\n{header}\n */\n\nint x;\n// SPDX-License-Identifier: MPL-2.0\nint y;"
    (row,), last_line = scan_texts(spark, [text]), text.count("\n")
    assert (row["whole_text_license"], row["licenses"]) == (None, ["MIT", "MPL-2.0"])
    assert [tuple(match.values()) for match in row["matches"]] == [
        (0, last_line - 4, "MIT"),
        (last_line - 1, last_line - 1, "MPL-2.0"),
    ]


def test_scans_edge_case_rows_with_custom_catalogue(spark):
    entries = [
        ("Own-B", "Two words."),
        ("Own-A", "two-words"),
        ("Blank", "..."),
        ("Null", None),
    ]
    catalogue_df = create_inferred_df(
        spark, [{"license": name, "text": text} for name, text in entries]
    )
    rows = documents([*EDGE_CASE_TEXTS, "a\n" * 50_000]) * 2 + documents(
        ["one"], doc_id=[None]
    )
    docs_df = create_df_with_conflicting_columns(
        create_documents_df(spark, rows), "license", "lines", "matches"
    )
    actual = collect_by_key(
        scan_licenses(docs_df, build_catalogue(catalogue_df)), "doc_id"
    )
    assert sum(row["n_rows"] for row in actual.values()) == len(rows)
    assert {
        doc_id: row["licenses"] for doc_id, row in actual.items() if row["licenses"]
    } == {5: ["Own-A"]}
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_detects_corpus_notices_without_python_udfs(spark, medium_dir):
    result_df = license_scan(spark, medium_dir)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    actual = collect_by_key(result_df, "doc_id")
    for row in read_rows(medium_dir, "documents"):
        mentions = [line for line in row["text"].split("\n") if "licen" in line.lower()]
        detected_licenses = set(actual[row["doc_id"]]["licenses"]) - {
            "LicenseRef-All-Rights-Reserved"
        }
        assert len(detected_licenses) <= len(mentions)
        assert ("MIT" in detected_licenses) >= (
            "Released under the MIT License." in mentions
        )
    assert any(row["licenses"] for row in actual.values())
