"""Test secret detection by pattern and by assignment. All credentials in this file are fake."""

import hashlib
import random
import re
import time

import pytest

from swipelens.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    scan_secrets,
    secret_scan,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    create_df_with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows, read_rows

SAMPLE_SECRET = "Zx9!vQ2#mLp7&Rt4"


def find_regex_spans(text, group=2):
    name_pattern = "|".join(
        "".join(f"[{letter}{letter.upper()}]" for letter in name)
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey")
    )
    assignments = re.finditer(
        rf"""({name_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    spans = [("assign", *m.span(group)) for m in assignments if len(m[2]) >= 8]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def literals(text):
    return [
        (text[s.start : s.end], s.name)
        for s in find_secrets(text)
        if s.kind == "literal"
    ]


def test_patterns_match_reference_regexes_on_random_text():
    fragments = [*"\"' =:\n😀ſK", "Token", "API_KEY", "ecret", "to", "en"]
    fragments += ["AKIA", "AB12CD", "0af3" * 4]
    rng = random.Random(0)
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=14))
        assert [
            s[:3] for s in find_secrets(text) if s.kind != "literal"
        ] == find_regex_spans(text)


@pytest.mark.parametrize(
    ("template", "name"),
    [
        ('db_pwd = "@"', "db_pwd"),
        ("    self.passphrase: str = r'@'  # why not", "passphrase"),
        ("const signingKey = `@`;", "signingKey"),
        ('dbPass := "@"', "dbPass"),
        ('var masterKey string = "@"', "masterKey"),
        ("$config['client_secret'] = '@';", "client_secret"),
        ("['auth' => '@']", "auth"),
        ('{"user": "x", "privateKey": "@"}', "privateKey"),
        ('credentials = (\n    "@"\n)', "credentials"),
        ("db:\n  passphrase: @\n  port: 5432", "passphrase"),
        ("export PGPASSWORD_PROD=@", "PGPASSWORD_PROD"),
        ("<server><passphrase>@</passphrase></server>", "passphrase"),
        ('<add key="StorageAccountKey" value="@"/>', "StorageAccountKey"),
        ("- name: DB_PASS\n  value: @", "DB_PASS"),
        ("Don't tell anyone, but pwd = '@' works.", "pwd"),
    ],
)
def test_detects_literal_assigned_to_sensitive_name(template, name):
    value = SAMPLE_SECRET.replace("&", "*")
    assert literals(template.replace("@", value)) == [(value, name)]


@pytest.mark.parametrize(
    "use",
    [
        "b = a\nc = b\npwd = c",
        "pwd = 'x' + a",
        'pwd = f"{a}"',
        "pwd=${a}",
        'pwd="$a"',
        "connect(user='me', pwd=a)",
        "b = a\nb += 'x'\npwd = b",
    ],
)
def test_detects_constant_propagated_to_sensitive_name(use):
    assert literals(
        f'other = "{SAMPLE_SECRET[::-1]}"\na = "{SAMPLE_SECRET}"\n{use}'
    ) == [(SAMPLE_SECRET, "pwd")]


@pytest.mark.parametrize(
    "text",
    [
        f'a = "{SAMPLE_SECRET}"\na = read()\npwd = a',
        f'pwd = a\na = "{SAMPLE_SECRET}"',
        f'greeting = "{SAMPLE_SECRET}"',
        f'if pwd == "{SAMPLE_SECRET}": pass',
        f'monkey = "{SAMPLE_SECRET}"; tokenizer = "{SAMPLE_SECRET}"; compass = "{SAMPLE_SECRET}"',
        'password_file = "/etc/app/pass.txt"',
        'pwd = os.environ["DATABASE_PWD"]',
        "pwd = settings.database_pwd",
        'pwd = "<your password>"; pass = "********"; auth = "${FROM_OUTSIDE}"',
        'sort_key = "created_at"',
        "The key: perseverance, and the secret: 20 minutes a day.",
    ],
)
def test_benign_text_has_no_false_positives(text):
    assert find_secrets(text) == []


@pytest.mark.parametrize(
    "unit", ["a=", "a:b ", "a='", 'a="\\', "a=b+", "<a>", "pwd=a\na=pwd+a\n"]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets(unit * 30_000)
    assert time.process_time() - start_time < 10


def test_redacts_overlapping_spans_and_preserves_other_text(spark):
    text = (
        f"😀 token = \"{'ab12' * 10}\" and pwd = '{SAMPLE_SECRET}' or AKIA{'X7' * 8}."
    )
    rows = documents([text, *EDGE_CASE_TEXTS], n_chars=[None]) * 2
    redacted_df = redact_secrets(
        create_df_with_conflicting_columns(
            create_documents_df(spark, rows), "secrets", "redacted_text"
        )
    )
    redacted_text = "😀 token = \"[SECRET]\" and pwd = '[SECRET]' or [SECRET]."
    expected = [(0, redacted_text, len(redacted_text))] + [
        (doc_id, t, None) for doc_id, t in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    actual = redacted_df.select("doc_id", "text", "n_chars").collect()
    assert sorted(map(tuple, actual)) == sorted(expected * 2)
    assert not any(row["secrets"] for row in collect_rows(scan_secrets(redacted_df)))
    assert redact_secrets(create_documents_df(spark, [])).isEmpty()


def test_report_lists_full_matches_ordered_by_start_offset(spark, tmp_path):
    text = f"😀 Token = '{'0f' * 16}' {'b' * 31}apikey:AKIA{'X7' * 6} pwd = '{SAMPLE_SECRET}'"
    create_documents_df(spark, documents([text])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = secret_scan(spark, str(tmp_path)).first()
    base_spans = "assign:2:43,hex:11:43,hex:45:77,assign:76:99,access:83:99"
    assert (report.n_assign, report.n_access, report.n_hex) == (2, 1, 2)
    assert report.spans == f"{base_spans},literal:107:123"
    assert report.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()


def test_corpus_report_matches_reference_regexes(spark, medium_dir):
    reports_by_id = collect_by_key(secret_scan(spark, medium_dir), "doc_id")
    for row in read_rows(medium_dir, "documents"):
        spans, report = find_regex_spans(row["text"], group=0), reports_by_id.pop(
            row["doc_id"]
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            report["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert report["spans"] == serialized_spans
        for kind in ("assign", "access", "hex"):
            assert report[f"n_{kind}"] == sum(span[0] == kind for span in spans)
    assert not reports_by_id
