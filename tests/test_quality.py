"""Tests for cleaning reports, column profiles, data quality scores and request validation."""

import json
import math
import random
import re
from collections import defaultdict

import pytest
from swipelens.quality.assessment import assess_quality
from swipelens.quality.profile import approx_column_profile, column_profile
from swipelens.quality.requests import (
    fingerprint_requests,
    request_fingerprints,
    validate_requests,
)
from swipelens.sources.messages import decode_requests
from swipelens.sources.tables import TRANSACTION_TYPES, read_table
from tests.support import (
    collect_by_key,
    create_table_df,
    read_requests,
    read_rows,
    create_inferred_df,
)


def test_assess_quality_supports_custom_schema(spark, tmp_path):
    amounts = (10.0, 11.0, 12.0, 13.0, 13.0, 14.0, None, 20_000.0)
    df = create_inferred_df(
        spark, [{"amt": amount, "till.no": "7"} for amount in amounts]
    )
    summary = assess_quality(df, str(tmp_path)).first()
    assert summary[:5] == (8, 6.25, 12.5, 1, 1)
    assert summary.quality_score == 100 - 12.5 - 18.75 - 5 - 10
    assert summary.recommendations == ["impute", "deduplicate", "validate", "clean"]
    row_counts = {
        path.name: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()
    }
    assert row_counts == {
        "summary": 1,
        "columns": 2,
        "outliers": 1,
        "duplicates": 1,
        "violations": 2,
    }


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_profiles_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = sorted(
        read_rows(data_dir, "card_transactions"), key=lambda row: row["row_id"]
    )
    exact_profiles = collect_by_key(column_profile(spark, data_dir), "column_name")
    approx_profiles = collect_by_key(
        approx_column_profile(spark, data_dir), "column_name"
    )
    assert exact_profiles.keys() == approx_profiles.keys() == TRANSACTION_TYPES.keys()
    numeric_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")

    for name, dtype in TRANSACTION_TYPES.items():
        values = sorted(row[name] for row in rows if row[name] is not None)
        n, distinct_count, profile = len(values), len(set(values)), exact_profiles[name]
        assert (profile["non_null_count"], profile["distinct_count"]) == (
            n,
            distinct_count,
        )
        assert profile["missing_count"] == len(rows) - n
        missing_pct = (
            pytest.approx(100 - 100 * n / len(rows), abs=0.00501) if rows else None
        )
        assert profile["missing_pct"] == missing_pct
        assert [v is None for v in profile["first_values"]] == [
            r[name] is None for r in rows[:3]
        ]
        all_numeric = (
            all(map(numeric_pattern.fullmatch, values)) if dtype == "string" else None
        )
        assert profile["could_be_numeric"] == all_numeric

        assert approx_profiles[name]["non_null_count"] == n
        assert (
            abs(approx_profiles[name]["distinct_estimate"] - distinct_count)
            <= 0.05 * distinct_count
        )
        for column, q in (("q1", 0.25), ("median_value", 0.5), ("q3", 0.75)):
            if values and dtype in ("double", "bigint", "int"):
                low = math.floor((q - 0.01) * n) - 1
                high = math.ceil((q + 0.01) * n)
                assert values[low] <= approx_profiles[name][column] <= values[high]
            else:
                assert approx_profiles[name][column] is None


def test_rejected_requests_are_quarantined_with_payload(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "stream_messages")
    rejected = collect_by_key(
        validate_requests(messages_df, str(tmp_path)).filter("NOT accepted"),
        "message_id",
    )
    quarantined = collect_by_key(spark.read.parquet(str(tmp_path)), "message_id")
    payloads = dict(messages_df.select("message_id", "payload").collect())
    assert {
        key: (row["payload"], row["bad_fields"]) for key, row in quarantined.items()
    } == {key: (payloads[key], row["bad_fields"]) for key, row in rejected.items()}


def test_payload_is_readable_iff_it_is_a_single_json_object(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    # Fuzz a valid payload. Some fragments try to close an enclosing JSON wrapper early.
    valid_payload = '{"transaction_id":"t","transaction":{"amt":1.5,"more":[1,{"a":"b\\n"}]},"x":null}'
    fragments = [
        *'{}[]",:\\ 0e-',
        '],"reached_end":true} junk',
        '],"x":[{}',
        "]}",
        ",{}",
        "NaN",
    ]
    rng = random.Random(0)
    payloads = [
        prefix + suffix for prefix in (valid_payload, "{}") for suffix in fragments
    ]
    for _ in range(4000):
        text = valid_payload
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *fragments])
                + text[pos + rng.choice((0, 1, 7)) :]
            )
        payloads.append(text)
    rows = [
        {"message_id": message_id, "payload": text}
        for message_id, text in enumerate(payloads)
    ]
    messages_df = create_table_df(spark, "stream_messages", rows)
    decoded_rows = decode_requests(messages_df).select("payload", "readable").collect()
    assert [
        text for text, readable in decoded_rows if readable != is_json_object(text)
    ] == []
    fingerprints = collect_by_key(fingerprint_requests(messages_df), "message_id")
    assert fingerprints and all(
        is_json_object(payloads[message_id]) for message_id in fingerprints
    )


def test_fingerprints_depend_on_content_not_json_formatting(spark):
    groups = [
        [
            '{"a":100,"b":"é"}',
            '{ "b" : "\\u00e9", "a": 100.00 }',
            '{"\\u0061":1e2,"b":"é"}',
        ],
        ['{"a":"100","b":"é"}', '{"a":"1","a":"100","b":"é"}'],
        ['{"a":100,"b":"é","c":null}'],
        ['{"n":{"x":1,"y":[0.0000001,0]}}', '{"n":{"y":[1e-7,-0.0],"x":1.0}}'],
        ['{"n":12345678901234567890}'],
        ['{"n":12345678901234567891}', '{"n":12345678901234567891e0}'],
        ['{"n":0}', '{"n":-0e0}', '{"n":0.000E+7}'],
        ['{"n":1e400}', '{"n":10.0E+399}', '{"n":1' + "0" * 400 + "}"],
        ['{"n":2e400}'],
        ['{"n":-2e400}'],
        ['{"n":"Infinity"}'],
        ['{"n":[0,"0"]}'],
        ["{}"],
    ]
    messages = [
        {
            "message_id": 10 * g + n,
            "payload": f'{{"transaction_id":"{n}","transaction":{text}}}',
        }
        for g, group in enumerate(groups)
        for n, text in enumerate(group)
    ]
    fingerprints = collect_by_key(
        fingerprint_requests(create_inferred_df(spark, messages)), "message_id"
    )
    assert len(fingerprints) == len(messages)
    for key, row in fingerprints.items():
        assert (row["first_message_id"], row["same_count"]) == (
            key // 10 * 10,
            len(groups[key // 10]),
        )
        assert re.fullmatch("[0-9a-f]{32}", row["fingerprint"])


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_fingerprints_match_brute_force(spark, request, cluster_sized, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for message, _, transaction in read_requests(data_dir):
        if transaction is not None:
            canonical_json = json.dumps(
                json.loads(json.dumps(transaction), parse_int=float), sort_keys=True
            )
            groups[canonical_json].append(message["message_id"])
    fingerprints = collect_by_key(request_fingerprints(spark, data_dir), "message_id")
    assert {
        key: (row["first_message_id"], row["same_count"])
        for key, row in fingerprints.items()
    } == {key: (min(group), len(group)) for group in groups.values() for key in group}
