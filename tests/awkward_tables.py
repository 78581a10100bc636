"""Small synthetic test tables with many ties, nulls, boundary values and malformed strings.

The data is skewed: one card, one merchant and one timestamp each cover about a third of transactions.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from swipelens.sources.tables import FIELD_NAMES, TIME

# Timestamps around midnight, New York's DST transitions, and the training cutoff.
START_TIMES = (
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 8, 31, 23),
    datetime(2024, 11, 3, 0, 30),
)
OFFSETS = [
    timedelta(minutes=m)
    for m in (0, 5, 6, 30, 60, 61, 270, 420, 600, 1440, 1500, 10080)
]
ONE_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed=7, size=600):
    rng = random.Random(seed)
    transactions = _generate_transactions(rng, size)
    predictions = _generate_predictions(rng, size)
    tables = {
        "card_transactions": transactions,
        "transaction_files": _generate_file_lines(rng, transactions),
        "stream_messages": _generate_messages(rng, transactions),
        "realtime_predictions": predictions,
        "prediction_feedback": _generate_feedback(rng, size),
        "holdout_scores": _generate_scores(rng, size),
        "system_metrics": _generate_readings(rng, size),
        "monitor_alerts": _generate_alerts(rng),
        "model_registry": _build_model_registry(),
        "model_metrics": _generate_training_history(rng),
        "daily_stats": _generate_daily_stats(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_skewed_sampler(rng, null_rate=0.04):
    """Return a sampler that forces the first value a third of the time and sometimes returns None."""

    def sample(*values):
        if rng.random() < null_rate:
            return None
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    return sample


def _time(rng):
    return (
        rng.choice(START_TIMES)
        + rng.choice(OFFSETS)
        + rng.choice((0, 0, 0, 1, -1)) * ONE_MICROSECOND
    )


def _generate_transactions(rng, size):
    sample, rows = _make_skewed_sampler(rng), []
    for i in range(size):
        row = {
            TIME: sample(START_TIMES[0] + OFFSETS[4], *(_time(rng) for _ in range(20))),
            "cc_num": sample(
                "0099000011112",
                "99000011112",
                "",
                "9" * 20,
                *(f"99{n:014}" for n in range(30)),
            ),
            "merchant": sample(
                "Café",
                "Cafe\u0301",
                "café",
                'A, "B"',
                "",
                "\U0001f600",
                "\uffee",
                f"m{i}",
            ),
            "category": sample(
                "misc_net",
                "MISC_NET",
                " misc_net",
                "grocery_pos\t",
                "\u2003gas_transport",
                "",
                "x",
            ),
            "amt": sample(
                20.0,
                0.0,
                -1.0,
                -0.5,
                0.01,
                10000.0,
                1e5,
                *(round(rng.uniform(1, 90), 2) for _ in range(40)),
            ),
            "first_name": sample("Ada", " Bo "),
            "last_name": sample("Example", "O'Test"),
            "gender": sample("F", "M", "m", "M ", ""),
            "street": sample("1 Test Way, Unit 4", "2 Back\\slash Rd"),
            "city": sample("Sampleton", "Mocksville"),
            "state": sample("CA", "ca", "NY", "01", *(f"S{n}" for n in range(12))),
            "zip": sample("01234", "01", "98765"),
            "lat": sample(
                40.25,
                40.35,
                -0.04,
                90.0,
                95.0,
                *(round(rng.uniform(39, 42), 4) for _ in range(20)),
            ),
            "long": sample(
                -74.0,
                -180.0,
                200.5,
                *(round(rng.uniform(-75, -73), 4) for _ in range(20)),
            ),
            "city_pop": sample(
                10_000, 9_999, 0, -1, -500, 50_000_001, rng.randrange(10**6)
            ),
            "job": sample(*(f"job {n}" for n in range(14))),
            "dob": sample(
                "1980-01-01",
                "2000-02-29",
                "2001-02-29",
                "1999-1-1",
                "2031-04-09",
                "1920-05-05",
                "1960-01-01",
                "",
            ),
            "trans_num": sample(*[f"t{i}"] * 9, f"t{rng.randrange(size)}"),
            "unix_time": sample(
                1_710_037_800,
                -1,
                0,
                1_730_597_400,
                1_710_000_000 + rng.randrange(10**5),
            ),
            "merch_lat": sample(
                40.25, None, -91.0, *(round(rng.uniform(39, 42), 4) for _ in range(3))
            ),
            "merch_long": sample(
                -74.0, 106.0, *(round(rng.uniform(-75, -73), 4) for _ in range(9))
            ),
            "is_fraud": sample(0, 0, 0, 0, 0, 1, 1, 2),
            "merch_zipcode": sample("01299", "CA123", "01"),
        }
        source_row = rows[rng.choice((0, -1))] if rows and rng.random() < 0.1 else row
        rows.append(source_row | {"row_id": (i - 5) * 2**33})
    rows[-1] |= {"category": "only one row", "cc_num": "1" * 16, "amt": 3.5}
    rows[-2] |= {"category": "one amount", "amt": 3.5}
    rows[-3] |= {"category": "one amount", "cc_num": "2" * 16, "amt": None}
    return rows


def _format_csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_file_lines(rng, transactions):
    standard_fields = list(FIELD_NAMES.values())
    headers = {
        "indexed.csv": ["", *standard_fields],
        "sorted.csv": ["Unnamed: 0", *sorted(standard_fields), "terminal"],
        "repeated.csv": [*standard_fields, "amt"],
        "short.csv": [
            name for name in standard_fields if name not in ("lat", "is_fraud")
        ],
        "sparse.csv": standard_fields,
        "bare.csv": standard_fields,
    }
    dirty_values = (
        "N/A",
        "$41.20",
        "NaN",
        "Infinity",
        "1e400",
        " 7 ",
        "1.0",
        "1.5",
        "+1e1",
        "1d",
        "2024-02-30 10:00:00",
    )
    field_to_column = {field: column for column, field in FIELD_NAMES.items()}
    lines = [
        (file_name, _format_csv_line(header)) for file_name, header in headers.items()
    ]
    for row in transactions:
        file_name = rng.choice(["indexed.csv", *list(headers)[:-1]])
        invalid_values = {
            "gender": None,
            "long": "N/A",
            TIME: "soon",
            "is_fraud": "?",
            "city_pop": 1.5,
        }
        values = row | invalid_values if file_name == "sparse.csv" else row
        fields = [
            values.get(field_to_column.get(field), "1") for field in headers[file_name]
        ]
        line = _format_csv_line(
            rng.choice(dirty_values) if rng.random() < 0.03 else field
            for field in fields
        )
        malformed_lines = (
            "",
            line + ",extra",
            line[: rng.randrange(len(line))],
            '"' + line.replace('"', ""),
        )
        lines.append(
            (file_name, rng.choice(malformed_lines) if rng.random() < 0.1 else line)
        )
    return [
        {"line_id": 2**32 + 3 * i, "file_name": file_name, "line_text": text}
        for i, (file_name, text) in enumerate(lines)
    ]


def _generate_messages(rng, transactions):
    valid_times = (
        "2025-01-04 23:59:05",
        "2025-01-02T05:59:05Z",
        "2025-01-02T22:00:00.25-05:00",
        "2024-03-10 02:30:00",
    )
    invalid_times = (
        "just now",
        "2025-02-30 10:00:00",
        "2025-01-02",
        "2025-01-02T24:00:00",
        None,
    )
    rows = []
    for i, row in enumerate(transactions):
        transaction = {field: row[column] for column, field in FIELD_NAMES.items()}
        transaction = {
            f: v
            for f, v in transaction.items()
            if f not in ("is_fraud", "trans_num", "unix_time")
        }
        transaction[TIME] = rng.choice(valid_times + invalid_times)
        if rng.random() < 0.2:
            field = rng.choice(("amt", "lat", "city_pop"))
            transaction[field] = rng.choice(
                ("19.905", "free", "NaN", True, [1], 2.5, 1e8, 0.004)
            )
        if rng.random() < 0.1:
            del transaction[rng.choice(list(transaction))]
        body = {
            "transaction_id": rng.choice((row["trans_num"], f"new{i // 2}")),
            "transaction": transaction,
        }
        payload = json.dumps(
            body, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
        )
        malformed_payloads = (
            None,
            "",
            "[]",
            "null",
            "7",
            "ping",
            payload[:-1],
            payload + "}",
            payload + payload,
            f"{payload},{payload}",
        )
        wrong_schema_payloads = (
            "{}",
            '{"transaction": [1]}',
            '{"transaction": "{}"}',
            payload.replace("amt", "AMT"),
        )
        message = {
            "message_id": 2**32 + i,
            "channel_name": rng.choice(("checkout", "till/7", "007")),
            "received_at": rng.choice(
                (_time(rng), datetime(2025, 2, 28), datetime(2025, 3, 1))
            ),
            "payload": (
                rng.choice(malformed_payloads + wrong_schema_payloads)
                if rng.random() < 0.15
                else payload
            ),
        }
        rows += [message] * rng.choice((1, 1, 1, 2))
    return rows


def _generate_predictions(rng, size):
    sample = _make_skewed_sampler(rng)
    sample_non_null = _make_skewed_sampler(rng, 0)
    location_payloads = (
        '{"lat": 40.5, "long": -74}',
        '{"long": "-74.0", "lat": "4.05e1"}',
        '{"lat": 95, "long": 0}',
    )
    return [
        {
            "id": 2**32 + 2 * i,
            "transaction_id": f"t{2 * i}" if i % 20 else "t0",
            "prediction_timestamp": sample(
                START_TIMES[0] + OFFSETS[4], *(_time(rng) for _ in range(20))
            ),
            "amount": Decimal(
                sample_non_null("0.01", "0.02", "-3.10", "99999999.99", "41.20")
            ),
            "merchant_name": sample("Café", f"m{i}"),
            "category": sample("misc_net", "x"),
            "fraud_probability": Decimal(
                sample_non_null("0.0001", "0.3", "0.7", "1", "0.9999")
            ),
            "is_fraud": rng.random() < 0.45,
            "risk_level": sample_non_null("LOW", "MEDIUM", "HIGH", "high", "UNKNOWN"),
            "model_version": sample("v1", "v2", "unknown", "error"),
            "processing_time_ms": sample(1, 2, 100, 5000, 2**31 - 1),
            "transaction_data": sample(
                *location_payloads,
                '{"lat": "north", "long": 1}',
                '{"lat": 1, "long": 2',
                "",
            ),
        }
        for i in range(size)
    ]


def _generate_feedback(rng, size):
    sample = _make_skewed_sampler(rng, 0.1)
    rows = [
        {
            "feedback_id": i,
            "transaction_id": sample(
                "t0", *(f"t{rng.randrange(size)}" for _ in range(20))
            ),
            "actual_fraud": sample(True, False, False),
            "reported_at": rng.choice(START_TIMES),
        }
        for i in range(2 * size)
    ]
    return rows + rows[:30]


def _generate_scores(rng, size):
    sample = _make_skewed_sampler(rng)
    models = {
        "spread": lambda label: min(1.0, rng.random() * 0.6 + 0.45 * (label == 1)),
        "tied": lambda label: rng.choice(
            (0.0, 0.1, 0.15, 0.3, 0.35, 0.5, 0.7, 0.95, 1.0)
        ),
        "crowded": lambda label: 0.5 + 1e-9 * (rng.random() + (label == 1) / 2),
        "constant": lambda label: 0.6,
        "no frauds": lambda label: rng.random(),
        "only frauds": lambda label: rng.random(),
    }
    rows = []
    for i in range(size):
        model = rng.choice(["spread", *models])
        label = {"no frauds": 0, "only frauds": 1}.get(model, sample(0, 0, 1, 1, 2))
        rows.append(
            {
                "score_id": i,
                "model_version": model,
                "is_fraud": label,
                "fraud_probability": sample(models[model](label)),
            }
        )
    return rows


def _generate_readings(rng, size):
    sample = _make_skewed_sampler(rng, 0.1)
    rows = [
        {
            "host_name": (host := rng.choice(("a", "A", "no memory"))),
            "sampled_at": _time(rng),
            "cpu_usage": sample(50.0, 250.0),
            "memory_usage": None if host == "no memory" else sample(10.0, -20.0),
            "response_time_ms": sample(20.0, rng.uniform(0, 3000)),
        }
        for _ in range(size)
    ]
    return rows + rows[:50]


def _generate_alerts(rng):
    alert_types = (
        "model_drift",
        "Model_Drift",
        "high_latency",
        "data_quality",
        "system_error",
        "other",
    )
    rows = [
        {
            "alert_id": i,
            "alert_type": rng.choice(alert_types),
            "raised_at": START_TIMES[0] + rng.choice(OFFSETS[:-1]),
            "alert_data": rng.choice(("{}", None)),
        }
        for i in range(60)
    ]
    return rows + rows[:20]


def _build_model_registry():
    def make_model_row(version, status, promoted_at, intercept, terms):
        return {
            "model_id": f"m{version}",
            "model_version": f"v{version}",
            "model_status": status,
            "created_at": START_TIMES[0],
            "updated_at": START_TIMES[2] if status == "Production" else START_TIMES[1],
            "promoted_at": promoted_at,
            "intercept": intercept,
            "terms": terms
            and [term and dict(zip(("feature", "weight"), term)) for term in terms],
        }

    standard_terms = [
        ("amt_log", 0.5),
        ("hour", -0.02),
        ("is_night", 1.5),
        ("city_pop_log", -0.1),
    ]
    edge_case_terms = [
        ("amt", 0.01),
        ("amt", -0.02),
        ("hour", None),
        None,
        ("unknown", 9.0),
        (None, 1.0),
    ]
    return [
        make_model_row(
            1, "deprecated", START_TIMES[0] + OFFSETS[4], -2.0, standard_terms
        ),
        make_model_row(2, "production", START_TIMES[1], 5.0, standard_terms),
        make_model_row(
            3,
            "production",
            START_TIMES[1],
            None,
            [*edge_case_terms, *standard_terms, ("customer_merchant_distance", 0.001)],
        ),
        make_model_row(4, "Production", START_TIMES[2] + OFFSETS[-1], None, None),
        make_model_row(5, "staging", None, 1.0, standard_terms),
    ]


def _generate_training_history(rng):
    sample = _make_skewed_sampler(rng, 0.2)
    metric_values = [
        Decimal(text) for text in ("0.95", "0.9499", "0.85", "0.8499", "0.1")
    ]
    return [
        {
            "id": 3 * i,
            "model_version": sample(*(f"v{n}" for n in range(9))),
            "accuracy": sample(*metric_values),
            "precision_score": sample(*metric_values),
            "training_date": sample(*START_TIMES),
        }
        for i in range(30)
    ]


def _generate_daily_stats(rng):
    days = (
        date(2024, 3, 10),
        date(2024, 3, 10),
        date(2023, 1, 1),
        date(2023, 1, 1),
        None,
    )
    return [
        {
            "id": i,
            "stat_date": day,
            "total_transactions": rng.randrange(99),
            "last_updated": START_TIMES[0],
        }
        for i, day in enumerate(days)
    ]
