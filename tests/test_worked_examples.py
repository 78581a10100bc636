"""Tests for reports on small synthetic datasets, with hand-calculated expected values."""

import json
from datetime import datetime
from decimal import Decimal

from pytest import approx

from swipelens.analysis.amounts import amount_box_plots
from swipelens.analysis.correlation import correlation_matrix
from swipelens.analysis.distributions import fraud_rate_by_bins
from swipelens.monitoring.feature_drift import feature_drift_report
from swipelens.monitoring.health import system_health_scores
from tests.support import DEFAULT_TRANSACTION, make_transactions, write_tables

# Three fraudulent transactions score 0.9, 0.6 and 0.3; three legitimate ones score 0.7, 0.3 and 0.2.
SCORES = [
    {
        "score_id": i,
        "model_version": "m",
        "is_fraud": int(i < 3),
        "fraud_probability": p,
    }
    for i, p in enumerate([0.9, 0.6, 0.3, 0.7, 0.3, 0.2, None])
]


def test_correlations(spark, tmp_path):
    rows = [(1.0, 30, 0), (2.0, 10, 0), (3.0, 20, 1), (None, 99, 1)]
    overrides = (dict(zip(("amt", "city_pop", "is_fraud"), row)) for row in rows)
    matrix = correlation_matrix(
        spark, write_tables(tmp_path, card_transactions=make_transactions(*overrides))
    )
    actual = {row[:2]: row[2:] for row in matrix.collect()}
    assert actual["amt", "city_pop"] == (3, approx(-0.5), False, None)
    assert actual["amt", "is_fraud"] == (3, approx(3**0.5 / 2), True, 1)
    assert actual["is_fraud", "lat"] == (4, None, False, None)


def test_box_plots(spark, tmp_path):
    rows = make_transactions(
        *({"amt": amt} for amt in (0.5, 5.0, 9.0, 10.0, 10.0, 16.0, None))
    )
    plots = amount_box_plots(spark, write_tables(tmp_path, card_transactions=rows))
    # Q1 is 6 and Q3 is 10, so the IQR fences are 0 and 16 and there are no outliers.
    stats = (6, 6.0, 9.5, 10.0, 0.5, 16.0, 0)
    assert sorted(plots.collect()) == [
        ("category", "grocery_pos", *stats),
        ("is_fraud", "0", *stats),
    ]


def test_fraud_rates_by_bins(spark, tmp_path):
    rows = [(100.0, 0), (110.0, 1), (110.5, 1), (300.0, 0), (900.0, None)]
    overrides = ({"amt": amt, "is_fraud": label} for amt, label in rows)
    bins = fraud_rate_by_bins(
        spark, write_tables(tmp_path, card_transactions=make_transactions(*overrides))
    )
    assert sorted(bins.collect()) == [
        ("amount", 0, 100.0, 2, 1, 0.5),
        ("amount", 1, 110.0, 1, 1, 1.0),
        ("amount", 19, 290.0, 1, 0, 0.0),
    ]


def test_host_health(spark, tmp_path):
    sample = {
        "host_name": "h",
        "sampled_at": datetime(2024, 12, 20),
        "memory_usage": 25.0,
    }
    readings = [(80.0, 100.0), (80.0, 100.0), (160.0, 300.0)]
    rows = [sample | {"cpu_usage": cpu, "response_time_ms": ms} for cpu, ms in readings]
    (row,) = system_health_scores(
        spark, write_tables(tmp_path, system_metrics=rows)
    ).collect()
    assert row[2:] == approx((2, 120, 25, 200, 300, 290, 0, 0.75, 0.8, 1.55 / 3))


def test_feature_drift(spark, tmp_path):
    baseline_rows = make_transactions(*({"amt": float(amt)} for amt in range(1, 11)))
    payload = json.dumps(
        {name: DEFAULT_TRANSACTION[name] for name in ("lat", "long", "dob")}
    )
    live_rows = [
        {
            "prediction_timestamp": datetime(2024, 12, 20, 12 if amount > 1 else 3),
            "amount": Decimal(min(amount, 8)),
            "category": "grocery_pos" if amount > 3 else None,
            "transaction_data": payload,
        }
        for amount in range(1, 11)
    ]
    data_dir = write_tables(
        tmp_path, card_transactions=baseline_rows, realtime_predictions=live_rows
    )
    assert {
        row[1]: row[2:] for row in feature_drift_report(spark, data_dir).collect()
    } == {
        "age": (10, 0.0, "low"),
        "hour": (10, 0.1, "low"),
        "amount": (10, 0.2, "medium"),
        "category": (10, 0.3, "high"),
        "distance": (10, 1.0, "high"),
    }
