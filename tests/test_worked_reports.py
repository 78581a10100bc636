"""Exploration, evaluation and monitoring tests using synthetic rows and hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import pi, sqrt

import pytest
from pytest import approx

from swipelens.queries import find_queries
from tests.support import make_transactions, write_tables

KM_PER_DEGREE = 6371 * pi / 180
NOW = datetime(2024, 12, 20, 12, 30)

# Cardholder ages are 20, 40, 60 and unknown; their merchants are 0, 1, 2 and 0 degrees from home.
TRANSACTION_COLUMNS = (
    "trans_date_trans_time unix_time amt is_fraud category dob lat merch_lat".split()
)
TRANSACTION_ROWS = [
    (datetime(2024, 3, 4, 9), 0, 10.0, 0, "food", "2005-01-01", 10.0, 10.0),
    (datetime(2024, 3, 4, 17, 59), 3599, 20.0, 0, "food", "1985-01-01", 10.0, 11.0),
    (datetime(2024, 3, 9, 23), 3600, 30.0, 1, "fuel", "1965-01-01", 14.0, 16.0),
    (None, None, 100.0, 1, "food", "1985-02-30", 14.0, 14.0),
]
PREDICTION_ROWS = [
    (NOW - timedelta(hours=24), "10", "0.1", "LOW", 100, None),
    (NOW - timedelta(hours=1), "20", "0.9", "HIGH", None, '{"lat": "1.50", "long": 2}'),
    (NOW - timedelta(minutes=1), "30", "0.3", "MEDIUM", 101, '{"lat": 1.5, "long": 2}'),
    (NOW, "40", "0.9", "HIGH", 102, '{"lat": 1.5, "long": 2.0}'),
]


def make_prediction(
    prediction_id, timestamp, amount, probability, risk_level, latency_ms, payload
):
    return {
        "id": prediction_id,
        "transaction_id": f"t{prediction_id}",
        "prediction_timestamp": timestamp,
        "amount": Decimal(amount),
        "merchant_name": f"shop {prediction_id}",
        "fraud_probability": Decimal(probability),
        "is_fraud": risk_level == "HIGH",
        "risk_level": risk_level,
        "model_version": "m",
        "processing_time_ms": latency_ms,
        "transaction_data": payload,
    }


def rows_to_dicts(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that queries the test tables and keys the rows by their leading columns."""
    scores = enumerate([0.9, 0.6, 0.3, 0.7, 0.3])
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        card_transactions=make_transactions(
            *(
                dict(zip(TRANSACTION_COLUMNS, row), long=0.25, merch_long=0.25)
                for row in TRANSACTION_ROWS
            )
        ),
        realtime_predictions=[
            make_prediction(i, *row) for i, row in enumerate(PREDICTION_ROWS, 1)
        ],
        holdout_scores=rows_to_dicts(
            "score_id model_version is_fraud fraud_probability",
            *((i, "m", int(i < 3), probability) for i, probability in scores),
        ),
        prediction_feedback=rows_to_dicts(
            "feedback_id transaction_id actual_fraud reported_at",
            *[(1, "t2", True, NOW), (2, "t2", False, NOW), (3, "t4", True, NOW)],
        ),
        model_metrics=rows_to_dicts(
            "id model_version accuracy precision_score training_date",
            (1, "m", Decimal("0.94"), Decimal("0.85"), NOW),
            (2, "m", Decimal("0.99"), Decimal("0.10"), None),
        ),
        monitor_alerts=rows_to_dicts(
            "alert_id alert_type raised_at",
            (1, "model_drift", NOW - timedelta(hours=24)),
            *[(2, "high_latency", NOW)] * 2,
            (3, "Model_Drift", NOW),
        ),
        daily_stats=rows_to_dicts(
            "id stat_date total_transactions",
            *[(1, date(2024, 12, 1), 7), (2, date(2024, 12, 1), 8), (3, NOW.date(), 9)],
        ),
    )
    queries = find_queries()

    def run_query(name, num_key_cols=1):
        rows = queries[name](spark, data_dir).collect()
        rows_by_key = {
            r[0] if num_key_cols == 1 else r[:num_key_cols]: r[num_key_cols:]
            for r in rows
        }
        assert len(rows_by_key) == len(rows)
        return rows_by_key if num_key_cols else rows_by_key[()]

    return run_query


def test_amount_statistics(result):
    assert result("amount_statistics") == {
        "all": approx((4, 40, sqrt(1250), 10, 17.5, 25, 47.5, 100)),
        "fraud": approx((2, 65, 35, 30, 47.5, 65, 82.5, 100)),
        "legitimate": approx((2, 15, 5, 10, 12.5, 15, 17.5, 20)),
    }


def test_category_report(result):
    assert result("category_report") == {
        "fuel": (1, 1, 0, 1, 30, 30, 1),
        "food": approx((3, 1, 2, 1 / 3, 130 / 3, 20, 2)),
    }


def test_value_shares_break_ties_lexicographically(result):
    assert result("value_shares", 2) == {
        ("is_fraud", "0"): (2, 0.5, 1),
        ("is_fraud", "1"): (2, 0.5, 2),
        ("category", "food"): (3, 0.75, 1),
        ("category", "fuel"): (1, 0.25, 2),
        ("state", "CA"): (4, 1, 1),
    }


def test_class_histograms_share_bin_edges(result):
    bins = result("class_histograms", 3)
    assert {key: value for key, value in bins.items() if key[0] != "distance"} == {
        ("amount", 0, 0): (10, 1),
        ("amount", 0, 3): (19, 1),
        ("amount", 1, 6): (28, 1),
        ("amount", 1, 29): (97, 1),
        ("age", 0, 0): (20, 1),
        ("age", 0, 15): (40, 1),
        ("age", 1, 15): (40, 1),
        ("age", 1, 29): approx((20 + 29 * 4 / 3, 1)),
    }
    assert bins["distance", 1, 49] == approx((1.96 * KM_PER_DEGREE, 1))


def test_exploration_summary(result):
    period = TRANSACTION_ROWS[0][0], TRANSACTION_ROWS[2][0]
    extremes = 23, 9, 5, 0, "fuel", "food", 23
    assert result("exploration_summary", 0) == (
        4,
        2,
        0.5,
        *period,
        1,
        65,
        15,
        50,
        30,
        *extremes,
    )


def test_null_timestamp_counts_only_toward_overall_fraud_rate(result):
    assert result("fraud_rate_by_time", 2) == {
        ("hour", 9): (None, 1, 0, 0),
        ("hour", 17): (None, 1, 0, 0),
        ("hour", 23): (None, 1, 1, 1),
        ("weekday", 0): ("Monday", 2, 0, 0),
        ("weekday", 5): ("Saturday", 1, 1, 1),
        ("month", 3): (None, 3, 1, approx(1 / 3)),
        ("business_hours", 1): (None, 2, 0, 0),
        ("business_hours", 0): (None, 1, 1, 1),
        ("overall", 0): (None, 4, 2, 0.5),
    }


def test_fraud_rate_by_holder_imputes_median_age_and_excludes_low_volume_states(result):
    assert result("fraud_rate_by_holder", 2) == {
        ("gender", "F"): (4, 2, 0.5),
        ("job", "Tester"): (4, 2, 0.5),
        ("age_group", "18-25"): (1, 0, 0),
        ("age_group", "36-50"): (2, 1, 0.5),
        ("age_group", "51-65"): (1, 1, 1),
    }


def test_merchant_ranking_requires_five_transactions(spark, tmp_path):
    labels = {
        "b": [1, 0, 0, 0, 0],
        "a": [1, 1] + [0] * 8,
        "c": [0] * 5,
        "rare": [1] * 4,
    }
    rows = make_transactions(
        *({"merchant": m, "is_fraud": y} for m in labels for y in labels[m])
    )
    query = find_queries()["riskiest_merchants"]
    overall_stats = 3, 2, approx(0.4 / 3)
    assert sorted(
        query(spark, write_tables(tmp_path, card_transactions=rows)).collect()
    ) == [
        ("a", 1, 10, 2, 0.2, 63, *overall_stats),
        ("b", 2, 5, 1, 0.2, 63, *overall_stats),
        ("c", 3, 5, 0, 0.0, 63, *overall_stats),
    ]


def test_geographic_spread(result):
    segments = result("geographic_spread")
    longitudes = (0.25, 0.25, 0.25)
    location_stats = 10, 14, 12, *longitudes, 2
    assert segments["all"] == approx(
        (4, *location_stats, 0.75 * KM_PER_DEGREE, 2 * KM_PER_DEGREE, 0.5)
    )
    assert segments["near"] == approx((2, *location_stats, 0, 0, 0.5))
    assert segments["far"] == approx(
        (2, *location_stats, 1.5 * KM_PER_DEGREE, 2 * KM_PER_DEGREE, 0.5)
    )
    assert segments["fraud"] == approx(
        (2, 14, 14, 14, *longitudes, 0, KM_PER_DEGREE, 2 * KM_PER_DEGREE, 1)
    )


def test_hourly_volume_maps_unix_epoch_to_thursday(result):
    assert result("hourly_volume") == {
        datetime(1970, 1, 1, 0): (0, 3, 2, 0),
        datetime(1970, 1, 1, 1): (1, 3, 1, 1),
    }


def test_model_evaluation(result):
    counts = (5, 2, 1, 1, 1)
    ratios = (0.6, 2 / 3, 2 / 3, 2 / 3, 0.5, 0.5, 1 / 3, 0.5)
    auc_scores = (3.5 / 6, (1 + 2 / 3 + 0.6) / 3)
    benefit = 2_000_000 / 3 - 50_000
    assert result("evaluate_models") == {
        "m": approx((*counts, *ratios, *auc_scores, benefit))
    }


def test_tied_scores_share_one_curve_point(result):
    assert result("score_curve_points", 2) == {
        ("m", 0.9): approx((1, 0, 1 / 3, 0, 1, 0.6)),
        ("m", 0.7): approx((1, 1, 1 / 3, 0.5, 0.5, 0.6)),
        ("m", 0.6): approx((2, 1, 2 / 3, 0.5, 2 / 3, 0.6)),
        ("m", 0.3): approx((3, 2, 1, 1, 0.6, 0.6)),
    }


def test_score_histogram_uses_per_class_bin_edges(result):
    bins = result("score_histogram", 3)
    assert len(bins) == 5
    assert bins["m", 0, 0] == approx((0.3, 1, 62.5))
    assert bins["m", 0, 49] == approx((0.692, 1, 62.5))
    assert bins["m", 1, 49] == approx((0.888, 1, 1 / 0.036))


def test_age_features(result):
    assert result("age_features") == {
        0: (20, "young", 1, 0, 0, 0.3),
        1: (40, "middle_aged", 0, 0, 1, 0.1),
        2: (60, "senior", 0, 0, 1, 0.1),
        3: (40, "middle_aged", 0, 0, 1, 0.1),
    }


def test_amount_in_single_row_category_ranks_at_50th_percentile(result):
    expected = {
        0: approx((0.25, 1 / 3)),
        1: approx((0.5, 2 / 3)),
        2: (0.75, 0.5),
        3: (1, 1),
    }
    assert result("amount_percentile_ranks") == expected


def test_core_features(result):
    numeric_features = 4.6151205, 10, 60 / sqrt(5000 / 3), 10.5558388, None
    assert result("core_features")[3] == approx(
        (*numeric_features, 1, 1, 0, 0, 1, 0, 1)
    )


def test_location_clusters_use_half_even_rounding(result):
    assert result("location_clusters")[1] == ("10.0_0.2", "11.0_0.2")


def test_rule_scores(result):
    assert result("rule_risk_scores") == {
        0: approx((0.1, 0, 0.1, 0.07, 0)),
        1: approx((0.1, 0, 0.4, 0.16, 0.3)),
        2: approx((0.1, 1, 0.6, 0.52, 0.6)),
        3: approx((0.8, 0, 0.1, 0.35, 0.4)),
    }


def test_calendar_features(result):
    rows = result("time_features")
    cyclical_features = (sqrt(0.5), -sqrt(0.5), 0, 1, 1, 0)
    assert rows[0] == approx(
        (9, 0, 4, 3, 1, 0, 0, 0, 1, 1, 0, 0, 0, 0, *cyclical_features)
    )
    assert rows[2][:14] == (23, 5, 9, 3, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0)
    assert rows[3] == (None,) * 5 + (0,) * 9 + (None,) * 6


def test_quality_reports_with_one_amount_outlier(result):
    expected_stats = 4, 40, sqrt(5000 / 3), 10, 17.5, 25, 47.5, 100, -27.5, 92.5, 1, 25
    assert result("numeric_outlier_report")["amt"] == approx(expected_stats)
    # Two of the 92 cells are null.
    expected_report = 4, 2.17, 0, 0, 1, approx(85.66), ["review_outliers"]
    assert result("data_quality_report", 0) == expected_report
    assert result("quality_dimensions", 0) == (4, 1, 0, 0, 0, 1, 1, 1, 1)


def test_daily_score_drift_uses_all_prior_days_as_baseline(result):
    stddev = sqrt(0.08)
    assert result("daily_score_drift") == {
        date(2024, 12, 19): approx((1, 0.1, 0, None, None, 0, False)),
        date(2024, 12, 20): approx((3, 0.7, stddev, 0.1, 0, (0.6 + stddev) / 2, True)),
    }


def test_map_queries_compare_coordinates_numerically(result):
    assert result("fraud_hotspots", 2) == {(1.5, 2): (2, NOW, "shop 4")}
    alerts = {
        txn_id: (row[0], *row[-2:])
        for txn_id, row in result("recent_fraud_alerts").items()
    }
    assert alerts == {"t4": (1, 1.5, 2), "t2": (2, 1.5, 2)}


def test_lookback_windows_exclude_lower_bound(result):
    series = result("prediction_time_series", 2)
    assert len(series) == 6
    assert series["day", datetime(2024, 12, 20)] == approx((3, 2, 0.7, 30))
    assert series["hour", datetime(2024, 12, 20, 12)] == approx((2, 1, 0.6, 35))
    assert result("risk_distribution") == {
        "HIGH": (1, 40, 0.9, 1),
        "MEDIUM": (1, 30, 0.3, 2),
    }
    severities = {
        alert_id: row[-1] for alert_id, row in result("recent_monitor_alerts").items()
    }
    assert severities == {2: "medium", 3: "low"}


def test_serving_metrics_treat_null_latency_as_zero(result):
    latency_stats = approx(75.75), approx(101.85), approx(101.97)
    assert result("serving_metrics", 0) == (
        4,
        2,
        0.5,
        1,
        1,
        2,
        *latency_stats,
        "healthy",
    )


def test_threshold_alerts_use_only_latest_model_metrics(result):
    assert result("metric_threshold_alerts", 2) == {
        ("m", "accuracy"): (0.94, 0.95, "HIGH"),
        ("m", "response_time"): (101, 100, "MEDIUM"),
    }


def test_small_samples_raise_no_alert(result):
    checks = result("raise_monitor_alerts", 2)
    assert checks[NOW.date(), "model_drift"] == (3, approx(2 / 3), False, None)
    assert checks[NOW.date(), "performance_degradation"] == (2, 0.5, False, None)
    assert checks[NOW.date(), "high_latency"] == (2, 101.5, False, None)
    assert checks[date(2024, 12, 19), "performance_degradation"] == (
        0,
        None,
        False,
        None,
    )


def test_upsert_daily_stats_keeps_inserts_and_updates_rows(result):
    assert result("upsert_daily_stats") == {
        date(2024, 12, 1): (8, None, None, None, None, "kept"),
        date(2024, 12, 19): (1, 0, 0, 10, 100, "inserted"),
        date(2024, 12, 20): (3, 2, Decimal("0.6667"), 30, 102, "updated"),
    }


def test_reconciliation_flags_orphaned_predictions(result):
    reconciled = result("reconcile_predictions")
    assert reconciled["t3"] == (False, 1, False, 3, 1)
    assert reconciled["t4"] == (True, 0, True, None, None)
