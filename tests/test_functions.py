"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, transform

from swipelens.functions.distributions import chi_square_tail, normal_two_sided_tail
from swipelens.functions.geo import haversine_km, grid_cell
from swipelens.functions.json_text import with_exact_numbers
from swipelens.functions.numbers import band, parse_double, parse_whole, percentage
from swipelens.functions.risk import display_status, risk_level
from swipelens.functions.text import (
    csv_fields,
    csv_value,
    currency,
    percent,
    quotes_are_closed,
)
from swipelens.functions.times import (
    MICROS_PER_HOUR,
    completed_years,
    epoch_micros,
    from_epoch_micros,
    parse_date,
    zone_offset_micros,
)
from tests.support import create_inferred_df


def assert_function_outputs(spark, column_fn, expected):
    input_df = create_inferred_df(spark, [{"x": value} for value in expected])
    assert dict(input_df.select("x", column_fn(col("x"))).collect()) == expected


def test_parse_double_accepts_only_finite_decimals(spark):
    invalid = (
        "",
        "N/A",
        "$41.20",
        "NaN",
        "Infinity",
        "1e400",
        "1d",
        "0x10",
        "1,5",
        "1\n",
        "\u0663",
        None,
    )
    assert_function_outputs(
        spark,
        parse_double,
        {" -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0} | dict.fromkeys(invalid),
    )


def test_integer_parsing_preserves_precision(spark):
    max_bigint = 2**63 - 1
    valid = {
        "1.0": 1,
        "1e3": 1000,
        "-0.0": 0,
        " 12 ": 12,
        f"{max_bigint}.0": max_bigint,
    }
    invalid = ("1.5", f"{max_bigint + 1}", "1e-30", "1e999999999", "one")
    assert_function_outputs(
        spark, lambda text: parse_whole(text, "bigint"), valid | dict.fromkeys(invalid)
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = ("2023-02-29", "0000-00-00", "1999-1-1", " 1999-01-01", "1999-01-01T00")
    assert_function_outputs(
        spark, parse_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_timestamps_round_trip_through_epoch_micros(spark):
    timestamps = (
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime.max,
    )
    assert_function_outputs(
        spark,
        lambda ts: from_epoch_micros(epoch_micros(ts)),
        {ts: ts for ts in timestamps},
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    ages = {date(2025, 2, 28): 24, date(2025, 3, 1): 25, date(2024, 2, 29): 24}
    assert_function_outputs(
        spark,
        lambda as_of: completed_years(lit("2000-02-29").cast("date"), as_of),
        ages,
    )


def test_band_upper_bounds_are_inclusive(spark):
    labels = {
        0.0: None,
        1e-9: "near",
        10.0: "near",
        10.01: "far",
        50.0: "far",
        51.0: None,
    }
    assert_function_outputs(spark, lambda km: band(km, {"near": 10, "far": 50}), labels)


def test_percentage_rounds_half_up(spark):
    assert_function_outputs(
        spark,
        lambda n: percentage(n, lit(20_000)).cast("double"),
        {201: 1.01, 1: 0.01, 0: 0.0},
    )


def test_risk_labels(spark):
    assert_function_outputs(
        spark, risk_level, {0.2999: "LOW", 0.3: "MEDIUM", 0.7: "HIGH", None: None}
    )
    assert_function_outputs(
        spark, display_status, {0.3: "NORM", 0.31: "SUSP", 0.5: "SUSP", 0.51: "FRAUD"}
    )


def test_haversine_distance_along_equator(spark):
    zero = lit(0.0)
    half_circumference = pytest.approx(math.pi * 6371)
    assert_function_outputs(
        spark,
        lambda lon: haversine_km(zero, zero, zero, lon),
        {0.0: 0.0, 180.0: half_circumference, None: None},
    )


def test_grid_cell_ids(spark):
    cells = {
        0.25: "0.2_0.2",
        0.35: "0.4_0.4",
        -0.04: "0.0_0.0",
        1e7: "10000000.0_10000000.0",
    }
    assert_function_outputs(spark, lambda degrees: grid_cell(degrees, degrees), cells)


def test_currency_and_percent_formatting(spark):
    assert_function_outputs(spark, currency, {12345.6: "$12,345.60", 0.0: "$0.00"})
    assert_function_outputs(spark, percent, {0.035: "3.50%"})


def test_csv_fields(spark):
    long_text = 'a "b", ' * 5000
    lines = {
        'a,"b,c","d ""e""",,"", f ': ["a", "b,c", 'd "e"', None, None, " f "],
        '5" disk,x': ['5" disk', "x"],
        '"' + long_text.replace('"', '""') + '",': [long_text, None],
    }
    assert_function_outputs(
        spark, lambda line: transform(csv_fields(line), csv_value), lines
    )
    assert_function_outputs(
        spark,
        quotes_are_closed,
        {'a,"b': False, 'a,"b""': False} | dict.fromkeys(lines, True),
    )


def test_json_numbers_are_canonicalized(spark):
    expected = {
        '{"a":100.0,"b":"1.0E2,"}': '{"a":[0,"1e3"],"b":"1.0E2,"}',
        "[1.0E-7,-1.25E10]": '[[0,"1e-6"],[0,"-125e11"]]',
        '{"a":1.23456789125E8,"b":10.05}': '{"a":[0,"123456789125e9"],"b":[0,"1005e2"]}',
    }
    assert_function_outputs(spark, with_exact_numbers, expected)


def test_normal_tail(spark):
    z_scores = (0.0, 0.01, 1.0, 1.96, 5.0, 9.0, 400.0)
    p_values = {
        z: pytest.approx(math.erfc(z / math.sqrt(2)), abs=1e-9) for z in z_scores
    }
    assert_function_outputs(spark, normal_two_sided_tail, p_values | {None: None})


@pytest.mark.parametrize("freedom", [2, 10, 70, 20_000])
def test_chi_square_tail_matches_poisson_sum(spark, freedom):
    def compute_p_value(statistic):
        x = statistic / 2
        return sum(
            math.exp(k * math.log(x) - x - math.lgamma(k + 1))
            for k in range(freedom // 2)
        )

    statistics = [freedom * factor for factor in (0.01, 0.9, 1.0, 1.02, 3.0, 1000.0)]
    p_values = {
        statistic: pytest.approx(compute_p_value(statistic), abs=1e-9)
        for statistic in statistics
    }
    assert_function_outputs(
        spark, lambda statistic: chi_square_tail(statistic, lit(freedom)), p_values
    )


def test_missing_or_invalid_zone_offset_defaults_to_utc(spark):
    hours = {
        "+05:30": 5.5,
        "-08:00": -8,
        "+00:00": 0,
        "Z": 0,
        "": 0,
        "+01:99": 0,
        "+1": 0,
    }
    offsets = {
        f"2025-01-01T10:00:00{zone}": n * MICROS_PER_HOUR for zone, n in hours.items()
    }
    assert_function_outputs(spark, zone_offset_micros, offsets | {"": 0, None: 0})
