"""Test edge cases of column expressions."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

import pytest

from meterhouse.functions import clock, keys, numbers
from meterhouse.functions.bands import Band, band_order
from meterhouse.settings import DEFAULTS
from meterhouse.sources.inline import create_inline_table


def evaluate(spark, expression, values, data_type):
    df = create_inline_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_recorded_values_round_half_up_without_negative_zero(spark):
    cases = {
        1.005: "1.01",
        -2.675: "-2.68",
        1.00499999: "1.00",
        0.125: "0.13",
        -0.0: "0.00",
        -0.004: "0.00",
    }
    cases |= {
        0.5: "0.50",
        1e7: "10000000.00",
        1e15: "1000000000000000.00",
        1e40: "1" + "0" * 40 + ".00",
    }
    assert evaluate(
        spark, numbers.format_two_decimals("x"), [*cases, None], "double"
    ) == [*cases.values(), None]
    rounded = evaluate(spark, numbers.round_two_decimals("x"), cases, "double")
    assert list(map(repr, rounded)) == [repr(float(text)) for text in cases.values()]


def test_round_to_cents_matches_decimal_rounding(spark):
    amounts = [0.1 + 0.2, 1.0 + 0.005, -(1.0 + 0.005), 0.004, None]
    assert evaluate(spark, numbers.round_to_cents("x"), amounts, "double") == [
        0.3,
        1.01,
        -1.01,
        0.0,
        None,
    ]


def test_fares_and_refunds_sum_to_exactly_zero(spark):
    assert evaluate(spark, numbers.total("x"), [12.1, 7.3, -12.1, -7.3], "double") == [
        0.0
    ]


def test_sum_hours_avoids_floating_point_error(spark):
    assert evaluate(spark, numbers.sum_hours("x"), [0.1] * 400, "double") == [40.0]


def test_epoch_seconds_are_floored_even_before_1970(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(1970, 1, 1, 0, 0, 0, 900_000),
    ]
    assert evaluate(spark, clock.to_epoch_seconds("x"), times, "timestamp_ntz") == [
        -1,
        0,
    ]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    gap_times = [datetime(2024, 3, 10, 2, 30, 0, 250_000)]
    assert evaluate(spark, clock.second_text("x"), gap_times, "timestamp_ntz") == [
        "2024-03-10 02:30:00"
    ]
    assert evaluate(
        spark, clock.format_timestamp_micros("x"), gap_times, "timestamp_ntz"
    ) == ["2024-03-10 02:30:00.250000"]
    assert evaluate(spark, clock.hour_start("x"), gap_times, "timestamp_ntz") == [
        datetime(2024, 3, 10, 2)
    ]


def test_date_range_includes_start_and_excludes_end(spark):
    times = [
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2024, 7, 1),
    ]
    assert evaluate(spark, DEFAULTS.window.holds_time("x"), times, "timestamp_ntz") == [
        False,
        True,
        False,
    ]
    with pytest.raises(ValueError):
        clock.DateRange(date(2024, 7, 1), date(2024, 7, 1))


def test_surrogate_key_preserves_null_position(spark):
    df = create_inline_table(spark, [(None, 1), (1, None)], "a bigint, b bigint")
    digests = [row[0] for row in df.select(keys.surrogate_key("a", "b")).collect()]
    assert digests == [hashlib.md5(text).hexdigest() for text in (b"|1", b"1|")]


def test_ids_are_padded_but_not_truncated(spark):
    assert evaluate(
        spark, keys.format_padded_id("SH-", "x", 3), [7, 12345], "bigint"
    ) == ["SH-007", "SH-12345"]


def test_bands_include_lower_bound_and_exclude_upper_bound(spark):
    miles = [-0.01, 0.0, 2.99, 3.0, 9999.0, None]
    assert evaluate(
        spark, band_order("x", DEFAULTS.bands.distance), miles, "double"
    ) == [None, 1, 2, 3, None, None]


def test_value_between_bands_returns_null(spark):
    bands = [Band(2, "far", 5.0, 9.0), Band(1, "near", 0.0, 1.0)]
    assert evaluate(spark, band_order("x", bands), [0.5, 1.0, 4.9, 5.0], "double") == [
        1,
        None,
        None,
        2,
    ]
