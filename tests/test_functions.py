"""Tests for column expressions and settings validation."""

import math
import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from decoytrail import AuditSettings
from decoytrail.frames import create_local_df
from decoytrail.functions.features import round_half_up
from decoytrail.functions.text import format_double
from decoytrail.functions.times import utc_date, truncate_to_utc_hour
from tests.support import make_timestamp


def evaluate_column(spark, column, values, data_type):
    return (
        create_local_df(spark, zip(values), f"x {data_type}")
        .select(column)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_round_half_up_rounds_ties_up_and_returns_null_out_of_range(spark):
    cases = {
        2.5: 3,
        -2.5: -2,
        0.49999999999999994: 0,
        -0.5: 0,
        -1e-20: 0,
        3e9: 3_000_000_000,
        -(2.0**63): -(2**63),
    }
    cases |= dict.fromkeys([2.0**63, math.nan, math.inf, -math.inf])
    assert evaluate_column(spark, round_half_up("x"), cases, "DOUBLE") == list(
        cases.values()
    )


def test_format_double_uses_scientific_notation_for_large_and_small_values(spark):
    cases = {
        8.0: "8.0",
        0.001: "0.001",
        2.5e-4: "2.5E-4",
        9999999.5: "9999999.5",
        1e7: "1.0E7",
        2e23: "2.0E23",
    }
    cases |= {-0.0: "-0.0", math.nan: "NaN", -math.inf: "-Infinity", None: None}
    assert evaluate_column(spark, format_double(F.col("x")), cases, "DOUBLE") == list(
        cases.values()
    )


def test_format_double_uses_shortest_round_trip_representation(spark):
    random_doubles = struct.unpack("2000d", random.Random(1).randbytes(16000))
    values = [value for value in random_doubles if math.isfinite(value)] + [
        2.0**power for power in range(-80, 80)
    ]
    formatted = evaluate_column(spark, format_double(F.col("x")), values, "DOUBLE")
    assert list(map(Decimal, formatted)) == [Decimal(repr(value)) for value in values]


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [
        make_timestamp(24, -1),
        make_timestamp(24),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    expected_dates = [date(2025, 3, 3), date(2025, 3, 4), date(1969, 12, 31)]
    assert (
        evaluate_column(spark, utc_date("x"), timestamps, "TIMESTAMP") == expected_dates
    )
    assert evaluate_column(
        spark, truncate_to_utc_hour("x"), timestamps, "TIMESTAMP"
    ) == [make_timestamp(23), make_timestamp(24), timestamps[2].replace(minute=0)]


@pytest.mark.parametrize(
    "wrong",
    [
        {"max_walk_length": 0},
        {"coverage": 1.1},
        {"threshold": 1},
        {"threshold": -0.1},
        {"report_name": "../x"},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        AuditSettings(**wrong)
