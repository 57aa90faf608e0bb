"""Value-level behaviour of the column expressions (the cleaning rules)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside.functions import (
    NULL_TOKENS,
    calendar_date,
    contains_all,
    contains_none,
    day_name,
    day_number,
    hhmm_seconds,
    nullify_tokens,
    rain_label,
    round_half_up,
    to_double,
    to_whole_number,
    wall_clock_timestamp,
)
from curbside.sources.headers import normalize_name


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_null_tokens_become_null_but_lookalikes_stay(spark):
    got = one_column(spark, list(NULL_TOKENS) + ["none", "na", " NA"], nullify_tokens)
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == ["none", "na", " NA"]


def test_header_names_are_lowered_and_spaces_become_underscores():
    assert normalize_name("ISSUE DATE") == "issue_date"
    assert normalize_name("ObjectID") == "objectid"
    assert normalize_name(" Sea Level Pressure") == "_sea_level_pressure"


def test_ids_accept_decimal_and_exponent_text(spark):
    got = one_column(spark, ["12", "12.0", "1e3", " 12", "5000008766.0", "abc", "", None, "OBJ-1", "1e40"], to_whole_number)
    assert got == [12, 12, 1000, 12, 5000008766, None, None, None, None, None]


def test_numbers_accept_plain_decimals_only(spark):
    ok = one_column(spark, ["100", "-77.03", "1e2", " 5 ", ".5", "+3."], to_double)
    assert ok == [100.0, -77.03, 100.0, 5.0, 0.5, 3.0]
    junk = one_column(spark, ["$5", "1,000", "1d", "5f", "0x1p3", "inf", "NaN", "1e400", "-1e400", None], to_double)
    assert junk == [None] * 10


def test_timestamps_keep_the_wall_clock(spark):
    values = [
        "2024-03-10T02:00:00",        # inside a US daylight-saving gap; the test session runs in New York
        "2024/10/01 23:00:00-05",
        "2024-07-01 03:00:00",
        "2024/12/05 00:00:00+00",
        "07/03/2024",
        "2024-07-03",
        "2024/7/3 9:30",
        "2024-02-30",
        "junk",
        "2024-07/03",
        None,
    ]
    got = one_column(spark, values, wall_clock_timestamp)
    assert got == [
        dt.datetime(2024, 3, 10, 2, 0),
        dt.datetime(2024, 10, 1, 23, 0),
        dt.datetime(2024, 7, 1, 3, 0),
        dt.datetime(2024, 12, 5, 0, 0),
        dt.datetime(2024, 7, 3),
        dt.datetime(2024, 7, 3),
        dt.datetime(2024, 7, 3, 9, 30),
        None,
        None,
        None,
        None,
    ]


def test_dates_ignore_time_and_offset(spark):
    got = one_column(spark, ["2024/10/01 23:00:00-05", "04/27/2024", "UNKNOWN"], calendar_date)
    assert got == [dt.date(2024, 10, 1), dt.date(2024, 4, 27), None]


@pytest.mark.parametrize(
    "text, seconds",
    [
        ("0", 0), ("5", 300), ("930", 34200), ("0930", 34200), ("2359", 86340),
        (" 930", 34200), ("+930", 34200), ("12005", 43500),
        ("2400", None), ("1260", None), ("12345", None), ("930.0", None), ("9:30", None),
        ("-1", None), (None, None), ("1_00", None),
    ],
)
def test_hhmm_times(spark, text, seconds):
    assert one_column(spark, [text], hhmm_seconds) == [seconds]


def test_contains_tests_ignore_case_and_accents(spark):
    texts = ["SPEEDING IN WORK ZONE 15 MPH OVER", "speed 16-20 mph over", "SPËED 11 MPH", "SPEED UP TO TEN MPH OVER", "SPEED OVER 110 MPH", "RED LIGHT", None]
    keep_all = one_column(spark, texts, lambda c: contains_all(c, ("SPEED", "MPH")))
    keep_none = one_column(spark, texts, lambda c: contains_none(c, ("UP TO TEN MPH", "10 MPH")))
    assert keep_all == [True, True, True, True, True, False, False]
    assert keep_none == [True, True, True, False, False, True, False]


def test_rounding_is_half_away_from_zero_on_the_decimal_shown(spark):
    df = spark.createDataFrame([(0.125,), (2.5,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [0.13, 2.5, -2.5, None]
    got0 = [r[0] for r in df.select(round_half_up("x", 0)).collect()]
    assert got0 == [0.0, 3.0, -3.0, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 9, 29),), (dt.date(2024, 9, 30),), (None,)], "d date")
    rows = df.select(day_name("d"), day_number("d")).collect()
    assert [tuple(r) for r in rows] == [("Sunday", 1), ("Monday", 2), (None, None)]


def test_rain_label_treats_null_as_dry(spark):
    df = spark.createDataFrame([(0.5,), (0.0,), (None,)], "rain double")
    assert [r[0] for r in df.select(rain_label("rain")).collect()] == ["Rainy", "Non-Rainy", "Non-Rainy"]
