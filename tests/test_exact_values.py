"""Values that a narrower number type would round, refuse or lose, and text that must stay as it is."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.functions.numbers import round_half_up, rounded_sum, to_whole_number
from curbside.operators.grouping import sum_by_keys
from curbside.plans.insights import weather_gap_hours
from curbside.sources.csv_folder import read_csv_lines


def test_sums_keep_very_large_and_very_small_values(spark):
    rows = [("a", 1e12), ("a", 1e13)] + [("b", 4e-7)] * 1000 + [("c", None)]
    sums = dict(sum_by_keys(spark.createDataFrame(rows, "k string, v double"), ["k"], {"s": "v"}).collect())
    assert sums["a"] == 1.1e13 and sums["b"] == pytest.approx(4e-4) and sums["c"] is None


def test_rounding_happens_once(spark):
    values = spark.createDataFrame([(0.125,), (1.005,), (0.1249999999,), (-2.5,)], "v double")
    assert [r[0] for r in values.select(round_half_up("v", 2)).collect()] == [0.13, 1.01, 0.12, -2.5]
    sums = spark.createDataFrame([(0.0604,), (0.0645999999,), (None,)], "v double").agg(rounded_sum("v", 2))
    assert sums.first()[0] == 0.12
    assert spark.createDataFrame([(1e25,), (1.0,)], "v double").agg(rounded_sum("v", 2)).first()[0] == 1e25


def test_ids_are_rounded_from_the_written_number(spark):
    text = spark.createDataFrame([("7.49999999",), ("7.5",), ("9223372036854775807",)], "v string")
    assert [r[0] for r in text.select(to_whole_number("v")).collect()] == [7, 8, 9223372036854775807]


def test_no_gap_where_the_clock_skips_an_hour(spark):
    # The session's time zone, New York, has no 02:00 on this day; readings keep the wall clock.
    hours = [(dt.datetime(2024, 3, 10, h),) for h in (0, 1, 2)]
    assert weather_gap_hours(spark, spark.createDataFrame(hours, "date_time timestamp_ntz")).count() == 0


@pytest.mark.parametrize("job, column", [("csv_skip_bad_lines", "objectid"), ("union_by_name", "temp")])
def test_scans_leave_missing_value_tokens_as_text(spark, data_root, job, column):
    found = getattr(jobs, job)(spark, str(data_root / "sf0.01"))
    assert found.where(F.col(column).isin("N/A", "NaN", "NULL", "NA")).count() > 0


def test_csv_folder_keeps_every_extra_field_and_sees_through_stray_quotes(spark, scratch):
    # Made up: measures in inches carry a quote that opens no field.
    wide = ",".join(["4"] + [f"x{i}" for i in range(100)])
    (scratch / "a.csv").write_text(f'a,b,c\n1,"x, y",z\n2,5" pipe,6" pipe,EXTRA\n{wide}\n')
    lines, _ = read_csv_lines(spark, str(scratch), ["a", "b", "c"])
    extra = {r.a: r.extra_fields for r in lines.collect()}
    assert extra["1"] is None and extra["2"] == ["EXTRA"] and len(extra["4"]) == 98


def test_missing_csv_folder_is_an_error_and_an_empty_one_is_not(spark, scratch):
    assert read_csv_lines(spark, str(scratch), ["a"])[0].count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv_lines(spark, str(scratch / "missing"), ["a"])
