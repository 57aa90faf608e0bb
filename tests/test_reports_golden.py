"""The reports and further analyses on a small hand-checked set of tickets and readings, row order included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside.plans import insights, reports

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def tickets(spark):
    rows = [
        (1, D(2024, 9, 30), 34200, "METRO", "SPEED 11-15 MPH OVER", True, 100.0),
        (2, D(2024, 9, 30), 35100, "METRO", "SPEED UP TO TEN MPH OVER", False, 50.0),
        (3, D(2024, 10, 1), 50400, "PARKS", "SPEED 16-20 MPH OVER", True, 150.0),
        (4, D(2024, 10, 7), 32700, "METRO", "SPEED 11-15 MPH OVER", True, None),
        (5, D(2024, 10, 7), None, "metro", "speed 11-15 mph over", False, 100.0),
        (6, D(2024, 10, 7), 51000, "METRO", "SPEED OVER 110 MPH", False, 500.0),
        (7, None, 300, None, None, False, 75.0),
    ]
    schema = (
        "ticket_id bigint, issue_date date, issue_time int, issuing_agency_name string, "
        "violation_desc string, accident boolean, fine_amount double"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        (1, T(2024, 9, 30, 8), 0.25),
        (2, T(2024, 9, 30, 9), 0.50),
        (3, T(2024, 9, 30, 10), 0.0),
        (4, T(2024, 10, 1, 14), None),
        (5, T(2024, 10, 1, 15), 0.0),
        (6, T(2024, 11, 1, 0), None),
    ]
    return spark.createDataFrame(rows, "record_id bigint, date_time timestamp_ntz, rain double")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_tickets_by_agency(tickets):
    assert rows(reports.monthly_tickets_by_agency(tickets)) == [
        (None, None, None, 1), (2024, 9, "METRO", 2), (2024, 10, "METRO", 3), (2024, 10, "PARKS", 1)
    ]


def test_agency_tickets_since(tickets):
    assert rows(reports.agency_tickets_since(tickets)) == [("METRO", 3), ("PARKS", 1)]


def test_avg_tickets_by_weekday(tickets):
    assert rows(reports.avg_tickets_by_weekday(tickets)) == [(None, 1, None), ("Monday", 3, 2), ("Tuesday", 1, 3)]


def test_tickets_by_hour(tickets):
    assert rows(reports.tickets_by_hour(tickets)) == [(0, 1), (9, 3), (14, 2)]


def test_tickets_during_rain(tickets, readings):
    assert rows(reports.tickets_during_rain(tickets, readings)) == [(4,)]


def test_tickets_during_rain_is_zero_without_pairs(tickets, readings):
    dry = readings.where("rain is null or rain <= 0")
    assert rows(reports.tickets_during_rain(tickets, dry)) == [(0,)]


def test_monthly_precipitation(readings):
    assert rows(reports.monthly_precipitation(readings)) == [(2024, 9, 0.75), (2024, 10, 0.0), (2024, 11, None)]


def test_accidents_by_weather(tickets, readings):
    assert rows(reports.accidents_by_weather(tickets, readings)) == [("Non-Rainy", 3), ("Rainy", 2)]


def test_monthly_speeding_fines(tickets):
    assert rows(reports.monthly_speeding_fines(tickets)) == [
        (2024, 9, 100.0, "SPEED 11-15 MPH OVER"),
        (2024, 10, 250.0, "SPEED 11-15 MPH OVER; SPEED 16-20 MPH OVER"),
    ]


def test_accented_spelling_joins_its_group(spark, tickets):
    extra = spark.createDataFrame(
        [(8, D(2024, 10, 2), 100, "MÉTRO", "RED LIGHT", False, 50.0)], tickets.schema
    )
    got = rows(reports.agency_tickets_since(tickets.unionByName(extra)))
    assert got == [("METRO", 4), ("PARKS", 1)]


def unordered(df):
    return sorted(rows(df), key=str)


@pytest.fixture(scope="module")
def sited(tickets):
    """Tickets 1 to 3 are from site A, the others have no location."""
    return tickets.withColumn("location", F.when(F.col("ticket_id") <= 3, "A"))


def test_mean_tickets_by_hour(tickets):
    assert rows(insights.mean_tickets_by_hour(tickets)) == [(9, 3, 1.0), (14, 2, 2 / 3)]
    assert rows(insights.mean_tickets_by_hour(tickets.limit(0))) == []


def test_tickets_in_rainy_hour(tickets, readings):
    assert rows(insights.tickets_in_rainy_hour(tickets, readings)) == [(2,)]


def test_wet_dry_daily_accident_share(tickets, readings):
    assert rows(insights.wet_dry_daily_accident_share(tickets, readings)) == [
        ("dry", 1, 1, 1, 1.0, 1.0), ("wet", 1, 2, 1, 2.0, 0.5)
    ]


def test_fines_by_agency_and_violation(tickets):
    coded = tickets.selectExpr(
        "ticket_id % 2 as issuing_agency_code", "cast(null as string) as violation_code", "fine_amount", "fine_amount / 2 as total_paid"
    )
    assert unordered(insights.fines_by_agency_and_violation(coded)) == [
        (0, None, 3, 550.0, 275.0, 550 / 975), (1, None, 4, 425.0, 212.5, 425 / 975)
    ]


def test_hot_site_report(sited):
    assert unordered(insights.hot_site_report(sited)) == [
        ("A", 2024, 10, 1, 1, 150.0), ("A", 2024, 9, 2, 1, 150.0), (None, 2024, 10, 3, 1, 600.0), (None, None, None, 1, 0, 75.0)
    ]


def test_site_hour_profile(sited):
    assert unordered(insights.site_hour_profile(sited)) == [
        ("A", 14, 1, 1), ("A", 9, 2, 1), (None, 0, 1, 0), (None, 14, 1, 0), (None, 9, 1, 1)
    ]


@pytest.mark.parametrize(
    "times, gaps",
    [
        ([(0, 0), (1, 0), (2, 0)], []),  # the hour that New York's clocks skip is an hour like others
        ([(0, 0), (2, 0), (2, 30)], [(T(2024, 3, 10, 1), 0), (T(2024, 3, 10, 2), 2)]),
        ([], []),
    ],
)
def test_weather_gap_hours(spark, times, gaps):
    found = spark.createDataFrame([(T(2024, 3, 10, h, m),) for h, m in times], "date_time timestamp_ntz")
    assert unordered(insights.weather_gap_hours(spark, found)) == gaps


def test_disposition_lag(tickets):
    disposed = tickets.withColumns(
        {
            "disposition_type": F.when(F.col("ticket_id") <= 2, "PAID"),
            "disposition_date": F.expr("case ticket_id when 1 then date'2024-10-02' when 2 then date'2024-09-29' end"),
        }
    )
    assert unordered(insights.disposition_lag(disposed)) == [
        ("PAID", 2024, 9, 2, 2, 0.5, 2, 1), (None, 2024, 10, 4, 0, None, None, 0), (None, None, None, 1, 0, None, None, 0)
    ]


def test_daily_weather_summary(readings):
    warmer = readings.withColumn("temperature", F.col("record_id").cast("double"))
    assert unordered(insights.daily_weather_summary(warmer)) == [
        (D(2024, 10, 1), 2, 0, 0.0, 4.0, 5.0), (D(2024, 11, 1), 1, 0, None, 6.0, 6.0), (D(2024, 9, 30), 3, 2, 0.75, 1.0, 3.0)
    ]


def test_agency_speeding_revenue(tickets):
    paid = tickets.withColumn("total_paid", F.col("fine_amount") / 2)
    assert unordered(insights.agency_speeding_revenue(paid)) == [
        (2024, 10, "METRO", 2, 100.0, 50.0), (2024, 10, "PARKS", 1, 150.0, 75.0), (2024, 9, "METRO", 1, 100.0, 50.0)
    ]


def test_late_ticket_arrivals(spark):
    lines = [("a", D(2024, 10, 1)), ("a", D(2024, 10, 7)), ("a", D(2024, 9, 30)), ("b", D(2024, 9, 30)), ("b", D(2024, 10, 1)), ("c", None)]
    assert unordered(insights.late_ticket_arrivals(spark.createDataFrame(lines, "source_file string, issue_date date"))) == [
        ("a", D(2024, 10, 1), 3, 1, D(2024, 9, 30)), ("b", D(2024, 10, 1), 2, 1, D(2024, 9, 30)), ("c", None, 1, 0, None)
    ]
