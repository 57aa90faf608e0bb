"""Ticket and weather loads: cleaning, validation before writing, ids, quarantine and merge."""

import datetime as dt

import pytest
from curbside.plans.pipelines import (
    clean_ticket_export,
    clean_weather_export,
    ticket_quarantine,
)
from tests.rawdata import (
    TICKET_HEADER,
    WEATHER_HEADER,
    listing,
    ticket_line,
    ticket_lines,
    weather_line,
    weather_lines,
)

VD, WD = "Violations Data", "Weather Data"


@pytest.fixture()
def ticket_files(spark):
    return listing(
        spark,
        [
            ("a.csv", VD, TICKET_HEADER),
            ("b.csv", VD, TICKET_HEADER.replace(",GIS_LAST_MOD_DTTM", "")),
            ("c.CSV", VD, TICKET_HEADER),
            ("sub/d.csv", VD, TICKET_HEADER),
        ],
    )


def test_ticket_cleaning_keeps_one_row_per_distinct_ticket(spark, ticket_files):
    lines = ticket_lines(
        spark,
        [
            ticket_line("a.csv", 2, objectid="5"),
            ticket_line("b.csv", 2, objectid="5.0"),               # same ticket exported again
            ticket_line("a.csv", 3, objectid="OBJ-1"),             # no numeric id
            ticket_line("a.csv", 4, objectid="6", extra=["x"]),    # wider than its header
            ticket_line("c.CSV", 2, objectid="7"),                 # file a load skips
            ticket_line("sub/d.csv", 2, objectid="8"),             # file in a sub-folder
            ticket_line("a.csv", 5, objectid="9", issue_time="2400", issue_date="2024-02-30", fine_amount="$5"),
        ],
    )
    got = {r.ticket_id: r for r in clean_ticket_export(lines, ticket_files).collect()}
    assert sorted(got) == [5, 9]
    assert got[9].issue_time is None and got[9].issue_date is None and got[9].fine_amount is None
    assert got[5].issue_time == 34200 and got[5].issue_date == dt.date(2024, 7, 3)


def test_ticket_load_needs_issue_time_in_every_header(spark):
    files = listing(spark, [("a.csv", VD, TICKET_HEADER.replace(",ISSUE_TIME", ""))])
    lines = ticket_lines(spark, [ticket_line("a.csv", 2)])
    with pytest.raises(ValueError, match="issue_time"):
        clean_ticket_export(lines, files).collect()


def test_quarantine_gives_each_set_aside_line_one_reason(spark, ticket_files):
    lines = ticket_lines(
        spark,
        [
            ticket_line("a.csv", 2, objectid="5"),
            ticket_line("b.csv", 2, objectid="5.0"),
            ticket_line("a.csv", 3, objectid="N/A"),
            ticket_line("a.csv", 4, objectid="6", extra=[""]),
            ticket_line("c.CSV", 2, objectid="7"),
        ],
    )
    got = sorted(tuple(r) for r in ticket_quarantine(lines, ticket_files).collect())
    assert got == [
        ("a.csv", 3, "bad_id"),
        ("a.csv", 4, "too_many_fields"),
        ("b.csv", 2, "duplicate"),
        ("c.CSV", 2, "skipped_file"),
    ]


@pytest.fixture()
def weather_files(spark):
    return listing(
        spark,
        [
            ("w1.csv", WD, WEATHER_HEADER),
            ("w2.csv", WD, WEATHER_HEADER.replace(",snow,", ",")),
            ("w3.csv", WD, WEATHER_HEADER.replace("sealevelpressure", "Sea Level Pressure")),
            ("w4.txt", WD, WEATHER_HEADER),
        ],
    )


def test_weather_cleaning_fills_and_deduplicates(spark, weather_files):
    lines = weather_lines(
        spark,
        [
            weather_line("w1.csv", 2, datetime="2024-07-01T00:00:00", snow="0"),
            weather_line("w2.csv", 2, datetime="2024-07-01 00:00:00", snow=None),   # NULL snow filled to 0: same row
            weather_line("w1.csv", 3, datetime="2024-07-01T01:00:00", temp="20"),
            weather_line("w1.csv", 4, datetime="2024-07-01T01:00:00", temp="21"),   # second reading, other value
            weather_line("w1.csv", 5, datetime="not recorded"),
            weather_line("w3.csv", 2, datetime="2024/07/01 05:00:00-05", sealevelpressure="1000"),
            weather_line("w4.txt", 2, datetime="2024-07-01T09:00:00"),
        ],
    )
    got = clean_weather_export(lines, weather_files).orderBy("date_time", "temperature").collect()
    assert [(r.date_time, r.temperature) for r in got] == [
        (dt.datetime(2024, 7, 1, 0), 20.5),
        (dt.datetime(2024, 7, 1, 1), 20.0),
        (dt.datetime(2024, 7, 1, 1), 21.0),
        (dt.datetime(2024, 7, 1, 5), 20.5),
    ]
    assert all(r.rain_type == "none" and r.station == "na" and r.snow == 0.0 for r in got)
    assert got[-1].pressure is None   # that file spells the column differently, so it has none


def test_weather_defaults_only_for_columns_some_file_has(spark):
    files = listing(spark, [("w2.csv", WD, WEATHER_HEADER.replace(",snow,", ","))])
    lines = weather_lines(spark, [weather_line("w2.csv", 2, snow=None)])
    (row,) = clean_weather_export(lines, files).collect()
    assert row.snow is None and row.snow_depth == 0.0 and row.rain == 0.0
