"""Builders for small raw-line inputs (all values invented for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curbside.schemas import TICKET_RAW_COLUMNS, WEATHER_RAW_COLUMNS

TICKET_HEADER = ",".join(c.upper() for c in TICKET_RAW_COLUMNS)
WEATHER_HEADER = ",".join(WEATHER_RAW_COLUMNS)


def ticket_line_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in TICKET_RAW_COLUMNS]
        + [
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("extra_fields", T.ArrayType(T.StringType())),
        ]
    )


def weather_line_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in WEATHER_RAW_COLUMNS]
        + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    )


def ticket_line(source_file: str, line_no: int, extra=None, **values) -> dict:
    base = {
        "objectid": str(line_no),
        "issue_date": "2024/07/03 00:00:00+00",
        "issue_time": "930",
        "accident_indicator": "N",
        "disposition_date": None,
        "issuing_agency_name": "NORTH PATROL DISTRICT",
        "violation_process_desc": "SPEED 11-15 MPH OVER THE LIMIT",
        "plate_state": "VA",
        "fine_amount": "100.00",
    }
    base.update(values)
    row = {c: base.get(c) for c in TICKET_RAW_COLUMNS}
    row.update(source_file=source_file, line_no=line_no, extra_fields=extra)
    return row


def weather_line(source_file: str, line_no: int, **values) -> dict:
    base = {"datetime": "2024-07-01T00:00:00", "temp": "20.5", "precip": "0", "snow": "0", "preciptype": None}
    base.update(values)
    row = {c: base.get(c) for c in WEATHER_RAW_COLUMNS}
    row.update(source_file=source_file, line_no=line_no)
    return row


def ticket_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, ticket_line_schema())


def weather_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, weather_line_schema())


def listing(spark: SparkSession, files: list[tuple[str, str, str]]) -> DataFrame:
    import datetime as dt

    stamped = [(n, f, h, dt.datetime(2024, 8, 1) + dt.timedelta(days=i)) for i, (n, f, h) in enumerate(files)]
    return spark.createDataFrame(stamped, "file_name string, folder string, header string, modified_at timestamp_ntz")
