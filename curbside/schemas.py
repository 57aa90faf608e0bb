"""Declared layouts of the two stored tables and of the raw exports they are loaded from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    """One stored column: where it comes from, its Spark type and, for text, its declared length."""

    name: str
    raw_name: str | None
    data_type: T.DataType
    max_length: int | None = None

    @property
    def ddl_type(self) -> str:
        if self.max_length is not None:
            return f"VARCHAR({self.max_length})"
        return self.data_type.simpleString().upper()


_S, _D, _DT, _I, _L, _B, _TS = (
    T.StringType(),
    T.DoubleType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
    T.TimestampNTZType(),
)

# The stored ticket table, in declared order: stored name, raw export name, type, text length.
TICKET_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("ticket_id", "objectid", _L),
    ColumnSpec("location", "location", _S, 255),
    ColumnSpec("xcoord", "xcoord", _S, 50),
    ColumnSpec("ycoord", "ycoord", _S, 50),
    ColumnSpec("issue_date", "issue_date", _DT),
    ColumnSpec("issue_time", "issue_time", _I),
    ColumnSpec("issuing_agency_code", "issuing_agency_code", _S, 20),
    ColumnSpec("issuing_agency_name", "issuing_agency_name", _S, 150),
    ColumnSpec("issuing_agency_short", "issuing_agency_short", _S, 40),
    ColumnSpec("violation_code", "violation_code", _S, 20),
    ColumnSpec("violation_desc", "violation_process_desc", _S, 300),
    ColumnSpec("plate_state", "plate_state", _S, 10),
    ColumnSpec("accident", "accident_indicator", _B),
    ColumnSpec("disposition_code", "disposition_code", _S, 20),
    ColumnSpec("disposition_type", "disposition_type", _S, 50),
    ColumnSpec("disposition_date", "disposition_date", _DT),
    ColumnSpec("fine_amount", "fine_amount", _D),
    ColumnSpec("total_paid", "total_paid", _D),
    ColumnSpec("penalty_1", "penalty_1", _D),
    ColumnSpec("penalty_2", "penalty_2", _D),
    ColumnSpec("penalty_3", "penalty_3", _D),
    ColumnSpec("penalty_4", "penalty_4", _D),
    ColumnSpec("penalty_5", "penalty_5", _D),
    ColumnSpec("rp_mult_owner_no", "rp_mult_owner_no", _S, 50),
    ColumnSpec("body_style", "body_style", _S, 50),
    ColumnSpec("latitude", "latitude", _D),
    ColumnSpec("longitude", "longitude", _D),
    ColumnSpec("mar_id", "mar_id", _S, 50),
    ColumnSpec("last_modified", "gis_last_mod_dttm", _TS),
)

# The stored weather table, in declared order. record_id is assigned on load and has no raw column.
WEATHER_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("record_id", None, _L),
    ColumnSpec("date_time", "datetime", _TS),
    ColumnSpec("temperature", "temp", _D),
    ColumnSpec("feels", "feelslike", _D),
    ColumnSpec("dew_point", "dew", _D),
    ColumnSpec("humidity", "humidity", _D),
    ColumnSpec("rain", "precip", _D),
    ColumnSpec("rain_prob", "precipprob", _D),
    ColumnSpec("rain_type", "preciptype", _S, 40),
    ColumnSpec("snow", "snow", _D),
    ColumnSpec("snow_depth", "snowdepth", _D),
    ColumnSpec("winds", "windgust", _D),
    ColumnSpec("wind_speed", "windspeed", _D),
    ColumnSpec("wind_direction", "winddir", _D),
    ColumnSpec("pressure", "sealevelpressure", _D),
    ColumnSpec("clouds", "cloudcover", _D),
    ColumnSpec("visibility", "visibility", _D),
    ColumnSpec("sunlight", "solarradiation", _D),
    ColumnSpec("solar_energy", "solarenergy", _D),
    ColumnSpec("uv", "uvindex", _D),
    ColumnSpec("risk", "severerisk", _D),
    ColumnSpec("condition", "conditions", _S, 200),
    ColumnSpec("icon", "icon", _S, 80),
    ColumnSpec("station", "stations", _S, 150),
)

# Renames applied to raw ticket columns; every other kept column keeps its raw name.
TICKET_RENAMES: dict[str, str] = {
    "objectid": "ticket_id",
    "violation_process_desc": "violation_desc",
    "accident_indicator": "accident",
    "gis_last_mod_dttm": "last_modified",
}

# Raw weather names mapped to stored names (four map a name to itself).
WEATHER_RENAMES: dict[str, str] = {c.raw_name: c.name for c in WEATHER_COLUMNS if c.raw_name}

# Defaults filled into missing weather values after cleaning; rain is deliberately absent.
WEATHER_DEFAULTS: dict[str, object] = {
    "rain_type": "none",
    "risk": 0.0,
    "snow": 0.0,
    "snow_depth": 0.0,
    "station": "na",
}

# Raw ticket columns parsed as numbers; the rest of the text columns stay text.
TICKET_NUMERIC_RAW = (
    "fine_amount",
    "total_paid",
    "penalty_1",
    "penalty_2",
    "penalty_3",
    "penalty_4",
    "penalty_5",
    "latitude",
    "longitude",
)

# Raw weather columns that stay text; all other weather measures are numbers.
WEATHER_TEXT_RAW = ("name", "datetime", "preciptype", "conditions", "icon", "stations")

# Every column of the raw weather export, in the export's usual order.
WEATHER_RAW_COLUMNS = (
    "name", "datetime", "temp", "feelslike", "dew", "humidity", "precip", "precipprob",
    "preciptype", "snow", "snowdepth", "windgust", "windspeed", "winddir", "sealevelpressure",
    "cloudcover", "visibility", "solarradiation", "solarenergy", "uvindex", "severerisk",
    "conditions", "icon", "stations",
)

# Every column of the raw ticket export, in the export's usual order (ward is not stored).
TICKET_RAW_COLUMNS = tuple(c.raw_name for c in TICKET_COLUMNS) + ("ward",)

# Folder names used for the two kinds of input files.
TICKET_FOLDER = "Violations Data"
WEATHER_FOLDER = "Weather Data"

# Line bookkeeping columns carried by raw line tables.
LINE_COLUMNS = ("source_file", "line_no")


def ticket_struct() -> T.StructType:
    return T.StructType([T.StructField(c.name, c.data_type, True) for c in TICKET_COLUMNS])


def weather_struct() -> T.StructType:
    return T.StructType([T.StructField(c.name, c.data_type, True) for c in WEATHER_COLUMNS])


def ticket_names() -> list[str]:
    return [c.name for c in TICKET_COLUMNS]


def weather_names(with_id: bool = True) -> list[str]:
    return [c.name for c in WEATHER_COLUMNS if with_id or c.name != "record_id"]
