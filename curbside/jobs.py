"""Entry points: one function per job, each taking (spark, folder).

`folder` holds the tables as `<name>.parquet`: the stored tables `violations` and
`weather_readings`, the raw exports `ticket_rows` and `weather_rows` (one row per data line of an
input file), and the file listing `source_files`. Every function returns a DataFrame; jobs that
write (loads, merges, report suites) write under the session's shared folder
(`spark.checkpoint.dir`) and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.numbers import round_half_up
from curbside.functions.temporal import (
    day_name as _day_name,
    day_number,
    hour_of_seconds,
    wall_clock_timestamp,
)
from curbside.functions.text import contains_all, contains_none
from curbside.functions.tokens import nullify_tokens
from curbside.functions.weather import is_rainy, rain_label as _rain_label
from curbside.operators import grouping
from curbside.operators.cleaning import clean_flags as _clean_flags
from curbside.operators.cleaning import clean_hhmm_times as _clean_hhmm_times
from curbside.operators.cleaning import coerce_numeric as _coerce_numeric
from curbside.operators.cleaning import coerce_timestamps as _coerce_timestamps
from curbside.operators.cleaning import distinct_rows as _distinct
from curbside.operators.cleaning import drop_invalid_keys as _drop_invalid_keys
from curbside.operators.cleaning import drop_null_rows as _drop_null_rows
from curbside.operators.cleaning import fill_defaults as _fill_defaults
from curbside.operators.cleaning import clean_ticket_lines, nullify_text_columns, parse_weather_measures
from curbside.operators.joins import join_on_date as _join_on_date
from curbside.operators.shaping import rename_columns as _rename, select_existing as _select_existing
from curbside.plans import fines, insights, merge, reports, safety, tracing
from curbside.plans.merge import write_merged_version
from curbside.plans.pipelines import (
    clean_ticket_export,
    clean_weather_before_dedup,
    clean_weather_export,
    fitting_lines,
    ticket_lines_read,
    ticket_quarantine as _quarantine,
    weather_lines_read,
)
from curbside.plans.suite import run_report_suite
from curbside.schemas import (
    TICKET_COLUMNS,
    TICKET_FOLDER,
    TICKET_RAW_COLUMNS,
    TICKET_RENAMES,
    WEATHER_COLUMNS,
    WEATHER_FOLDER,
    WEATHER_RAW_COLUMNS,
    weather_names,
)
from curbside.sinks.storage import new_folder, remove_folder, stage, stage_observed
from curbside.sinks.tables import (
    TICKET_TABLE,
    WEATHER_TABLE,
    append_tickets,
    conform_schema as _conform,
    create_tables,
    declared_fit,
    key_conflicts,
    length_violations,
    longest_values,
    raise_on_long_text,
)
from curbside.sources.files import chosen_files
from curbside.sources.headers import assert_no_collisions, columns_present, header_columns
from curbside.sources.raw_lines import read_table


def _violations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "violations")


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_readings")


def _ticket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticket_rows")


def _weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_rows")


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_files")


def _line_keys() -> list[str]:
    return ["source_file", "line_no"]


def new_database(spark: SparkSession, label: str) -> str:
    """Create a run-unique database under the shared folder with both typed tables."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    create_tables(spark, name, new_folder(spark, name))
    return name


# ----- the eight reports -----------------------------------------------------------------


def monthly_tickets_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per calendar month and agency name group (case and accents ignored)."""
    return reports.monthly_tickets_by_agency(_violations(spark, folder))


def agency_tickets_since(spark: SparkSession, folder: str, cutoff: str = reports.RECENT_CUTOFF) -> DataFrame:
    """Tickets per agency name group issued on or after `cutoff`, busiest first."""
    return reports.agency_tickets_since(_violations(spark, folder), cutoff)


def avg_tickets_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean tickets per issue day for each weekday; NULL dates form one row."""
    return reports.avg_tickets_by_weekday(_violations(spark, folder))


def tickets_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Total tickets per hour of day (under the per-hour average column name)."""
    return reports.tickets_by_hour(_violations(spark, folder))


def tickets_during_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Number of (ticket, rainy reading on its issue date) pairs."""
    return reports.tickets_during_rain(_violations(spark, folder), _readings(spark, folder))


def monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Rain per calendar month, rounded half up to 2 places."""
    return reports.monthly_precipitation(_readings(spark, folder))


def accidents_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """(Accident ticket, same-day reading) pairs per rain label."""
    return reports.accidents_by_weather(_violations(spark, folder), _readings(spark, folder))


def monthly_speeding_fines(spark: SparkSession, folder: str) -> DataFrame:
    """Fines per month for speeding above ten mph over, with the descriptions involved."""
    return reports.monthly_speeding_fines(_violations(spark, folder))


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and save the eight reports under a new folder; one row per saved report."""
    return run_report_suite(spark, _violations(spark, folder), _readings(spark, folder), new_folder(spark, "reports"))


# ----- analyses beyond the reports -------------------------------------------------------


def mean_tickets_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """True mean tickets per observed day for each hour of day."""
    return insights.mean_tickets_by_hour(_violations(spark, folder))


def tickets_in_rainy_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets issued in an hour with a rainy reading, each counted once."""
    return insights.tickets_in_rainy_hour(_violations(spark, folder), _readings(spark, folder))


def wet_dry_daily_accident_share(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per day and accident share on wet days against dry days."""
    return insights.wet_dry_daily_accident_share(_violations(spark, folder), _readings(spark, folder))


def fines_by_agency_and_violation(spark: SparkSession, folder: str) -> DataFrame:
    """Fines issued and paid per agency and violation code, with each pair's share."""
    return insights.fines_by_agency_and_violation(_violations(spark, folder))


def hot_site_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, accidents and fines per location and month."""
    return insights.hot_site_report(_violations(spark, folder))


def weather_gap_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the weather span with no reading or with more than one."""
    return insights.weather_gap_hours(spark, _readings(spark, folder))


def disposition_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from issue to disposition per disposition type and issue month."""
    return insights.disposition_lag(_violations(spark, folder))


def daily_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, wet readings, total rain and temperature range per day."""
    return insights.daily_weather_summary(_readings(spark, folder))


def late_ticket_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded ticket file: its main issue month and the tickets issued before it."""
    lines = fitting_lines(ticket_lines_read(_ticket_lines(spark, folder), _listing(spark, folder)))
    cleaned = clean_ticket_lines(lines, keep=("source_file", "line_no"))
    return insights.late_ticket_arrivals(cleaned)


def site_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets and accidents per location and hour of day."""
    return insights.site_hour_profile(_violations(spark, folder))


def agency_speeding_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Speeding fines issued and paid per agency name group and month."""
    return insights.agency_speeding_revenue(_violations(spark, folder))


def ticket_weather_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored ticket with the weather it was issued in, written as a table."""
    facts = tracing.ticket_weather_facts(_violations(spark, folder), _readings(spark, folder))
    return stage(facts, spark, "ticket-weather-facts")


def agency_daily_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each agency's tickets per day against its own recent same weekdays."""
    return tracing.agency_daily_anomalies(_violations(spark, folder))


def rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of a wet day on tickets and accidents, weekday and month accounted for."""
    return tracing.rain_effect(spark, _violations(spark, folder), _readings(spark, folder))


def lost_values(spark: SparkSession, folder: str) -> DataFrame:
    """Dates, times and amounts that a ticket load turns into NULL."""
    return tracing.lost_values(fitting_lines(ticket_lines_read(_ticket_lines(spark, folder), _listing(spark, folder))))


def lost_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that the loads lose because a file's header lacks or misnames them."""
    lines = {TICKET_FOLDER: _ticket_lines(spark, folder), WEATHER_FOLDER: _weather_lines(spark, folder)}
    expected = {
        TICKET_FOLDER: [c for c in TICKET_RAW_COLUMNS if c != "ward"], WEATHER_FOLDER: [c for c in WEATHER_RAW_COLUMNS if c != "name"]
    }
    return tracing.lost_columns(_listing(spark, folder), lines, expected)


def accident_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Areas of touching map cells where accident tickets concentrate."""
    return safety.accident_hotspots(_violations(spark, folder))


def accident_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes, each with the accident tickets written at it."""
    return safety.accident_crashes(_violations(spark, folder))


def fine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket with its fine, missing ones filled with the usual fine, written as a table."""
    return stage(fines.repair_fines(_violations(spark, folder)), spark, "repaired-fines")


def fine_collection_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue month, the fines paid so far and those expected in the end."""
    return fines.fine_collection_forecast(_violations(spark, folder))


# ----- loads -----------------------------------------------------------------------------


def ticket_rows_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct typed ticket rows of the raw export, before validation and writing."""
    return clean_ticket_export(_ticket_lines(spark, folder), _listing(spark, folder))


def ticket_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw ticket export and load it into a new typed ticket table; return the table."""
    db = new_database(spark, "tickets")
    result = append_tickets(spark, ticket_rows_cleaned(spark, folder), f"{db}.{TICKET_TABLE}")
    return spark.table(result.table)


def ticket_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticket lines a load sets aside, with the reason for each."""
    return _quarantine(_ticket_lines(spark, folder), _listing(spark, folder), spark=spark)


def ticket_merge_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tickets merged with the cleaned export, keeping the version modified last."""
    return write_merged_version(spark, _violations(spark, folder), ticket_rows_cleaned(spark, folder))


def weather_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings without repeats, and the monthly files' readings that were not stored yet."""
    incoming = clean_weather_export(_weather_lines(spark, folder), _listing(spark, folder))
    return merge.merge_weather(spark, _readings(spark, folder), incoming)


def reexport_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a merge of the raw export would change in the stored tickets, column by column."""
    return merge.reexport_changes(spark, _violations(spark, folder), ticket_rows_cleaned(spark, folder))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned ticket rows shaped to the declared types; fails on over-long text."""
    rows = _conform(ticket_rows_cleaned(spark, folder), TICKET_COLUMNS)
    staged, longest, staged_at = stage_observed(rows, spark, "conformed", longest_values(rows, TICKET_COLUMNS))
    try:
        raise_on_long_text(length_violations(longest, TICKET_COLUMNS), TICKET_COLUMNS)
    except ValueError:
        remove_folder(spark, staged_at)
        raise
    return staged


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the cleaned export that repeat within it or are already stored."""
    ids = ticket_rows_cleaned(spark, folder).select("ticket_id")
    staged, seen, staged_at = stage_observed(ids, spark, "new-ids", {"rows": F.count(F.lit(1))})
    try:
        return stage(key_conflicts(staged, _violations(spark, folder), "ticket_id", seen["rows"]), spark, "key-conflicts")
    finally:
        remove_folder(spark, staged_at)


def load_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the stored ticket table."""
    return grouping.count_all(_violations(spark, folder), "total_records")


def weather_load_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the stored weather table, repeated readings included."""
    return grouping.count_all(_readings(spark, folder), "total_records")


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create a database with both typed tables; return their columns and whether what is stored fits them."""
    new_database(spark, "stored")
    return declared_fit(_violations(spark, folder), TICKET_TABLE, TICKET_COLUMNS).unionByName(
        declared_fit(_readings(spark, folder), WEATHER_TABLE, WEATHER_COLUMNS)
    )


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ticket table as it is."""
    return _violations(spark, folder)


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, filled weather readings with exact repeats removed (before ids)."""
    cleaned = clean_weather_before_dedup(_weather_lines(spark, folder), _listing(spark, folder))
    return _distinct(cleaned, weather_names(False))


# ----- sources ---------------------------------------------------------------------------


def csv_folder_scan(spark: SparkSession, folder: str, input_folder: str = TICKET_FOLDER) -> DataFrame:
    """Files of an input folder that a load reads (lower-case .csv, not in sub-folders)."""
    return chosen_files(_listing(spark, folder), input_folder).select("file_name", "folder")


def csv_scan_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket lines of the chosen files as text, bound by their own headers, tokens made NULL."""
    read = nullify_text_columns(ticket_lines_read(_ticket_lines(spark, folder), _listing(spark, folder)),
                                exclude=_line_keys() + ["extra_fields"])
    return read.select(
        "objectid", "issue_date", "issue_time", "accident_indicator", "violation_process_desc",
        "fine_amount", "gis_last_mod_dttm", "ward", "source_file", "line_no",
    )


def csv_skip_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket lines that fit their header; wider lines are dropped."""
    read = fitting_lines(ticket_lines_read(_ticket_lines(spark, folder), _listing(spark, folder)))
    return read.select("source_file", "line_no", "objectid")


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Weather lines of the chosen files with measures parsed as numbers."""
    read = parse_weather_measures(weather_lines_read(_weather_lines(spark, folder), _listing(spark, folder)))
    return read.select("source_file", "line_no", "datetime", "temp", "precip", "snow", "sealevelpressure", "preciptype")


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's header fields with the column names a load uses."""
    cols = header_columns(_listing(spark, folder))
    assert_no_collisions(cols)
    return cols


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all chosen weather files stacked by column name."""
    read = weather_lines_read(_weather_lines(spark, folder), _listing(spark, folder))
    return read.select("source_file", "line_no", "datetime", "temp", "snow", "sealevelpressure")


# ----- shaping and cleaning steps over the raw lines -------------------------------------


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticket lines under the stored column names."""
    renamed = _rename(_ticket_lines(spark, folder), TICKET_RENAMES)
    return renamed.select("source_file", "line_no", "ticket_id", "violation_desc", "accident", "last_modified")


def select_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticket lines reduced to the declared columns that exist, in declared order."""
    raw = [c.raw_name for c in TICKET_COLUMNS]
    return _select_existing(_ticket_lines(spark, folder), raw, keep=_line_keys())


def optional_column(spark: SparkSession, folder: str) -> DataFrame:
    """last_modified per line: NULL for files whose header lacks gis_last_mod_dttm."""
    listing = _listing(spark, folder)
    lines = ticket_lines_read(_ticket_lines(spark, folder), listing)
    return lines.select("source_file", "line_no", wall_clock_timestamp(nullify_tokens("gis_last_mod_dttm")).alias("last_modified"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket amounts and coordinates parsed as numbers, junk as NULL."""
    cols = ("fine_amount", "total_paid", "penalty_1", "latitude", "longitude")
    lines = _ticket_lines(spark, folder).select("source_file", "line_no", *cols)
    return _coerce_numeric(lines, cols)


def coerce_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket dates and the modification time parsed as wall-clock values."""
    lines = _ticket_lines(spark, folder).select(
        "source_file", "line_no", "issue_date", "disposition_date", F.col("gis_last_mod_dttm").alias("last_modified")
    )
    return _coerce_timestamps(lines, date_cols=("issue_date", "disposition_date"), timestamp_cols=("last_modified",))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Weather lines with defaults filled for columns some file has; rain left as is."""
    listing = _listing(spark, folder)
    read = parse_weather_measures(weather_lines_read(_weather_lines(spark, folder), listing))
    raw_defaults = {"preciptype": "none", "stations": "na", "severerisk": 0.0, "snow": 0.0, "snowdepth": 0.0}
    filled = _fill_defaults(read, raw_defaults, columns_present(listing, WEATHER_FOLDER))
    return filled.select("source_file", "line_no", "preciptype", "stations", "severerisk", "snow", "snowdepth", "precip")


def drop_invalid_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket lines with a numeric id, as integer ids."""
    lines = _ticket_lines(spark, folder).select("source_file", "line_no", "objectid")
    return _drop_invalid_keys(lines, "objectid", "ticket_id")


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Weather lines with a valid timestamp."""
    lines = _weather_lines(spark, folder)
    parsed = lines.select("source_file", "line_no", wall_clock_timestamp("datetime", month_first=False).alias("date_time"))
    return _drop_null_rows(parsed, ["date_time"])


def clean_hhmm_times(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket times of day as seconds since midnight."""
    lines = nullify_text_columns(_ticket_lines(spark, folder).select("source_file", "line_no", "issue_time"))
    return _clean_hhmm_times(lines, "issue_time")


def clean_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Accident indicators as booleans."""
    lines = _ticket_lines(spark, folder).select("source_file", "line_no", F.col("accident_indicator").alias("accident"))
    return _clean_flags(lines, "accident")


# ----- operators over the stored tables --------------------------------------------------


def count_all(spark: SparkSession, folder: str) -> DataFrame:
    """Number of readings with rain above zero (0 when none)."""
    return grouping.count_all(_readings(spark, folder).where(is_rainy("rain")), "n")


def count_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per violation code and plate state."""
    return grouping.count_by_keys(_violations(spark, folder), ["violation_code", "plate_state"])


def sum_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fines issued and paid per violation code."""
    return grouping.sum_by_keys(
        _violations(spark, folder), ["violation_code"], {"total_fines": "fine_amount", "total_paid": "total_paid"}
    )


def avg_of_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tickets per issue date for each agency code, over the dates it has tickets."""
    return grouping.avg_of_counts(
        _violations(spark, folder), ["issuing_agency_code", "issue_date"], ["issuing_agency_code"], "avg_tickets", "days"
    )


def group_by_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per rain label and hour of day."""
    readings = _readings(spark, folder)
    return grouping.count_by_keys(
        readings, [_rain_label("rain").alias("label"), F.hour("date_time").alias("hour")], "readings"
    )


def string_agg_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct violation descriptions per agency code, sorted and joined."""
    return grouping.string_agg_distinct(_violations(spark, folder), ["issuing_agency_code"], "violation_desc", "descriptions")


def ci_group_key(spark: SparkSession, folder: str) -> DataFrame:
    """Agency name spelling groups (case and accents ignored) with their spellings and tickets."""
    return grouping.spelling_groups(_violations(spark, folder), "issuing_agency_name", "tickets")


def sort_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets ordered by issue date, time and id, NULLs first."""
    v = _violations(spark, folder).select("ticket_id", "issue_date", "issue_time")
    return v.orderBy("issue_date", "issue_time", "ticket_id")


def sort_by_measure_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per location, busiest first."""
    counts = grouping.count_by_keys(_violations(spark, folder), ["location"])
    return counts.orderBy(F.desc("total_tickets"), "location")


def computed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket id with issue year, month, hour of day and the unpaid amount."""
    v = _violations(spark, folder)
    return v.select(
        "ticket_id",
        F.year("issue_date").alias("year"),
        F.month("issue_date").alias("month"),
        hour_of_seconds("issue_time").alias("hour_of_day"),
        (F.col("fine_amount") - F.col("total_paid")).alias("unpaid"),
    )


def filter_since(spark: SparkSession, folder: str, since: str = reports.RECENT_CUTOFF) -> DataFrame:
    """Tickets issued on or after `since`."""
    v = _violations(spark, folder)
    return v.where(F.col("issue_date") >= F.lit(_dt.date.fromisoformat(since))).select("ticket_id", "issue_date")


def filter_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with rain above zero."""
    return _readings(spark, folder).where(F.col("rain") > 0).select("record_id", "date_time", "rain")


def filter_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets that involved an accident."""
    return _violations(spark, folder).where(F.col("accident")).select("ticket_id", "issue_date")


def filter_contains_all(spark: SparkSession, folder: str, terms: tuple[str, ...] = reports.SPEEDING_TERMS) -> DataFrame:
    """Tickets whose description contains every term (case and accents ignored)."""
    v = _violations(spark, folder)
    return v.where(contains_all("violation_desc", terms)).select("ticket_id", "violation_desc")


def filter_contains_none(
    spark: SparkSession, folder: str, terms: tuple[str, ...] = reports.MINOR_SPEEDING_TERMS
) -> DataFrame:
    """Tickets whose description contains none of the terms."""
    v = _violations(spark, folder)
    return v.where(contains_none("violation_desc", terms)).select("ticket_id", "violation_desc")


def join_on_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every (ticket, reading on its issue date) pair."""
    return _join_on_date(_violations(spark, folder), _readings(spark, folder))


def date_year(spark: SparkSession, folder: str) -> DataFrame:
    """Issue year of each ticket."""
    return _violations(spark, folder).select("ticket_id", F.year("issue_date").alias("year"))


def date_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month of each reading."""
    return _readings(spark, folder).select("record_id", F.month("date_time").alias("month"))


def day_name(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday name of each ticket's issue date."""
    return _violations(spark, folder).select("ticket_id", _day_name("issue_date").alias("day_of_week"))


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday number (Sunday 1) of each ticket's issue date."""
    return _violations(spark, folder).select("ticket_id", day_number("issue_date").alias("day_num"))


def hour_of_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of day of each ticket's issue time."""
    return _violations(spark, folder).select("ticket_id", hour_of_seconds("issue_time").alias("hour_of_day"))


def truncate_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date of each reading."""
    return _readings(spark, folder).select("record_id", F.to_date("date_time").alias("reading_date"))


def round_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Rain to 2 places and temperature to a whole number, halves away from zero."""
    r = _readings(spark, folder)
    return r.select(
        "record_id",
        round_half_up("rain", 2).alias("rain_2"),
        round_half_up("temperature", 0).alias("temperature_0"),
    )


def label_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Rainy or Non-Rainy label of each reading."""
    return _readings(spark, folder).select("record_id", _rain_label("rain").alias("weather_condition"))

