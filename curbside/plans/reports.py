"""The eight standing reports over the stored ticket and weather tables.

Each report is a function of DataFrames returning a DataFrame; nothing is collected. Agency names
and descriptions are grouped, matched and sorted ignoring case and accents; each group shows its
smallest exact spelling.

Two reports pair tickets with weather readings on the calendar date. Their numbers count
(ticket, reading) pairs, so a ticket counts once per matching reading. They are computed without
building the pairs: tickets are reduced to counts per day, readings to counts per day (and rain
label), and the two small per-day tables are joined and multiplied.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.numbers import rounded_sum
from curbside.functions.temporal import day_name, day_number, hour_of_seconds
from curbside.functions.text import ci_key, contains_all, contains_none
from curbside.operators.joins import daily_label_counts, daily_reading_counts

# Default cutoff of the recent-activity report (inclusive).
RECENT_CUTOFF = "2024-10-01"

# Words a speeding description must contain, and phrases that mark ten-or-under speeding.
SPEEDING_TERMS = ("SPEED", "MPH")
MINOR_SPEEDING_TERMS = ("UP TO TEN MPH", "10 MPH")


def _as_date(value: str | _dt.date) -> F.Column:
    return F.lit(_dt.date.fromisoformat(value) if isinstance(value, str) else value)


def _per_spelling(df: DataFrame, keys: list, text: str, measures: dict | None = None) -> DataFrame:
    """Counts (and measures) per exact spelling first: a cheap byte-wise hash aggregation.

    The case- and accent-insensitive key is then computed once per distinct spelling instead of
    once per row, which keeps the collation off the hot path.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [e.alias(n) for n, e in (measures or {}).items()]
    return df.groupBy(*keys, F.col(text).alias("_spelling")).agg(*aggs)


def _after_grouping(df: DataFrame, predicate: F.Column) -> DataFrame:
    """Filter aggregated rows on `predicate` without letting it move below the aggregation.

    A condition on grouping columns alone would be pushed back onto every input row; tying it to
    the group's row count (always positive) keeps it on the distinct values.
    """
    return df.where(F.when(F.col("_rows") > 0, predicate).otherwise(F.lit(False)))


def monthly_tickets_by_agency(tickets: DataFrame) -> DataFrame:
    """Tickets per calendar month and agency name group; NULL date and NULL name form groups."""
    exact = _per_spelling(
        tickets, [F.year("issue_date").alias("year"), F.month("issue_date").alias("month")], "issuing_agency_name"
    )
    grouped = exact.groupBy("year", "month", ci_key("_spelling").alias("_agency_key")).agg(
        F.min("_spelling").alias("issuing_agency_name"),
        F.sum("_rows").cast("bigint").alias("total_tickets"),
    )
    return grouped.orderBy("year", "month", "_agency_key").select(
        "year", "month", "issuing_agency_name", "total_tickets"
    )


def agency_tickets_since(tickets: DataFrame, cutoff: str | _dt.date = RECENT_CUTOFF) -> DataFrame:
    """Tickets per agency name group issued on or after `cutoff`, busiest first."""
    recent = tickets.where(F.col("issue_date") >= _as_date(cutoff))
    exact = _per_spelling(recent, [], "issuing_agency_name")
    grouped = exact.groupBy(ci_key("_spelling").alias("_agency_key")).agg(
        F.min("_spelling").alias("issuing_agency_name"),
        F.sum("_rows").cast("bigint").alias("total_tickets"),
    )
    return grouped.orderBy(F.desc("total_tickets"), "_agency_key").select(
        "issuing_agency_name", "total_tickets"
    )


def avg_tickets_by_weekday(tickets: DataFrame) -> DataFrame:
    """Mean tickets per issue day for each weekday, rounded half up; NULL dates form one row.

    Days without tickets are not zeros: only dates that have tickets enter the mean.
    """
    daily = tickets.groupBy("issue_date").agg(F.count(F.lit(1)).alias("ticket_count"))
    weekly = daily.groupBy(
        day_name("issue_date").alias("day_of_week"), day_number("issue_date").alias("day_num")
    ).agg(F.round(F.avg("ticket_count"), 0).cast("bigint").alias("avg_tickets_per_day"))
    return weekly.orderBy("day_num").select("day_of_week", "avg_tickets_per_day", "day_num")


def tickets_by_hour(tickets: DataFrame) -> DataFrame:
    """Total tickets per hour of day (named avg_tickets_per_hour, as the report always has).

    The per-hour "average" averages a single count per hour, so it equals the total.
    """
    timed = tickets.where(F.col("issue_time").isNotNull())
    hourly = timed.groupBy(hour_of_seconds("issue_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("avg_tickets_per_hour")
    )
    return hourly.orderBy("hour_of_day")


def _tickets_per_day(tickets: DataFrame) -> DataFrame:
    return (
        tickets.where(F.col("issue_date").isNotNull())
        .groupBy(F.col("issue_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def tickets_during_rain(tickets: DataFrame, readings: DataFrame) -> DataFrame:
    """Number of (ticket, rainy reading on the ticket's issue date) pairs; 0 when none."""
    wet = daily_reading_counts(readings).where(F.col("wet_readings") > 0).select("day", "wet_readings")
    pairs = _tickets_per_day(tickets).join(wet, "day", "inner")
    return pairs.agg(
        F.coalesce(F.sum(F.col("tickets") * F.col("wet_readings")), F.lit(0)).cast("bigint").alias(
            "tickets_during_rain"
        )
    )


def monthly_precipitation(readings: DataFrame) -> DataFrame:
    """Rain per calendar month, rounded half up to 2 places; NULL for a month of NULL rain."""
    monthly = readings.groupBy(
        F.year("date_time").alias("year"), F.month("date_time").alias("month")
    ).agg(rounded_sum("rain", 2).alias("total_precipitation_mm"))
    return monthly.orderBy("year", "month")


def accidents_by_weather(tickets: DataFrame, readings: DataFrame) -> DataFrame:
    """(Accident ticket, same-day reading) pairs per rain label; labels without pairs are absent."""
    accidents = _tickets_per_day(tickets.where(F.col("accident")))
    pairs = accidents.join(daily_label_counts(readings), "day", "inner")
    per_label = pairs.groupBy("weather_condition").agg(
        F.sum(F.col("tickets") * F.col("readings")).cast("bigint").alias("accident_tickets")
    )
    return per_label.orderBy("weather_condition")


def speeding_over_ten(tickets: DataFrame) -> DataFrame:
    """Tickets whose description names speeding above ten mph over, ignoring case and accents."""
    desc = F.col("violation_desc")
    return tickets.where(contains_all(desc, SPEEDING_TERMS) & contains_none(desc, MINOR_SPEEDING_TERMS))


def monthly_speeding_fines(tickets: DataFrame) -> DataFrame:
    """Fines issued per month for speeding above ten mph over, with the descriptions involved.

    Tickets are first summed per (month, exact description); the description tests and the
    case- and accent-insensitive key then run once per distinct description, not per ticket. The
    list of a month is as long as its distinct descriptions.
    """
    exact = _per_spelling(
        tickets,
        [F.year("issue_date").alias("year"), F.month("issue_date").alias("month")],
        "violation_desc",
        {"_description_fines": F.sum("fine_amount")},
    )
    desc = F.col("_spelling")
    speeding = _after_grouping(exact, contains_all(desc, SPEEDING_TERMS) & contains_none(desc, MINOR_SPEEDING_TERMS))
    per_desc = speeding.groupBy("year", "month", ci_key("_spelling").alias("_desc_key")).agg(
        F.min("_spelling").alias("_spelling"), F.sum("_description_fines").alias("_fines")
    )
    monthly = per_desc.groupBy("year", "month").agg(
        F.sum("_fines").alias("total_fines"),
        F.expr("listagg(_spelling, '; ') WITHIN GROUP (ORDER BY _desc_key)").alias("violation_types"),
    )
    return monthly.orderBy("year", "month")


# The eight reports by name, with the stored tables each one reads.
REPORTS = {
    "monthly_tickets_by_agency": (monthly_tickets_by_agency, ("violations",)),
    "agency_tickets_since": (agency_tickets_since, ("violations",)),
    "avg_tickets_by_weekday": (avg_tickets_by_weekday, ("violations",)),
    "tickets_by_hour": (tickets_by_hour, ("violations",)),
    "tickets_during_rain": (tickets_during_rain, ("violations", "weather_readings")),
    "monthly_precipitation": (monthly_precipitation, ("weather_readings",)),
    "accidents_by_weather": (accidents_by_weather, ("violations", "weather_readings")),
    "monthly_speeding_fines": (monthly_speeding_fines, ("violations",)),
}
