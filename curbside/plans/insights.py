"""Analyses beyond the eight standing reports.

These answer the questions the reports are named for but do not compute: a true mean per hour,
tickets issued while it rained (each ticket once), wet against dry days, fines by agency and
violation, the load on the busiest camera site, and gaps and doubles in the hourly weather.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.temporal import hour_of_seconds, hour_start
from curbside.functions.weather import is_rainy
from curbside.operators.joins import join_small, reading_day


def mean_tickets_by_hour(tickets: DataFrame) -> DataFrame:
    """Average tickets per observed day for each hour of day, over tickets with a date and time.

    Tickets are first reduced to counts per (hour, date); the number of observed dates is then
    taken over that small table, so no step gathers unaggregated tickets in one place.
    """
    timed = tickets.where(F.col("issue_date").isNotNull() & F.col("issue_time").isNotNull())
    per = timed.groupBy(hour_of_seconds("issue_time").alias("hour_of_day"), "issue_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    first_of_date = F.row_number().over(Window.partitionBy("issue_date").orderBy("hour_of_day")) == 1
    per = per.withColumn("_new_date", first_of_date.cast("long"))
    per = per.withColumn("days", F.sum("_new_date").over(Window.partitionBy()))
    hourly = per.groupBy("hour_of_day").agg(
        F.sum("n").cast("bigint").alias("total_tickets"), F.max("days").alias("days")
    )
    return hourly.select(
        "hour_of_day",
        "total_tickets",
        (F.col("total_tickets") / F.col("days")).cast("double").alias("avg_tickets_per_day"),
    ).orderBy("hour_of_day")


def rainy_hours(readings: DataFrame) -> DataFrame:
    """Distinct (date, hour) pairs with at least one reading of rain above 0."""
    return (
        readings.where(is_rainy("rain"))
        .select(reading_day().alias("issue_date"), F.hour("date_time").alias("_hour"))
        .distinct()
    )


def tickets_in_rainy_hour(tickets: DataFrame, readings: DataFrame) -> DataFrame:
    """Number of tickets issued in an hour with a rainy reading, each ticket counted once."""
    timed = tickets.where(F.col("issue_date").isNotNull() & F.col("issue_time").isNotNull()).select(
        "issue_date", hour_of_seconds("issue_time").alias("_hour")
    )
    hit = join_small(timed, rainy_hours(readings), ["issue_date", "_hour"], "left_semi", max_rows=1_000_000)
    return hit.agg(F.count(F.lit(1)).alias("tickets_in_rain"))


def wet_dry_daily_accident_share(tickets: DataFrame, readings: DataFrame) -> DataFrame:
    """Tickets per day and accident share on wet days against dry days, each ticket once.

    A date with readings is wet when some reading has rain above 0. Tickets are reduced to one
    row per date before joining the one-row-per-date weather summary.
    """
    kinds = readings.groupBy(reading_day().alias("day")).agg(
        F.when(F.max(is_rainy("rain").cast("int")) == 1, F.lit("wet")).otherwise(F.lit("dry")).alias(
            "day_kind"
        )
    )
    daily = (
        tickets.where(F.col("issue_date").isNotNull())
        .groupBy(F.col("issue_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("accident")).alias("accidents"))
    )
    per_kind = daily.join(kinds, "day", "inner").groupBy("day_kind").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.sum("accidents").cast("bigint").alias("accidents"),
    )
    return per_kind.select(
        "day_kind",
        "days",
        "tickets",
        "accidents",
        (F.col("tickets") / F.col("days")).alias("tickets_per_day"),
        (F.col("accidents") / F.col("tickets")).alias("accident_share"),
    ).orderBy("day_kind")


def fines_by_agency_and_violation(tickets: DataFrame) -> DataFrame:
    """Fines issued and paid per (agency code, violation code) and the pair's share of all fines.

    The share's denominator is summed over the grouped rows (one per code pair), not over tickets.
    """
    grouped = tickets.groupBy("issuing_agency_code", "violation_code").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.coalesce(F.sum("fine_amount"), F.lit(0.0)).alias("fines_issued"),
        F.coalesce(F.sum("total_paid"), F.lit(0.0)).alias("fines_paid"),
    )
    total = F.sum("fines_issued").over(Window.partitionBy())
    return grouped.withColumn("share_of_fines", F.try_divide(F.col("fines_issued"), total))


def hot_site_report(tickets: DataFrame) -> DataFrame:
    """Tickets, accidents and fines per (location, year, month); NULL date is a group.

    One camera site holds a large share of all tickets. The aggregation is partial on the map
    side, so that site's rows are summed within each task before the shuffle and its group
    arrives as one pre-aggregated row per task.
    """
    return tickets.groupBy(
        "location", F.year("issue_date").alias("year"), F.month("issue_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("accident")).alias("accidents"),
        F.sum("fine_amount").alias("fines"),
    )


def weather_gap_hours(spark: SparkSession, readings: DataFrame) -> DataFrame:
    """Hours of the weather span with no reading (readings 0) or more than one reading.

    The span runs hourly from the earliest to the latest reading, both truncated to the hour. The
    hours are generated with spark.range, spread over partitions, and left-joined to the
    per-hour counts; only the span's two end points pass through the driver.
    """
    per_hour = readings.groupBy(hour_start("date_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    ends = per_hour.agg(
        F.min("hour_start").cast("string").alias("lo"),
        # Wall-clock hours: every day has 24, also where the session's time zone skips one.
        (
            F.datediff(F.max("hour_start"), F.min("hour_start")) * 24
            + F.hour(F.max("hour_start")) - F.hour(F.min("hour_start"))
        ).alias("hours"),
    ).first()
    if ends["lo"] is None:
        return per_hour.where(F.lit(False))
    first_hour = F.lit(ends["lo"]).cast("timestamp_ntz")
    span = spark.range(ends["hours"] + 1).select(
        F.timestamp_add("HOUR", F.col("id"), first_hour).alias("hour_start")
    )
    counted = span.join(per_hour, "hour_start", "left").select(
        "hour_start", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")
    )
    return counted.where(F.col("readings") != 1)


def disposition_lag(tickets: DataFrame) -> DataFrame:
    """How long tickets take to be disposed, per disposition type and issue month.

    tickets counts all rows of the group; disposed those with both dates; avg_lag_days and
    max_lag_days measure days from issue to disposition over the disposed ones; before_issue counts
    dispositions dated before the issue date, a sign of a mistyped date. Open tickets (no
    disposition) form the NULL disposition_type group.
    """
    lag = F.datediff("disposition_date", "issue_date")
    return tickets.groupBy(
        "disposition_type", F.year("issue_date").alias("year"), F.month("issue_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(lag).alias("disposed"),
        F.avg(lag).alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag < 0).alias("before_issue"),
    )


def daily_weather_summary(readings: DataFrame) -> DataFrame:
    """One row per day with readings: how many, how many wet, total rain and temperature range.

    This is the per-day weather side that the ticket-weather reports join to, as a table of its
    own. Rain is summed exactly and rounded half up to 2 places; NULL when all rain is NULL.
    """
    from curbside.functions.numbers import rounded_sum

    return readings.groupBy(reading_day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_rainy("rain")).alias("wet_readings"),
        rounded_sum("rain", 2).alias("total_rain"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def agency_speeding_revenue(tickets: DataFrame) -> DataFrame:
    """Speeding fines above ten mph over, issued and paid, per agency name group and month.

    The speeding report sums fines per month only; this splits them by agency (names compared
    ignoring case and accents) and adds what was paid. Descriptions are tested once per distinct
    description, like the report does.
    """
    from curbside.functions.text import ci_key, contains_all, contains_none
    from curbside.plans.reports import MINOR_SPEEDING_TERMS, SPEEDING_TERMS

    per_desc = tickets.groupBy(
        F.year("issue_date").alias("year"),
        F.month("issue_date").alias("month"),
        F.col("issuing_agency_name").alias("_agency"),
        F.col("violation_desc").alias("_desc"),
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("fine_amount").alias("_issued"),
        F.sum("total_paid").alias("_paid"),
    )
    speeding_desc = contains_all("_desc", SPEEDING_TERMS) & contains_none("_desc", MINOR_SPEEDING_TERMS)
    speeding = per_desc.where(F.when(F.col("_rows") > 0, speeding_desc).otherwise(F.lit(False)))
    return speeding.groupBy("year", "month", ci_key("_agency").alias("_agency_key")).agg(
        F.min("_agency").alias("issuing_agency_name"),
        F.sum("_rows").cast("bigint").alias("tickets"),
        F.sum("_issued").cast("double").alias("fines_issued"),
        F.sum("_paid").cast("double").alias("fines_paid"),
    ).select("year", "month", "issuing_agency_name", "tickets", "fines_issued", "fines_paid")


def site_hour_profile(tickets: DataFrame) -> DataFrame:
    """Tickets and accidents per (location, hour of day), for tickets with a time.

    Shows when each site, the dominant camera site included, issues its tickets. Partial
    aggregation merges a hot site's rows within each task before the shuffle.
    """
    timed = tickets.where(F.col("issue_time").isNotNull())
    return timed.groupBy("location", hour_of_seconds("issue_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("accident")).alias("accidents"),
    )


def late_ticket_arrivals(cleaned_lines: DataFrame) -> DataFrame:
    """Per source file: its main issue month and how many of its tickets were issued earlier.

    `cleaned_lines` are cleaned ticket lines carrying `source_file` (one row per kept line). A
    file's main month is its most common issue month (the later one on a tie); tickets from
    earlier months arrived late. Lines are first counted per (file, month), so the ranking runs
    over that small table, never over the lines themselves. Lines without an issue date count in
    `tickets` but are neither late nor on time.
    """
    month = F.trunc("issue_date", "month")
    per_month = cleaned_lines.groupBy("source_file", month.alias("issue_month")).agg(
        F.count(F.lit(1)).alias("n"), F.min("issue_date").alias("first_issue")
    )
    rank = Window.partitionBy("source_file").orderBy(
        F.col("issue_month").isNull(), F.desc("n"), F.desc("issue_month")
    )
    main = (
        per_month.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .select("source_file", F.col("issue_month").alias("main_month"))
    )
    joined = per_month.join(main, "source_file")
    return joined.groupBy("source_file", "main_month").agg(
        F.sum("n").cast("bigint").alias("tickets"),
        F.sum(F.when(F.col("issue_month") < F.col("main_month"), F.col("n")).otherwise(0)).cast("bigint").alias("late_tickets"),
        F.min("first_issue").alias("earliest_issue_date"),
    )
