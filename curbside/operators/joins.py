"""Joins: a size-checked broadcast join and the calendar-date join between tickets and weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.weather import is_rainy, rain_label

# Largest number of rows a side may have to be broadcast by join_small. Beyond it the join
# shuffles both sides on the key and adaptive execution handles skewed keys.
BROADCAST_ROW_LIMIT = 200_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join `big` to `small`, broadcasting `small` only when it is proven to hold few rows.

    The check counts at most max_rows + 1 rows of `small`, so call this only where `small` is
    cheap to compute (a file listing, a per-day summary of weather). When `small` is larger the
    plan falls back to a shuffled join.
    """
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def reading_day(col: str = "date_time"):
    """Calendar date of a reading's wall-clock timestamp."""
    return F.to_date(F.col(col))


def daily_reading_counts(readings: DataFrame) -> DataFrame:
    """One row per calendar day with readings: day, readings, wet_readings (rain above 0)."""
    return readings.groupBy(reading_day().alias("day")).agg(
        F.count("*").alias("readings"),
        F.count_if(is_rainy("rain")).alias("wet_readings"),
    )


def daily_label_counts(readings: DataFrame) -> DataFrame:
    """One row per (day, rain label) with the number of readings under that label."""
    return readings.groupBy(
        reading_day().alias("day"), rain_label("rain").alias("weather_condition")
    ).agg(F.count("*").alias("readings"))


def join_on_date(tickets: DataFrame, readings: DataFrame) -> DataFrame:
    """Pair each ticket with every reading taken on its issue date (many-to-many).

    Tickets with a NULL date, or a date without readings, give no row; readings stored twice pair
    twice. The readings side is broadcast when its size is proven small, else both sides shuffle
    on the date and adaptive execution splits hot dates.
    """
    left = tickets.select("ticket_id", "issue_date").where(F.col("issue_date").isNotNull())
    right = readings.select("record_id", reading_day().alias("issue_date"), "rain")
    return join_small(left, right, "issue_date", "inner", max_rows=1_000_000).select(
        "ticket_id", "record_id", "issue_date", "rain"
    )
