"""Calendar and clock expressions: lenient date/time parsing and calendar parts.

Parsing keeps the wall clock written in the text. An offset such as '+00' or '-05' is ignored,
and no session time zone is involved, so times inside a daylight-saving gap survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with '-' or '/' (the same separator twice), an optional time after a space or
# 'T' (hh:mm or hh:mm:ss, optional fraction) and an optional offset ('Z', '+00', '-05', '+05:30').
YEAR_FIRST = (
    r"^\s*(\d{4})([-/])(\d{1,2})\2(\d{1,2})"
    r"(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?"
    r"\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$"
)

# month/day/year, with the same optional time as above and no offset.
MONTH_FIRST = (
    r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})"
    r"(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*$"
)

# Rewrites accepted year-first text field by field into ISO order, without any offset; used where
# the direct cast refuses an accepted form (an offset right after hh:mm).
_ISO_FIELDS = "$1-$3-$4T$5:$6:$7"
_EMPTY_TIME_TAIL = r"(T::|:)$"

# Moves the month-first date to year-first order and keeps the time part as written.
_MONTH_FIRST_PARTS = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})(.*)$"

# Whole number with an optional sign and surrounding spaces, as accepted for HHMM parts.
_WHOLE_NUMBER = r"^\s*[+-]?\d+\s*$"

# Full English weekday name pattern for date_format.
_DAY_NAME_PATTERN = "EEEE"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_clock_timestamp(col: Column | str, month_first: bool = True) -> Column:
    """Parse year-first text, and month-first text unless turned off, into a timestamp_ntz, else NULL.

    Impossible dates ('2024-02-30') and times ('25:00') give NULL rather than rolling over. The
    accepted forms are checked with one regular expression each; the value itself comes from
    Spark's cast to timestamp_ntz, which keeps the written wall clock and ignores an offset, after
    '/' date separators become '-' (year-first) or the date is reordered (month-first). The few
    accepted values the cast refuses (an offset right after hh:mm) are rewritten field by field.
    """
    c = _c(col)
    rewritten = F.regexp_replace(F.regexp_replace(c, YEAR_FIRST, _ISO_FIELDS), _EMPTY_TIME_TAIL, "")
    year_first = F.coalesce(
        F.translate(c, "/", "-").try_cast("timestamp_ntz"), rewritten.try_cast("timestamp_ntz")
    )
    parsed = F.when(c.rlike(YEAR_FIRST), year_first)
    if not month_first:
        return parsed
    reordered = F.regexp_replace(c, _MONTH_FIRST_PARTS, "$3-$1-$2$4")
    return parsed.when(c.rlike(MONTH_FIRST), reordered.try_cast("timestamp_ntz"))


def calendar_date(col: Column | str) -> Column:
    """The calendar date of text accepted by wall_clock_timestamp; the time part is ignored."""
    return wall_clock_timestamp(col).cast("date")


def hhmm_seconds(col: Column | str) -> Column:
    """Seconds since midnight from HHMM text ('930' is 09:30), NULL when invalid.

    The text is left-padded with zeros to at least four characters and never cut; the first two
    characters are the hour and all the rest the minute. Each part must be a whole number (a sign
    and surrounding spaces allowed), the hour 0-23 and the minute 0-59. So '12005' is 12:05 while
    '2400', '930.0', '9:30' and '12345' are NULL.
    """
    c = _c(col)
    padded = F.lpad(c, F.greatest(F.length(c), F.lit(4)), "0")
    hour_text = F.substring(padded, 1, 2)
    minute_text = padded.substr(F.lit(3), F.length(padded))
    hour = F.when(hour_text.rlike(_WHOLE_NUMBER), hour_text.try_cast("int"))
    minute = F.when(minute_text.rlike(_WHOLE_NUMBER), minute_text.try_cast("int"))
    valid = hour.between(0, 23) & minute.between(0, 59)
    return F.when(valid, hour * 3600 + minute * 60).cast("int")


def hour_of_seconds(col: Column | str) -> Column:
    """Hour of day, 0-23, of a time of day held as seconds since midnight."""
    return F.floor(_c(col) / 3600).cast("int")


def day_name(col: Column | str) -> Column:
    """Full English weekday name ('Sunday' ... 'Saturday') of a date."""
    return F.date_format(_c(col), _DAY_NAME_PATTERN)


def day_number(col: Column | str) -> Column:
    """Weekday number of a date, Sunday 1 to Saturday 7."""
    return F.dayofweek(_c(col))


def hour_start(col: Column | str) -> Column:
    """A timestamp_ntz truncated to the start of its hour, built from its own fields.

    date_trunc would pass through the session time zone and move hours inside a daylight-saving
    gap; building the value from year, month, day and hour keeps the wall clock.
    """
    c = _c(col)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )
