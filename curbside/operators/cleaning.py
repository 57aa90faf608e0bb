"""Cleaning operators for raw text lines, and the two cleaning chains built from them.

Every step is a native Spark expression evaluated per row inside whole-stage code generation;
nothing here calls back into Python for each row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.flags import yes_flag
from curbside.functions.numbers import to_double, to_whole_number
from curbside.functions.temporal import calendar_date, hhmm_seconds, wall_clock_timestamp
from curbside.functions.tokens import nullify_tokens
from curbside.schemas import (
    LINE_COLUMNS,
    TICKET_COLUMNS,
    TICKET_NUMERIC_RAW,
    WEATHER_COLUMNS,
    WEATHER_DEFAULTS,
    WEATHER_TEXT_RAW,
)

# Ticket columns that the cleaning chain reads unconditionally, under their raw names.
TICKET_REQUIRED_RAW = ("objectid", "issue_date", "disposition_date", "issue_time", "accident_indicator")

# Weather columns that the cleaning chain reads unconditionally, under their raw names.
WEATHER_REQUIRED_RAW = ("datetime",)


def nullify_text_columns(df: DataFrame, exclude: Iterable[str] = LINE_COLUMNS) -> DataFrame:
    """Turn missing-value tokens into NULL in every string column not excluded."""
    skip = set(exclude)
    return df.select(
        *[
            nullify_tokens(f.name).alias(f.name)
            if isinstance(f.dataType, T.StringType) and f.name not in skip
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def drop_invalid_keys(df: DataFrame, raw_key: str = "objectid", key: str = "ticket_id") -> DataFrame:
    """Parse `raw_key` into the bigint `key` and drop rows where it is missing or not a number."""
    parsed = df.withColumn(key, to_whole_number(raw_key))
    if raw_key != key:
        parsed = parsed.drop(raw_key)
    return parsed.where(F.col(key).isNotNull())


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse the listed text columns that exist into doubles; junk becomes NULL, rows stay."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: to_double(c) for c in present}) if present else df


def coerce_timestamps(
    df: DataFrame, date_cols: Iterable[str] = (), timestamp_cols: Iterable[str] = ()
) -> DataFrame:
    """Parse text into dates (date_cols) and wall-clock timestamps (timestamp_cols); junk is NULL."""
    exprs = {c: calendar_date(c) for c in date_cols if c in df.columns}
    exprs.update({c: wall_clock_timestamp(c) for c in timestamp_cols if c in df.columns})
    return df.withColumns(exprs) if exprs else df


def clean_hhmm_times(df: DataFrame, col: str = "issue_time") -> DataFrame:
    """Turn HHMM text into seconds since midnight; invalid values become NULL, rows stay."""
    return df.withColumn(col, hhmm_seconds(col))


def clean_flags(df: DataFrame, col: str = "accident") -> DataFrame:
    """Turn yes/no text into a boolean that is never NULL."""
    return df.withColumn(col, yes_flag(col))


def drop_null_rows(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of the subset columns."""
    return df.dropna(subset=list(subset))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object], present: Iterable[str] | None = None) -> DataFrame:
    """Fill NULLs with fixed defaults, only for columns that exist and, if given, are `present`.

    A column that no input file has stays all NULL: there was nothing to fill.
    """
    allowed = set(df.columns) if present is None else set(df.columns) & set(present)
    exprs = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if c in allowed}
    return df.withColumns(exprs) if exprs else df


def distinct_rows(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Rows equal in every listed column (NULL equal to NULL) count once.

    Spark plans this as a partial aggregation before the shuffle, so many exact copies of one row
    are merged on the map side instead of all landing in one task.
    """
    chosen = list(cols) if cols is not None else df.columns
    return df.select(*chosen).distinct()


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> None:
    """Fail when a column the cleaning chain reads unconditionally is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def _parser_for(spec) -> callable:
    """The parsing rule of a stored ticket column, applied to its token-cleaned raw text."""
    if spec.name == "ticket_id":
        return to_whole_number
    if spec.name in ("issue_date", "disposition_date"):
        return calendar_date
    if spec.name == "last_modified":
        return wall_clock_timestamp
    if spec.name == "issue_time":
        return hhmm_seconds
    if spec.name == "accident":
        return yes_flag
    if spec.raw_name in TICKET_NUMERIC_RAW:
        return to_double
    return lambda c: c


def clean_ticket_lines(lines: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Raw ticket lines -> typed ticket rows (29 declared columns), one row per line with an id.

    The steps (missing-value tokens, renames, projection to the declared columns, id parsing and
    the drop of lines without an id, dates and wall-clock timestamps, HHMM times, accident flags,
    numbers, NULL columns for anything the input lacks) are planned as two projections: one that
    turns tokens into NULL, one that parses. Each token test thus runs once per value however
    many parsing expressions read it. `keep` names extra columns (such as source_file and
    line_no) carried through unchanged after the declared ones.
    """
    present = set(lines.columns)
    missing = [c for c in TICKET_REQUIRED_RAW if c not in present]
    if missing:
        raise ValueError(f"ticket input lacks required column(s): {', '.join(missing)}")
    keep = [k for k in keep if k in present]
    raw = [c.raw_name for c in TICKET_COLUMNS if c.raw_name in present]
    tokens_cleared = lines.select(*[nullify_tokens(r).alias(r) for r in raw], *keep)
    parsed = []
    for spec in TICKET_COLUMNS:
        if spec.raw_name in present:
            value = _parser_for(spec)(F.col(spec.raw_name))
        else:
            value = F.lit(None)
        parsed.append(value.cast(spec.data_type).alias(spec.name))
    typed = tokens_cleared.select(*parsed, *keep)
    return typed.where(F.col("ticket_id").isNotNull())


def parse_weather_measures(lines: DataFrame) -> DataFrame:
    """NULL tokens, then every raw weather measure that is not text parsed as a double."""
    fields = lines.schema.fields
    names = [f.name for f in fields]
    cleared = lines.select(
        *[
            nullify_tokens(f.name).alias(f.name)
            if isinstance(f.dataType, T.StringType) and f.name not in LINE_COLUMNS
            else F.col(f.name)
            for f in fields
        ]
    )
    numeric = {c.raw_name for c in WEATHER_COLUMNS if c.raw_name and c.raw_name not in WEATHER_TEXT_RAW}
    return cleared.select(*[to_double(n).alias(n) if n in numeric else F.col(n) for n in names])


def clean_weather_lines(
    lines: DataFrame, present: Iterable[str] | None = None, keep: Iterable[str] = ()
) -> DataFrame:
    """Raw weather lines -> typed readings (23 declared columns, no id), before deduplication.

    Only the 23 raw names are read (projection before renaming); tokens become NULL; lines
    without a valid timestamp are dropped; numbers are parsed; then defaults are filled, each only
    for a column that some input file has (`present`, raw names; None means the columns of
    `lines`). Rain is never filled. Planned as two projections and a filter.
    """
    cols = set(lines.columns)
    if "datetime" not in cols:
        raise ValueError("weather input lacks required column(s): datetime")
    keep = [k for k in keep if k in cols]
    present_raw = cols if present is None else set(present)
    defaults = {c.raw_name: WEATHER_DEFAULTS[c.name] for c in WEATHER_COLUMNS if c.name in WEATHER_DEFAULTS}
    body = [c for c in WEATHER_COLUMNS if c.name != "record_id"]
    raw = [c.raw_name for c in body if c.raw_name in cols]
    cleared = lines.select(*[nullify_tokens(r).alias(r) for r in raw], *keep)
    parsed = []
    for spec in body:
        r = spec.raw_name
        if r not in cols:
            value = F.lit(None)
        elif r == "datetime":
            value = wall_clock_timestamp(F.col(r), month_first=False)
        elif r in WEATHER_TEXT_RAW:
            value = F.col(r)
        else:
            value = to_double(F.col(r))
        if r in defaults and r in present_raw:
            value = F.coalesce(value, F.lit(defaults[r]))
        parsed.append(value.cast(spec.data_type).alias(spec.name))
    typed = cleared.select(*parsed, *keep)
    return typed.where(F.col("date_time").isNotNull())


__all__ = [
    "clean_flags",
    "clean_hhmm_times",
    "clean_ticket_lines",
    "clean_weather_lines",
    "coerce_numeric",
    "coerce_timestamps",
    "distinct_rows",
    "drop_invalid_keys",
    "drop_null_rows",
    "fill_defaults",
    "nullify_text_columns",
    "parse_weather_measures",
    "require_columns",
]
