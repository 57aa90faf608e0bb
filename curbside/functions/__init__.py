"""Column expressions used by the operators: all built from native Spark functions."""
from curbside.functions.numbers import (
    DECIMAL_NUMBER,
    is_decimal_number,
    round_half_up,
    to_double,
    to_whole_number,
)
from curbside.functions.temporal import (
    calendar_date,
    day_name,
    day_number,
    hhmm_seconds,
    hour_of_seconds,
    hour_start,
    wall_clock_timestamp,
)
from curbside.functions.text import ci_contains, ci_key, contains_all, contains_none
from curbside.functions.tokens import NULL_TOKENS, nullify_tokens
from curbside.functions.weather import is_rainy, rain_label

__all__ = [
    "DECIMAL_NUMBER",
    "NULL_TOKENS",
    "calendar_date",
    "ci_contains",
    "ci_key",
    "contains_all",
    "contains_none",
    "day_name",
    "day_number",
    "hhmm_seconds",
    "hour_of_seconds",
    "hour_start",
    "is_decimal_number",
    "is_rainy",
    "nullify_tokens",
    "rain_label",
    "round_half_up",
    "to_double",
    "to_whole_number",
    "wall_clock_timestamp",
]
