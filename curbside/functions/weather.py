"""Expressions over weather readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAINY = "Rainy"
DRY = "Non-Rainy"


def is_rainy(col: Column | str = "rain") -> Column:
    """True when rain is above zero; NULL rain counts as not rainy."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c > 0, F.lit(False))


def rain_label(col: Column | str = "rain") -> Column:
    """'Rainy' when rain is above zero, otherwise 'Non-Rainy' (NULL rain included)."""
    return F.when(is_rainy(col), F.lit(RAINY)).otherwise(F.lit(DRY))
