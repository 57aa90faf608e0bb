"""Text comparison that ignores case and accents, as the reports require.

Spark compares strings byte for byte by default. The reports instead group, match and sort names
and descriptions regardless of case and accents ('North Patrol' equals 'NORTH PATROL' and
'NÖRTH PATROL'), so they use Spark's ICU collation UNICODE_CI_AI, evaluated inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INSENSITIVE = "UNICODE_CI_AI"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ci_key(col: Column | str) -> Column:
    """The text under a case- and accent-insensitive collation; use it as a group or sort key."""
    return F.collate(_c(col), INSENSITIVE)


def ci_contains(col: Column | str, term: str) -> Column:
    """True when the text contains term, ignoring case and accents; NULL for NULL text."""
    return F.contains(ci_key(col), F.collate(F.lit(term), INSENSITIVE))


def contains_all(col: Column | str, terms: Iterable[str]) -> Column:
    """True when the text contains every term, in any order; NULL text is never kept."""
    c = _c(col)
    test = c.isNotNull()
    for term in terms:
        test = test & ci_contains(c, term)
    return F.coalesce(test, F.lit(False))


def contains_none(col: Column | str, terms: Iterable[str]) -> Column:
    """True when the text contains none of the terms; NULL text is never kept."""
    c = _c(col)
    test = c.isNotNull()
    for term in terms:
        test = test & ~ci_contains(c, term)
    return F.coalesce(test, F.lit(False))
