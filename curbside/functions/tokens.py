"""Text values that stand for a missing value in the raw CSV exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value markers of the pandas 2.x CSV reader defaults; compared exactly, no trimming.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nullify_tokens(col: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the text equals a missing-value token, else the text unchanged.

    A byte-length test (constant time) runs first, so long values skip the set lookup. For a
    column given by name the test is built as one SQL expression, which keeps plan construction
    cheap when it is applied to dozens of columns.
    """
    longest = max(len(t.encode("utf-8")) for t in tokens)
    if isinstance(col, str):
        name = "`" + col.replace("`", "``") + "`"
        listed = ", ".join(_sql_text(t) for t in tokens)
        return F.expr(
            f"CASE WHEN octet_length({name}) <= {longest} AND {name} IN ({listed}) "
            f"THEN CAST(NULL AS STRING) ELSE {name} END"
        )
    is_token = (F.octet_length(col) <= longest) & col.isin(*tokens)
    return F.when(is_token, F.lit(None).cast("string")).otherwise(col)
