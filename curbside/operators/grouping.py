"""Grouping operators: counts, sums, averages of counts, distinct-text lists and spelling groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.text import ci_key


def count_all(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows; 0 (not NULL, not empty) for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by_keys(df: DataFrame, keys: Sequence[str | Column], name: str = "total_tickets") -> DataFrame:
    """One row per distinct key combination (NULL a value of its own) with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_keys(df: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, str]) -> DataFrame:
    """One row per key combination with the sum of each measure (output name -> input column)."""
    return df.groupBy(*keys).agg(*[F.sum(src).alias(out) for out, src in measures.items()])


def avg_of_counts(
    df: DataFrame,
    fine_keys: Sequence[str | Column],
    coarse_keys: Sequence[str],
    avg_name: str = "avg_tickets",
    groups_name: str | None = "days",
) -> DataFrame:
    """Count rows per fine group, then average those counts per coarse group.

    Only fine groups that have rows take part: absent combinations are not zeros. The coarse
    keys must be columns of the fine grouping.
    """
    fine = df.groupBy(*fine_keys).agg(F.count(F.lit(1)).alias("_rows"))
    aggs = [F.avg("_rows").alias(avg_name)]
    if groups_name:
        aggs.append(F.count(F.lit(1)).alias(groups_name))
    return fine.groupBy(*coarse_keys).agg(*aggs)


def string_agg_distinct(
    df: DataFrame,
    keys: Sequence[str],
    text: str,
    out: str,
    separator: str = "; ",
) -> DataFrame:
    """Per group, the distinct non-NULL texts (ignoring case and accents), sorted, joined.

    Texts are first reduced to one row per (group, text key) with a partial aggregation, so a
    group's list is built from its distinct values only, never from its raw rows. Each text shows
    its smallest spelling. A group without any text gets NULL.
    """
    exact = df.groupBy(*keys, F.col(text).alias("_exact")).agg(F.count(F.lit(1)).alias("_rows"))
    distinct = exact.groupBy(*keys, ci_key("_exact").alias("_text_key")).agg(F.min("_exact").alias("_spelling"))
    joined = F.expr(f"listagg(_spelling, '{separator}') WITHIN GROUP (ORDER BY _text_key)")
    return distinct.groupBy(*keys).agg(joined.alias(out))


def spelling_groups(df: DataFrame, col: str, count_name: str = "tickets") -> DataFrame:
    """Group values equal when compared ignoring case and accents (NULL one group).

    Returns first_spelling (smallest exact spelling), spellings (distinct exact spellings sorted
    by exact text) and the group's row count. Built from distinct spellings, not from raw rows.
    """
    per_spelling = df.groupBy(F.col(col).alias("_spelling")).agg(F.count(F.lit(1)).alias("_rows"))
    per_spelling = per_spelling.withColumn("_key", ci_key("_spelling"))
    grouped = per_spelling.groupBy("_key").agg(
        F.sort_array(F.collect_list("_spelling")).alias("spellings"),
        F.sum("_rows").alias(count_name),
    )
    return grouped.select(
        F.get(F.col("spellings"), 0).alias("first_spelling"),
        "spellings",
        F.col(count_name).cast("bigint").alias(count_name),
    )
