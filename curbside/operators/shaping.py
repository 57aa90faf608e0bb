"""Column-shaping operators: rename, select what exists, add optional columns, project expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a fixed map; entries whose source column is absent are skipped."""
    present = {old: new for old, new in mapping.items() if old in df.columns and old != new}
    return df.withColumnsRenamed(present) if present else df


def select_existing(df: DataFrame, names: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """Keep the listed columns that exist, in list order, then the `keep` columns."""
    cols = set(df.columns)
    wanted = [n for n in names if n in cols]
    extra = [k for k in keep if k in cols and k not in wanted]
    return df.select(*wanted, *extra)


def optional_column(df: DataFrame, name: str, data_type: T.DataType | str) -> DataFrame:
    """Add `name` as an all-NULL column of `data_type` when the input lacks it."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(data_type))


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add every field of `schema` that `df` lacks as a typed NULL column (in one projection)."""
    have = set(df.columns)
    absent = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in have}
    return df.withColumns(absent) if absent else df


def computed_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Project expressions under new names."""
    return df.select(*[e.alias(n) for n, e in exprs.items()])


def spread_if_narrow(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least `min_partitions` tasks when the input has fewer partitions.

    Text cleaning is CPU-bound per row. An input stored as one large file part would be cleaned
    by a single task; this redistributes it round-robin before the heavy expressions. Inputs that
    already have enough partitions (every large input) are returned unchanged, with no shuffle.
    Defaults to the session's default parallelism.
    """
    try:
        wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (remote clients) cannot report partitions.
        return df
    return df if current >= wanted else df.repartition(wanted)
