"""Landed raw lines: one row per data line of an input file, values as text under header names.

A raw line table holds the export's columns (text, bound by each file's own header names), plus
`source_file`, `line_no` and, for ticket exports, `extra_fields` (values beyond the header's
width, NULL when the line fits). The CSV reader in `curbside.sources.csv_folder` produces the
same layout from a folder of files, so every operator downstream works on either.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.joins import join_small
from curbside.sources.headers import file_columns


# Files whose header table may be broadcast (one row of about 30 names each, roughly 15 MB at the
# limit). A larger listing is joined by shuffling on the file name; adaptive execution splits a
# file that holds a large share of the lines.
HEADER_BROADCAST_FILES = 20_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bind_to_headers(
    lines: DataFrame, listing: DataFrame, folder: str, raw_columns: Iterable[str]
) -> DataFrame:
    """Give each line only the columns its own file's header names; other columns become NULL.

    A file whose header spells a column differently ('Sea Level Pressure') or lacks it has no value
    for it, whatever the line holds. Lines of files missing from the listing are dropped.
    """
    present = file_columns(listing, folder)
    joined = join_small(lines, present, "source_file", "inner", max_rows=HEADER_BROADCAST_FILES)
    bound = [
        F.when(F.array_contains("header_names", c), F.col(c)).alias(c)
        for c in raw_columns
        if c in lines.columns
    ]
    rest = [c for c in lines.columns if c not in set(raw_columns)]
    return joined.select(*rest, *bound)


STORED_TABLES = ("violations", "weather_readings", "ticket_rows", "weather_rows", "source_files")


def register_tables(spark: SparkSession, folder: str, names: Iterable[str] = STORED_TABLES) -> list[str]:
    """Register the folder's tables as temporary views under their own names; return the names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return list(names)


def query_tables(spark: SparkSession, folder: str, sql: str, names: Iterable[str] = STORED_TABLES) -> DataFrame:
    """Run Spark SQL over the folder's tables, each visible under its own name."""
    register_tables(spark, folder, names)
    return spark.sql(sql)
