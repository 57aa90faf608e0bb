"""Header handling: each file is bound by its own header, whatever its case, spacing or order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.sources.files import chosen_files


def normalize_name(name: str) -> str:
    """Lower-case a header field and turn each space into '_'; nothing is trimmed."""
    return name.lower().replace(" ", "_")


def normalized_name(col: Column | str) -> Column:
    """Column form of normalize_name."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def header_columns(listing: DataFrame) -> DataFrame:
    """One row per file and header field: file_name, position (1-based), raw_name, column_name.

    Headers are split on commas. The result has one row per header field, so it grows with the
    number of files, not with their contents.
    """
    fields = listing.select(
        "file_name", F.posexplode(F.split(F.col("header"), ",", -1)).alias("pos", "raw_name")
    )
    return fields.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalized_name("raw_name").alias("column_name"),
    )


def header_collisions(columns: DataFrame) -> DataFrame:
    """Files in which two header fields normalize to the same column name."""
    return (
        columns.groupBy("file_name", "column_name")
        .agg(F.count("*").alias("fields"), F.sort_array(F.collect_list("raw_name")).alias("raw_names"))
        .where(F.col("fields") > 1)
    )


def assert_no_collisions(columns: DataFrame) -> None:
    """Raise when any header would give two columns the same name."""
    clash = header_collisions(columns).limit(5).collect()
    if clash:
        detail = "; ".join(f"{r.file_name}: {r.raw_names} -> {r.column_name}" for r in clash)
        raise ValueError(f"header fields collide after normalization: {detail}")


def file_columns(listing: DataFrame, folder: str) -> DataFrame:
    """One row per chosen file of `folder`: source_file and the array of its normalized names."""
    cols = header_columns(chosen_files(listing, folder))
    return cols.groupBy(F.col("file_name").alias("source_file")).agg(
        F.collect_set("column_name").alias("header_names")
    )


def columns_present(listing: DataFrame, folder: str) -> set[str]:
    """Normalized column names that at least one chosen file of `folder` has.

    The result is bounded by the width of the headers (a few dozen names), not by the number of
    files or lines, so it is collected to the driver.
    """
    cols = header_columns(chosen_files(listing, folder))
    return {r.column_name for r in cols.select("column_name").distinct().collect()}
