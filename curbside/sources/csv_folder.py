"""Reading a folder of CSV files into raw lines, each file bound by its own header.

Spark's CSV reader binds columns by position across all files of a read, so files whose headers are
reordered, differently cased or missing a column would be silently misaligned. This reader instead
reads every field as text without a header, finds each file's header line, normalizes its names and
binds each data line to the names of its own file. The result has the raw-line layout used by the
pipelines: the requested raw columns (NULL where a file lacks them), `source_file`, `line_no` and
`extra_fields` (values beyond the header's width, NULL when the line fits).

Only files directly in the folder whose names end in lower-case `.csv` are read. Line numbers count
records (the header is line 1), so a quoted field holding a line break does not shift them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from curbside.operators.joins import join_small
from curbside.sinks.storage import path_exists, stage_observed
from curbside.sources.csv_records import is_part, join_unfinished, records_by_block, without_quoted_fields
from curbside.sources.files import CSV_SUFFIX
from curbside.sources.headers import normalized_name


def _field_names(width: int) -> list[str]:
    return [f"_f{i}" for i in range(width)]


def _empty_lines(spark: SparkSession, raw_columns: Sequence[str]) -> DataFrame:
    fields = [T.StructField(c, T.StringType()) for c in raw_columns] + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("extra_fields", T.ArrayType(T.StringType())),
    ]
    return spark.createDataFrame([], T.StructType(fields))


def _csv_paths(folder: str | Sequence[str]) -> str | list[str]:
    if isinstance(folder, str):
        return f"{folder.rstrip('/')}/*{CSV_SUFFIX}"
    return list(folder)


def _field_count(record: F.Column) -> F.Column:
    """Fields of a record, counted on its text: commas outside quoted fields, and one more."""
    unquoted = without_quoted_fields(record)
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")


def scan_fields(spark: SparkSession, folder: str | Sequence[str]) -> DataFrame | None:
    """Every record of the folder's CSV files as an array of text fields, with file and line number.

    `field_count` is the number of fields the record really has: Spark reads an unquoted empty field as
    NULL, so a trailing empty field and a missing one look alike in `fields`. `folder` is a folder (its
    `*.csv` files are read) or an explicit list of file paths. Lines end in a line feed, with or without a
    carriage return before it. Returns None for a folder without such files and raises when the folder
    does not exist.

    Files split over tasks at any size (see curbside.sources.csv_records). The records are staged as
    Parquet under the shared folder; counts per file block (one row each) give their line numbers.
    """
    try:
        files = (
            spark.read.option("lineSep", "\n").option("pathGlobFilter", f"*{CSV_SUFFIX}")
            .option("recursiveFileLookup", "false").text(_csv_paths(folder))
        )
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND" or not isinstance(folder, str) or not path_exists(spark, folder):
            raise
        return None
    lines = files.select(
        "value",
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_modified"),
    )
    found = records_by_block(lines).withColumn("field_count", _field_count(F.col("record")))
    staged, seen, _ = stage_observed(
        found, spark, "csv-records",
        {"widest": F.max(F.when(~is_part(), F.col("field_count"))), "parts": F.count_if(is_part())},
    )
    records, widest = staged.where(~is_part()).drop("unfinished"), seen["widest"] or 1
    if seen["parts"]:
        joined = join_unfinished(staged.where(is_part())).withColumn("field_count", _field_count(F.col("record")))
        widest = max(widest, joined.agg(F.max("field_count")).first()[0])
        records = records.unionByName(joined)

    blocks = staged.groupBy("source_file", "_block").agg(F.max("_number").alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("source_file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = join_small(records, blocks, ["source_file", "_block"], "inner")

    names = _field_names(widest)
    text = F.regexp_replace("record", r"\r\z", "")
    options = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
    parsed = F.from_csv(text, ", ".join(f"{n} string" for n in names), options)
    return numbered.select(
        parsed.alias("_parsed"), "field_count", "source_file",
        (F.col("_offset") + F.col("_number")).cast("int").alias("line_no"), "_modified",
    ).select(F.array(*[F.col("_parsed")[n] for n in names]).alias("fields"), "field_count", "source_file", "line_no", "_modified")


def _present_fields() -> F.Column:
    """The record's fields up to its field count, empty fields as ''."""
    upto = F.slice("fields", 1, F.least(F.col("field_count"), F.size("fields")))
    return F.transform(upto, lambda f: F.coalesce(f, F.lit("")))


def csv_listing(scanned: DataFrame, folder_label: str) -> DataFrame:
    """One row per file read: file_name, folder, header (its first line) and modified_at."""
    heads = scanned.where(F.col("line_no") == 1)
    return heads.select(
        F.col("source_file").alias("file_name"),
        F.lit(folder_label).alias("folder"),
        F.concat_ws(",", _present_fields()).alias("header"),
        F.col("_modified").alias("modified_at"),
    )


def read_csv_lines(
    spark: SparkSession,
    folder: str | Sequence[str],
    raw_columns: Sequence[str],
    folder_label: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read a folder of headered CSV files into (raw lines, file listing).

    `folder` may also be an explicit list of CSV file paths (as an incremental load passes the
    files of one batch). Every value stays text, exactly as written (missing-value tokens are handled later by the
    cleaning steps). Quoted fields may hold line breaks; large files still split over tasks.
    """
    if folder_label is not None:
        label = folder_label
    elif isinstance(folder, str):
        label = folder.rstrip("/").rsplit("/", 1)[-1]
    else:
        label = ""
    scanned = scan_fields(spark, folder)
    if scanned is None:
        empty_listing = spark.createDataFrame(
            [], "file_name string, folder string, header string, modified_at timestamp"
        )
        return _empty_lines(spark, raw_columns), empty_listing
    listing = csv_listing(scanned, label)
    headers = scanned.where(F.col("line_no") == 1).select(
        "source_file",
        F.transform(_present_fields(), lambda f: normalized_name(f)).alias("names"),
        F.col("field_count").alias("_header_fields"),
    )
    clash = headers.where(F.size(F.array_distinct("names")) < F.size("names")).limit(1).collect()
    if clash:
        raise ValueError(f"{clash[0].source_file}: header fields collide after normalization")
    body = join_small(scanned.where(F.col("line_no") > 1), headers.drop("_header_fields"), "source_file", "inner")
    width = F.size("names")
    values = []
    for c in raw_columns:
        pos = F.array_position("names", F.lit(c))
        values.append(F.when(pos > 0, F.element_at("fields", pos.cast("int"))).alias(c))
    beyond = F.transform(
        F.slice("fields", width + 1, F.greatest(F.col("field_count") - width, F.lit(1))),
        lambda f: F.coalesce(f, F.lit("")),
    )
    extra = F.when(F.col("field_count") > width, beyond).alias("extra_fields")
    lines = body.select(*values, "source_file", "line_no", extra)
    return lines, listing
