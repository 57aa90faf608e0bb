"""The two load pipelines, built from the source, cleaning and sink operators.

Ticket load: lines of the chosen files -> bound by each file's header -> lines wider than their
header dropped -> cleaned and typed -> exact repeats removed -> validated -> appended.

Weather load: lines of the chosen files -> bound by each file's header -> cleaned and typed ->
lines without a timestamp dropped -> defaults filled -> exact repeats removed -> numbered after
the stored ids -> appended.

Both take raw line DataFrames (see curbside.sources.raw_lines), so they run the same over landed
line tables and over CSV folders read with curbside.sources.csv_folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.numbers import to_whole_number
from curbside.functions.tokens import nullify_tokens
from curbside.operators.cleaning import (
    TICKET_REQUIRED_RAW,
    WEATHER_REQUIRED_RAW,
    clean_ticket_lines,
    clean_weather_lines,
    distinct_rows,
)
from curbside.operators.joins import join_small
from curbside.operators.shaping import spread_if_narrow
from curbside.schemas import (
    TICKET_FOLDER,
    TICKET_RAW_COLUMNS,
    WEATHER_FOLDER,
    WEATHER_RAW_COLUMNS,
    ticket_names,
    weather_names,
)
from curbside.sinks.storage import stage
from curbside.sinks.tables import LoadResult, append_tickets, append_weather
from curbside.sources.files import chosen_files, is_loadable_name
from curbside.sources.headers import columns_present, header_columns
from curbside.sources.raw_lines import bind_to_headers


def assert_required_headers(listing: DataFrame, folder: str, required: tuple[str, ...]) -> None:
    """Fail when a chosen file's header lacks a column the cleaning reads unconditionally."""
    cols = header_columns(chosen_files(listing, folder))
    have = cols.groupBy("file_name").agg(F.collect_set("column_name").alias("names"))
    missing = [F.when(~F.array_contains("names", r), F.lit(r)) for r in required]
    lacking = (
        have.select("file_name", F.array_compact(F.array(*missing)).alias("missing"))
        .where(F.size("missing") > 0)
        .limit(5)
        .collect()
    )
    if lacking:
        detail = "; ".join(f"{r.file_name} lacks {', '.join(r.missing)}" for r in lacking)
        raise ValueError(f"input file header incomplete: {detail}")


def ticket_lines_read(lines: DataFrame, listing: DataFrame, folder: str = TICKET_FOLDER) -> DataFrame:
    """Lines of the chosen ticket files, each bound to its own file's header names.

    The file-name rule is pushed into the scan of the lines; the join with the chosen files'
    headers then keeps only lines of files that belong to the folder.
    """
    named = spread_if_narrow(lines.where(is_loadable_name("source_file")))
    return bind_to_headers(named, listing, folder, TICKET_RAW_COLUMNS)


def fitting_lines(lines: DataFrame) -> DataFrame:
    """Drop lines holding more fields than their file's header (extra_fields non-NULL)."""
    if "extra_fields" not in lines.columns:
        return lines
    return lines.where(F.col("extra_fields").isNull())


def clean_ticket_export(
    lines: DataFrame, listing: DataFrame, folder: str = TICKET_FOLDER, check_headers: bool = True
) -> DataFrame:
    """Raw ticket lines + file listing -> the distinct typed 29-column ticket rows."""
    if check_headers:
        assert_required_headers(listing, folder, TICKET_REQUIRED_RAW)
    read = fitting_lines(ticket_lines_read(lines, listing, folder))
    return distinct_rows(clean_ticket_lines(read), ticket_names())


def weather_lines_read(lines: DataFrame, listing: DataFrame, folder: str = WEATHER_FOLDER) -> DataFrame:
    """Lines of the chosen weather files, each bound to its own file's header names."""
    named = spread_if_narrow(lines.where(is_loadable_name("source_file")))
    return bind_to_headers(named, listing, folder, WEATHER_RAW_COLUMNS)


def clean_weather_before_dedup(
    lines: DataFrame, listing: DataFrame, folder: str = WEATHER_FOLDER, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Raw weather lines + listing -> cleaned, filled readings, one per line with a timestamp."""
    present = columns_present(listing, folder)
    return clean_weather_lines(weather_lines_read(lines, listing, folder), present=present, keep=keep)


def clean_weather_export(
    lines: DataFrame, listing: DataFrame, folder: str = WEATHER_FOLDER, check_headers: bool = True
) -> DataFrame:
    """Raw weather lines + file listing -> the distinct typed readings (23 columns, no id)."""
    if check_headers:
        assert_required_headers(listing, folder, WEATHER_REQUIRED_RAW)
    return distinct_rows(clean_weather_before_dedup(lines, listing, folder), weather_names(False))


def load_tickets(spark: SparkSession, lines: DataFrame, listing: DataFrame, table: str) -> LoadResult:
    """Clean the ticket export and append it to `table`; fails with nothing written on bad keys."""
    return append_tickets(spark, clean_ticket_export(lines, listing), table)


def load_weather(spark: SparkSession, lines: DataFrame, listing: DataFrame, table: str) -> LoadResult:
    """Clean the weather files and append them to `table` with ids after the stored ones."""
    return append_weather(spark, clean_weather_export(lines, listing), table)


def ticket_quarantine(
    lines: DataFrame, listing: DataFrame, folder: str = TICKET_FOLDER, spark: SparkSession | None = None
) -> DataFrame:
    """Every raw ticket line the load does not turn into a row, with the first reason that applies.

    Reasons, in order: skipped_file (its file is not read), too_many_fields, bad_id (no numeric
    id), duplicate (an earlier line, by source_file then line_no, gives the same cleaned row).
    Each line gets one long order key (its file's rank among the chosen files, from the small
    file listing, then its line number), so the earliest line of each cleaned row is a grouped
    minimum of that key: a hash aggregation, partial on the map side, so a row copied many times
    does not gather in one task. Only rows whose 64-bit fingerprint repeats are grouped; the others of
    them are anti-joined against those minima on the unique key. With a session given, the cleaned lines are staged once under the shared folder,
    so the grouping and the anti join do not both redo the cleaning.
    """
    ranked = chosen_files(listing, folder).select(
        F.col("file_name").alias("source_file"),
        F.dense_rank().over(Window.orderBy("file_name")).cast("long").alias("_file_rank"),
    )
    tagged = join_small(spread_if_narrow(lines), ranked, "source_file", "left")
    extra = F.col("extra_fields").isNotNull() if "extra_fields" in lines.columns else F.lit(False)
    reason = (
        F.when(F.col("_file_rank").isNull(), F.lit("skipped_file"))
        .when(extra, F.lit("too_many_fields"))
        .when(to_whole_number(nullify_tokens("objectid")).isNull(), F.lit("bad_id"))
    )
    order_key = F.col("_file_rank") * F.lit(1 << 32) + F.col("line_no").cast("long")
    tagged = tagged.withColumns({"reason": reason, "_order": order_key})
    early = tagged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
    candidates = bind_to_headers(
        tagged.where(F.col("reason").isNull()).drop("_file_rank", "reason"), listing, folder, TICKET_RAW_COLUMNS
    )
    cleaned = clean_ticket_lines(candidates, keep=("source_file", "line_no", "_order"))
    if spark is not None:
        cleaned = stage(cleaned, spark, "quarantine")
    # Equal rows have equal fingerprints; only rows whose fingerprint repeats are compared in full.
    printed = cleaned.withColumn("_print", F.xxhash64(*ticket_names()))
    again = printed.groupBy("_print").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_print")
    repeated = join_small(printed, again, "_print", "left_semi")
    firsts = repeated.groupBy(*ticket_names()).agg(F.min("_order").alias("_order")).select("_order")
    dups = (
        repeated.select("source_file", "line_no", "_order")
        .join(firsts, "_order", "left_anti")
        .select("source_file", "line_no", F.lit("duplicate").alias("reason"))
    )
    return early.unionByName(dups)


def load_ticket_folder(spark: SparkSession, csv_folder: str, table: str) -> LoadResult:
    """Read a folder of ticket CSV files (each bound by its own header) and load it into `table`."""
    from curbside.sources.csv_folder import read_csv_lines

    lines, listing = read_csv_lines(spark, csv_folder, TICKET_RAW_COLUMNS, TICKET_FOLDER)
    return load_tickets(spark, lines, listing, table)


def load_weather_folder(spark: SparkSession, csv_folder: str, table: str) -> LoadResult:
    """Read a folder of monthly weather CSV files and append them to `table` with new ids."""
    from curbside.sources.csv_folder import read_csv_lines

    lines, listing = read_csv_lines(spark, csv_folder, WEATHER_RAW_COLUMNS, WEATHER_FOLDER)
    return load_weather(spark, lines, listing, table)
