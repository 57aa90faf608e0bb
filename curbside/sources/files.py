"""Which input files a load reads.

A load reads the files of one input folder whose names end in lower-case '.csv' and that lie
directly in that folder: '.CSV', '.txt' and anything in a sub-folder are left out. The rule is an
expression over file names so that it applies equally to a listing table and to scanned lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"


def is_loadable_name(col: Column | str) -> Column:
    """True for a name ending in lower-case '.csv' with no '/' (not inside a sub-folder)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.endswith(CSV_SUFFIX) & ~c.contains("/")


def chosen_files(listing: DataFrame, folder: str) -> DataFrame:
    """The rows of a file listing (file_name, folder, ...) that a load of `folder` reads."""
    return listing.where((F.col("folder") == folder) & is_loadable_name("file_name"))


def skipped_files(listing: DataFrame, folder: str) -> DataFrame:
    """The rows of a file listing for `folder` that a load leaves out."""
    return listing.where((F.col("folder") == folder) & ~is_loadable_name("file_name"))
