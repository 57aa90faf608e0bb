"""Running the eight reports as one job that saves each result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans.reports import REPORTS


def run_report_suite(
    spark: SparkSession,
    tickets: DataFrame,
    readings: DataFrame,
    out_folder: str,
    parallel: int = 4,
) -> DataFrame:
    """Compute every report and save it as Parquet under `out_folder/<report name>`.

    The reports are independent, so they are submitted from a few threads at once and share the
    cluster instead of queueing behind one another. Returns one row per report: its name, where
    it was saved and how many rows it has, read back from the saved files.
    """
    tables = {"violations": tickets, "weather_readings": readings}

    def save(item):
        name, (fn, inputs) = item
        path = f"{out_folder}/{name}"
        fn(*[tables[t] for t in inputs]).write.mode("errorifexists").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        saved = list(pool.map(save, REPORTS.items()))
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
        )
        for name, path in saved
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
