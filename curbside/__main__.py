"""Run one job from the command line.

    python -m curbside <job> <tables folder> [--output <path>]
    spark-submit --py-files curbside.zip --conf spark.checkpoint.dir=<shared folder> curbside/__main__.py <job> <tables folder>

Without --output the first rows are shown; with it the result is written as Parquet. `--list`
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

import curbside.jobs as jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="curbside", description="Run a curbside job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. monthly_tickets_by_agency")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(job_names())}")
    spark = SparkSession.builder.appName(f"curbside-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
