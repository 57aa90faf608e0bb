"""The report suite saves exactly the reports; tables are created once and fit what is stored."""

from collections import Counter

import curbside.jobs as jobs
from curbside.plans.reports import REPORTS
from curbside.plans.suite import run_report_suite
from curbside.sinks.storage import new_folder
from tests.compare import rows_of


def test_report_suite_saves_each_report_whole(spark, data_root):
    folder = str(data_root / "sf0.001")
    v = spark.read.parquet(f"{folder}/violations.parquet")
    w = spark.read.parquet(f"{folder}/weather_readings.parquet")
    out = new_folder(spark, "suite-test")
    summary = {r.report: (r.path, r.rows) for r in run_report_suite(spark, v, w, out).collect()}
    assert sorted(summary) == sorted(REPORTS)
    tables = {"violations": v, "weather_readings": w}
    for name, (fn, inputs) in REPORTS.items():
        path, n = summary[name]
        direct = rows_of(fn(*[tables[t] for t in inputs]).collect())
        saved = rows_of(spark.read.parquet(path).collect())
        assert n == len(direct) and Counter(saved) == Counter(direct), name
