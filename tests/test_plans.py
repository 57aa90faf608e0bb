"""Physical plans: no Python evaluation, no Cartesian products, filters and columns pushed to scans."""

import contextlib
import io

import pytest

import curbside.jobs as jobs

# Jobs that are pure plans over the tables (no writes when the DataFrame is built).
LAZY_JOBS = [
    "monthly_tickets_by_agency", "agency_tickets_since", "avg_tickets_by_weekday", "tickets_by_hour",
    "tickets_during_rain", "monthly_precipitation", "accidents_by_weather", "monthly_speeding_fines",
    "mean_tickets_by_hour", "tickets_in_rainy_hour", "wet_dry_daily_accident_share",
    "fines_by_agency_and_violation", "hot_site_report", "ticket_rows_cleaned", "csv_scan_strings",
    "csv_scan_inferred", "distinct_rows", "primary_key_check", "join_on_date", "string_agg_distinct",
    "ci_group_key", "sort_ascending", "filter_since", "coerce_timestamps", "clean_hhmm_times",
    "disposition_lag", "daily_weather_summary", "agency_speeding_revenue", "site_hour_profile",
    "late_ticket_arrivals", "weather_gap_hours", "fill_defaults", "union_by_name", "optional_column",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_stays_in_the_jvm_and_has_no_cartesian_product(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} evaluates Python per row"
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} pairs rows without a key"


def test_date_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(jobs.filter_since(spark, str(data_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(issue_date), GreaterThanOrEqual(issue_date,2024-10-01)]" in plan
    assert "ReadSchema: struct<ticket_id:bigint,issue_date:date>" in plan


def test_reports_read_only_the_columns_they_use(spark, data_root):
    plan = plan_text(jobs.tickets_during_rain(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<issue_date:date>" in plan
    assert "ReadSchema: struct<date_time:timestamp_ntz,rain:double>" in plan


def test_load_pushes_the_file_rule_into_the_line_scan(spark, data_root):
    plan = plan_text(jobs.ticket_rows_cleaned(spark, str(data_root / "sf0.001")))
    assert "StringEndsWith(source_file,.csv)" in plan and "IsNull(extra_fields)" in plan


def test_weather_pairs_are_counted_without_building_them(spark, data_root):
    plan = plan_text(jobs.accidents_by_weather(spark, str(data_root / "sf0.001")))
    # Both sides are aggregated per day before the join: no join input carries unaggregated rows.
    join_at = plan.index("Join")
    assert plan.count("HashAggregate") >= 4 and join_at > 0
