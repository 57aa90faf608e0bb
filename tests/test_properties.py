"""Properties: results do not depend on partitioning, and counting shortcuts equal brute force."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import curbside.jobs as jobs
from curbside.plans import reports
from tests.compare import rows_of


def test_reports_do_not_depend_on_partition_count(spark, data_root):
    v = spark.read.parquet(str(data_root / "sf0.001" / "violations.parquet"))
    w = spark.read.parquet(str(data_root / "sf0.001" / "weather_readings.parquet"))
    for fn, args in [
        (reports.monthly_tickets_by_agency, 1),
        (reports.monthly_speeding_fines, 1),
        (reports.accidents_by_weather, 2),
        (reports.monthly_precipitation, 0),
    ]:
        def run(parts):
            vv, ww = v.repartition(parts), w.repartition(parts)
            inputs = {0: [ww], 1: [vv], 2: [vv, ww]}[args]
            return rows_of(fn(*inputs).collect())
        assert run(1) == run(7)


def test_totals_add_up(spark, data_root):
    folder = str(data_root / "sf0.01")
    v = spark.read.parquet(f"{folder}/violations.parquet")
    q1 = sum(r.total_tickets for r in jobs.monthly_tickets_by_agency(spark, folder).collect())
    q4 = sum(r.avg_tickets_per_hour for r in jobs.tickets_by_hour(spark, folder).collect())
    assert q1 == v.count()
    assert q4 == v.where("issue_time is not null").count()


days = st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 1, 6))
ticket_rows = st.lists(st.tuples(st.one_of(st.none(), days), st.booleans()), max_size=25)
reading_rows = st.lists(
    st.tuples(days, st.integers(0, 23), st.one_of(st.none(), st.sampled_from([0.0, 0.1, 2.5]))), max_size=25
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ticket_rows, reading_rows)
def test_pair_counts_equal_brute_force(spark, tickets, readings):
    t = spark.createDataFrame(
        [(i, d, a) for i, (d, a) in enumerate(tickets)], "ticket_id bigint, issue_date date, accident boolean"
    )
    w = spark.createDataFrame(
        [(i, dt.datetime.combine(d, dt.time(h)), r) for i, (d, h, r) in enumerate(readings)],
        "record_id bigint, date_time timestamp_ntz, rain double",
    )
    wet_pairs = sum(1 for d, _ in tickets for rd, _, r in readings if d == rd and r is not None and r > 0)
    assert reports.tickets_during_rain(t, w).first()[0] == wet_pairs
    labels = Counter(
        ("Rainy" if (r is not None and r > 0) else "Non-Rainy")
        for d, acc in tickets if acc for rd, _, r in readings if d == rd
    )
    assert dict(tuple(r) for r in reports.accidents_by_weather(t, w).collect()) == dict(labels)


def test_loads_do_not_depend_on_line_order_or_partitioning(spark, data_root):
    from pyspark.sql import functions as F

    from curbside.plans.pipelines import clean_ticket_export, clean_weather_export

    folder = data_root / "sf0.001"
    listing = spark.read.parquet(str(folder / "source_files.parquet"))
    tickets = spark.read.parquet(str(folder / "ticket_rows.parquet"))
    weather = spark.read.parquet(str(folder / "weather_rows.parquet"))
    for clean, lines in ((clean_ticket_export, tickets), (clean_weather_export, weather)):
        as_is = rows_of(clean(lines, listing).collect())
        shuffled = lines.orderBy(F.rand(7)).repartition(5)
        reordered = shuffled.select(*reversed(lines.columns))
        assert Counter(rows_of(clean(reordered, listing.orderBy(F.rand(3))).collect())) == Counter(as_is)
