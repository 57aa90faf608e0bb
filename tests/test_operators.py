"""Shaping and grouping operators on small inputs."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.operators.grouping import avg_of_counts, count_all, spelling_groups, string_agg_distinct, sum_by_keys
from curbside.operators.joins import join_on_date, join_small
from curbside.operators.shaping import (
    add_missing_columns,
    computed_columns,
    optional_column,
    rename_columns,
    select_existing,
    spread_if_narrow,
)


def test_rename_skips_absent_names(spark):
    df = spark.createDataFrame([("1", "x")], "objectid string, location string")
    out = rename_columns(df, {"objectid": "ticket_id", "gis_last_mod_dttm": "last_modified"})
    assert out.columns == ["ticket_id", "location"]


def test_select_existing_keeps_list_order(spark):
    df = spark.createDataFrame([("a", "b", "c", 1)], "ward string, location string, objectid string, line_no int")
    out = select_existing(df, ["objectid", "issue_date", "location"], keep=["line_no"])
    assert out.columns == ["objectid", "location", "line_no"]


def test_optional_and_missing_columns_are_typed_nulls(spark):
    df = spark.createDataFrame([("a",)], "x string")
    out = optional_column(df, "last_modified", "timestamp_ntz")
    assert out.schema["last_modified"].dataType == T.TimestampNTZType()
    schema = T.StructType([T.StructField("x", T.StringType()), T.StructField("n", T.DoubleType())])
    assert add_missing_columns(df, schema).first().n is None


def test_computed_columns(spark):
    df = spark.createDataFrame([(100.0, 40.0), (None, 1.0)], "fine double, paid double")
    out = computed_columns(df, {"unpaid": F.col("fine") - F.col("paid")})
    assert [r.unpaid for r in out.collect()] == [60.0, None]


def test_narrow_inputs_are_spread_and_wide_ones_left_alone(spark):
    one = spark.range(100).coalesce(1)
    assert spread_if_narrow(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(100, numPartitions=6)
    assert spread_if_narrow(many, 4).rdd.getNumPartitions() == 6


def test_count_all_gives_zero_on_empty_input(spark):
    assert count_all(spark.range(0)).first()[0] == 0


def test_sum_is_null_for_a_group_of_nulls(spark):
    df = spark.createDataFrame([("a", 1.5), ("a", None), ("b", None), (None, 2.0)], "k string, v double")
    got = {r.k: r.total for r in sum_by_keys(df, ["k"], {"total": "v"}).collect()}
    assert got == {"a": 1.5, "b": None, None: 2.0}


def test_average_of_counts_ignores_absent_groups(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("x", 2), ("y", 5)], "k string, d int")
    got = {r.k: (r.avg_tickets, r.days) for r in avg_of_counts(df, ["k", "d"], ["k"]).collect()}
    assert got == {"x": (1.5, 2), "y": (1.0, 1)}


def test_distinct_texts_joined_ignoring_case(spark):
    df = spark.createDataFrame(
        [("a", "Red Light"), ("a", "RED LIGHT"), ("a", "Blocking"), ("b", None)], "k string, t string"
    )
    got = {r.k: r.d for r in string_agg_distinct(df, ["k"], "t", "d").collect()}
    assert got == {"a": "Blocking; RED LIGHT", "b": None}


def test_spelling_groups(spark):
    df = spark.createDataFrame(
        [("CENTRAL PATROL",), ("Central Patrol",), ("CENTRÁL PATROL",), (None,), ("EAST",)], "n string"
    )
    got = {r.first_spelling: (r.spellings, r.tickets) for r in spelling_groups(df, "n").collect()}
    assert got == {
        "CENTRAL PATROL": (["CENTRAL PATROL", "CENTRÁL PATROL", "Central Patrol"], 3),
        "EAST": (["EAST"], 1),
        None: ([], 1),
    }


def test_date_join_pairs_every_reading_of_the_day(spark):
    t = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1)), (2, None), (3, dt.date(2024, 1, 2))], "ticket_id bigint, issue_date date"
    )
    w = spark.createDataFrame(
        [(10, dt.datetime(2024, 1, 1, 0), 0.0), (11, dt.datetime(2024, 1, 1, 23), 1.0), (12, dt.datetime(2024, 1, 3), 0.0)],
        "record_id bigint, date_time timestamp_ntz, rain double",
    )
    assert sorted((r.ticket_id, r.record_id) for r in join_on_date(t, w).collect()) == [(1, 10), (1, 11)]


def test_small_side_over_the_limit_is_not_broadcast(spark):
    big = spark.range(50).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert join_small(big, small, "k", max_rows=5).count() == 10
    assert join_small(big, small, "k", max_rows=50).count() == 10


def test_sql_over_the_stored_tables(spark, data_root):
    from curbside.sources.raw_lines import query_tables

    folder = str(data_root / "sf0.001")
    got = query_tables(spark, folder, "SELECT count(*) AS n FROM violations WHERE accident").first().n
    assert got == spark.read.parquet(f"{folder}/violations.parquet").where("accident").count()


def test_command_line_lists_every_job():
    from curbside.__main__ import job_names

    names = job_names()
    assert "monthly_tickets_by_agency" in names and "ticket_load" in names and "new_database" not in names


def test_command_line_writes_a_job_result(spark, data_root, scratch):
    from curbside.__main__ import main

    out = scratch / "hours"
    main(["tickets_by_hour", str(data_root / "sf0.001"), "--output", str(out)])
    saved = sorted(tuple(r) for r in spark.read.parquet(str(out)).collect())
    import curbside.jobs as jobs

    direct = sorted(tuple(r) for r in jobs.tickets_by_hour(spark, str(data_root / "sf0.001")).collect())
    assert saved == direct
