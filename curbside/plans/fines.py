"""Missing fines filled in, and how much of each month's fines will finally be paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import join_small


def amount(column: str) -> Column:
    """A stored amount, NULL where it is NaN."""
    return F.when(~F.isnan(column), F.col(column))


def usual_fines(counts: DataFrame, *keys: str) -> DataFrame:
    """The most common fine per key, the smallest of several, from counts of code, month and fine."""
    per_fine = counts.groupBy(*keys, "fine").agg(F.sum("tickets").alias("tickets"))
    best = per_fine.groupBy(*keys).agg(F.min(F.struct(-F.col("tickets"), "fine")).alias("best"))
    return best.select(*keys, F.col("best.fine").alias("usual_" + keys[-1]))


def repair_fines(tickets: DataFrame) -> DataFrame:
    """Every ticket with its fine, a missing one filled in: ticket_id, violation_code, issue_date,
    fine_amount and repaired.

    It becomes the most common stored fine for the same code in the month of issue or, if there is none,
    for the code at any time. A ticket whose code is NULL or has no fine at all keeps none.
    """
    month = F.trunc("issue_date", "month")
    narrow = tickets.select("ticket_id", "violation_code", "issue_date", month.alias("month"), amount("fine_amount").alias("fine"))
    counts = (
        narrow.where("violation_code IS NOT NULL AND fine IS NOT NULL")
        .groupBy("violation_code", "month", "fine").agg(F.count(F.lit(1)).alias("tickets")).checkpoint()
    )
    filled = join_small(narrow, usual_fines(counts.where("month IS NOT NULL"), "violation_code", "month"), ["violation_code", "month"], "left")
    filled = join_small(filled, usual_fines(counts, "violation_code"), "violation_code", "left")
    usual = F.coalesce("usual_month", "usual_violation_code")
    return filled.select(
        "ticket_id", "violation_code", "issue_date", F.coalesce("fine", usual).alias("fine_amount"),
        (F.col("fine").isNull() & usual.isNotNull()).alias("repaired"),
    )


def fine_collection_forecast(tickets: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Per issue month: tickets, fines, what is paid at the cutoff and what will be paid in the end.

    What a month's tickets have brought in at each age (in calendar months) grows, on the way to the age of
    the oldest month, as it grew for the months that have passed each age. The cutoff is the latest issue
    date by default; tickets issued and payments made after it do not count.
    """
    dated = tickets.where("issue_date IS NOT NULL")
    cutoff = cutoff or dated.agg(F.max("issue_date")).first()[0] or dt.date(1970, 1, 1)

    def months_after(day: Column | str) -> Column:
        return F.months_between(F.trunc(day, "month"), "issue_month").cast("int")

    issued = dated.where(F.col("issue_date") <= F.lit(cutoff)).select(
        F.trunc("issue_date", "month").alias("issue_month"), amount("fine_amount").alias("fine"),
        F.when(F.col("disposition_date") <= F.lit(cutoff), amount("total_paid")).alias("payment"), "disposition_date",
    )
    by_age = issued.groupBy(
        "issue_month", F.when(F.col("payment").isNotNull(), F.greatest(months_after("disposition_date"), F.lit(0))).alias("age")
    ).agg(F.count(F.lit(1)).alias("tickets"), F.sum("fine").alias("fines"), F.sum("payment").alias("payment")).checkpoint()
    months = by_age.groupBy("issue_month").agg(F.sum("tickets").alias("tickets"), F.coalesce(F.sum("fines"), F.lit(0.0)).alias("fines"))
    months = months.withColumn("now", months_after(F.lit(cutoff)))

    # One row per month and age it has reached: at most a few thousand, whatever the number of tickets.
    ages = months.select("issue_month", "now", F.explode(F.sequence(F.lit(0), "now")).alias("age"))
    so_far = Window.partitionBy("issue_month").orderBy("age")
    paid = ages.join(by_age.where("age IS NOT NULL").select("issue_month", "age", "payment"), ["issue_month", "age"], "left").select(
        "issue_month", "now", "age", F.coalesce(F.sum("payment").over(so_far), F.lit(0.0)).alias("paid")
    ).withColumn("next", F.lead("paid").over(so_far))
    growth = paid.where("next IS NOT NULL").groupBy("age").agg(F.sum("next").alias("next"), F.sum("paid").alias("paid"))
    growth = growth.withColumn("growth", F.when(F.col("paid") == 0, 1.0).otherwise(F.col("next") / F.col("paid")))
    to_come = F.product("growth").over(Window.orderBy(F.desc("age")))
    final = paid.where("age = now").select("issue_month", "paid", "age").join(growth.select("age", to_come.alias("to_come")), "age", "left")
    return months.join(final, "issue_month").select(
        "issue_month", "tickets", "fines", "paid", (F.col("paid") * F.coalesce("to_come", F.lit(1.0))).alias("expected_paid")
    )
