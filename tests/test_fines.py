"""Repaired fines and the collection forecast against plain versions. All tickets are made up."""

import datetime as dt
import random
from collections import Counter

import pytest

from curbside.plans.fines import fine_collection_forecast, repair_fines

SCHEMA = "ticket_id bigint, violation_code string, issue_date date, fine_amount double, total_paid double, disposition_date date"
NAN = float("nan")


@pytest.fixture(scope="module")
def tickets():
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        issued = dt.date(2023, 1, 15) + dt.timedelta(days=rng.randrange(420)) if rng.random() > 0.05 else None
        fine = rng.choice([50.0, 100.0, 100.0, 150.0, None, None, NAN])
        paid = (issued or dt.date(2023, 5, 1)) + dt.timedelta(days=rng.randrange(-20, 200)) if rng.random() > 0.3 else None
        rows.append((i, rng.choice(["A", "a", "B ", "C", None]), issued, fine, rng.choice([fine, 20.0]), paid))
    return rows + [(9000, "never fined", dt.date(2023, 2, 1), None, None, None)]


def clean(v):
    return None if v is None or v != v else v


def test_missing_fines_take_the_usual_one(spark, tickets):
    def usual(rows):
        counts = Counter(clean(r[3]) for r in rows if clean(r[3]) is not None)
        return min(counts, key=lambda f: (-counts[f], f), default=None)

    df = spark.createDataFrame(tickets, SCHEMA)
    repaired = repair_fines(df)
    found = {r.ticket_id: (r.fine_amount, r.repaired) for r in repaired.collect()}
    assert len(found) == len(tickets)
    for i, code, issued, fine, *_ in tickets:
        want = clean(fine)
        if want is None and code is not None:
            same = [r for r in tickets if r[1] == code]
            month = [r for r in same if issued and r[2] and r[2].replace(day=1) == issued.replace(day=1)]
            want = usual(month)
            want = usual(same) if want is None else want
        assert found[i] == (want, clean(fine) is None and want is not None)
    again = repair_fines(repaired).where("repaired")
    assert again.count() == 0


@pytest.mark.parametrize("cutoff", [None, dt.date(2023, 9, 10)])
def test_forecast_grows_as_older_months_did(spark, tickets, cutoff):
    end = cutoff or max(r[2] for r in tickets if r[2])

    def number(day):
        return day.year * 12 + day.month

    rows = [r for r in tickets if r[2] and r[2] <= end]
    months = sorted({r[2].replace(day=1) for r in rows})

    def paid(month, age):
        return sum(
            clean(r[4]) for r in rows
            if r[2].replace(day=1) == month and clean(r[4]) is not None and r[5] and r[5] <= end and number(r[5]) - number(month) <= age
        )

    age = {m: number(end) - number(m) for m in months}
    growth = []
    for a in range(max(age.values())):
        old = [m for m in months if age[m] >= a + 1]
        before = sum(paid(m, a) for m in old)
        growth.append(sum(paid(m, a + 1) for m in old) / before if before else 1.0)
    found = {r.issue_month: tuple(r)[1:] for r in fine_collection_forecast(spark.createDataFrame(tickets, SCHEMA), cutoff).collect()}
    assert found.keys() == set(months)
    for m in months:
        own = [r for r in rows if r[2].replace(day=1) == m]
        expected = paid(m, age[m])
        for a in range(age[m], max(age.values())):
            expected *= growth[a]
        assert found[m] == pytest.approx((len(own), sum(clean(r[3]) or 0 for r in own), paid(m, age[m]), expected))


def test_no_tickets(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert repair_fines(df).count() == fine_collection_forecast(df).count() == 0
