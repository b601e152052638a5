"""Buyer sketches against exact distinct counts."""

import datetime as dt
import random
from collections import defaultdict

from tillroll.plans import active_buyers, jobs, reports

FIRST = dt.date(2023, 1, 1)


def within(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_trailing_buyers_of_every_day(spark, sf001):
    rows = {r.day: r for r in jobs.trailing_active_buyers(spark, sf001).collect()}
    buyers = defaultdict(set)
    for r in jobs.build_star_schema(spark, sf001).select("date_key", "customer_id").distinct().collect():
        buyers[dt.datetime.strptime(str(r.date_key), "%Y%m%d").date()].add(r.customer_id)
    days = [min(buyers) + dt.timedelta(days=i) for i in range((max(buyers) - min(buyers)).days + 1)]
    assert sorted(rows) == days
    for day in days:
        for n in (7, 30, 365):
            exact = set().union(*(buyers.get(day - dt.timedelta(days=i), ()) for i in range(n)))
            assert within(rows[day][f"buyers_{n}d"], len(exact)), (day, n)


def test_any_period_takes_each_of_its_days_once(spark, tmp_path):
    """With a customer of its own for each day, a period's buyers are its days; sketches this small are exact."""
    root = str(tmp_path / "buyers")
    days = [(int(f"{FIRST + dt.timedelta(days=i):%Y%m%d}"), f"C{i}") for i in range(1200)]
    lines = spark.createDataFrame(days, "date_key int, customer_id string")
    active_buyers.add_new_days(lines.where("date_key < 20240101"), root)
    active_buyers.add_new_days(lines, root)
    active_buyers.add_lines(lines.where("date_key < 20230301"), root)
    stored = active_buyers.daily_buyers(spark, root)
    assert stored.count() == 1200 + 59
    rng = random.Random(2)
    periods = [(a, a + n) for a, n in ((rng.randint(0, 900), rng.choice([0, 1, 6, 30, 100, 299])) for _ in range(60))] + [(-50, 20), (2000, 2010)]
    dates = [tuple(FIRST + dt.timedelta(days=i) for i in p) for p in periods]
    found = active_buyers.buyers_of_periods(stored, spark.createDataFrame(dates, "first_day date, last_day date"))
    exact = {d: max(0, min(b, 1199) - max(a, 0) + 1) for d, (a, b) in zip(dates, periods)}
    rows = found.collect()
    assert len(rows) == len(periods)
    assert all(abs(r.buyers - exact[r.first_day, r.last_day]) <= 0.01 * exact[r.first_day, r.last_day] for r in rows)


def test_months_from_daily_sketches(spark, sf001, tmp_path):
    star = jobs.star_of(spark, sf001)
    active_buyers.add_new_days(star.fact, str(tmp_path / "buyers"))
    exact = {(r.year, r.month): r.unique_customers for r in reports.monthly_sales(star).collect()}
    found = active_buyers.monthly_buyers(active_buyers.daily_buyers(spark, str(tmp_path / "buyers"))).collect()
    assert {(r.year, r.month) for r in found} == set(exact)
    assert all(within(r.approx_unique_customers, exact[r.year, r.month]) for r in found)
