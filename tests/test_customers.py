"""Customers: who buys next, and erasing those who stay away."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from tillroll.operators.cleanse import build_production
from tillroll.operators.warehouse import Star
from tillroll.plans import behaviour, erasure, jobs
from tillroll.sources.feeds import read_feed, read_feeds

CUTOFF = dt.date(2024, 11, 2)


def test_chances_are_clearly_better_than_one_for_all(spark, sf001):
    rows = jobs.predict_next_buyers(spark, sf001).collect()
    assert len(rows) == len({r.customer_id for r in rows}) and all(0 <= r.probability <= 1 for r in rows)
    share = sum(r.bought for r in rows) / len(rows)
    error = sum((r.probability - r.bought) ** 2 for r in rows) / len(rows)
    assert error <= 0.8 * share * (1 - share)


def test_chances_ignore_later_sales(spark, sf0001):
    star = jobs.star_of(spark, sf0001)
    with_fact = lambda fact: Star(fact=fact, customers=None, products=None, dates=None, payment_methods=None)
    chances = lambda fact: {r.customer_id: r.probability for r in behaviour.next_buyers(with_fact(fact), CUTOFF).collect()}
    before = star.fact.where(F.col("date_key") < 20241102)
    assert chances(star.fact) == chances(before) != {}
    assert chances(star.fact.limit(0)) == {}
    first_sales = spark.createDataFrame([("C", 20241101)], "customer_id string, date_key int")
    assert chances(first_sales) == {"C": 0.5}  # nothing to learn from


def test_erasing_keeps_every_sale_and_all_other_data(spark, sf001):
    tables = {name: read_feed(spark, sf001, name) for name in erasure.PERSONAL}
    inactive = erasure.inactive_customers(tables, dt.date(2024, 1, 1))
    ids = {r.customer_id for r in inactive.collect()}
    erased = {name: erasure.erase(table, name, inactive) for name, table in tables.items()}
    assert ids
    for name, table in tables.items():
        _, personal = erasure.PERSONAL[name]
        assert erased[name].columns == table.columns
        rest = [c for c in table.columns if c not in personal]
        assert table.select(rest).exceptAll(erased[name].select(rest)).isEmpty()
        active = ~F.coalesce(F.col("customer_id").isin(list(ids)), F.lit(False))
        assert table.where(active).exceptAll(erased[name].where(active)).isEmpty()
        for c in personal:
            values = {r[0] for r in table.where(~active).select(c).distinct().collect()} - {None}
            left = {r[0] for r in erased[name].where(~active).select(c).distinct().collect()}
            assert not values & left and (None in left) == (table.where(~active & F.col(c).isNull()).count() > 0)

    feeds = read_feeds(spark, sf001)
    before = build_production(feeds)
    after = build_production(replace(feeds, customers=erased["shop_customers"], transactions=erased["shop_transactions"]))
    assert before.items.select("item_id").exceptAll(after.items.select("item_id")).isEmpty()


def test_a_rejected_row_stays_rejected_when_erased(spark):
    # Made-up customer rows: the second has a phone too long for the production table.
    columns = "customer_id string, first_name string, last_name string, email string, phone string"
    table = spark.createDataFrame([("C", "A", "B", "a@x.test", "1"), ("C", "A", None, "a@x.test", "1" * 21), (None, "N", "N", "n", "1")], columns)
    inactive = spark.createDataFrame([("C",)], "customer_id string")
    rows = erasure.erase(table, "shop_customers", inactive).collect()
    assert sorted((r.customer_id or "", r.first_name, r.last_name, r.email, len(r.phone)) for r in rows if r.last_name) == [
        ("", "N", "N", "n", 1), ("C", "erased", "erased", "erased-C@erased.invalid", 6)
    ]
    assert [len(r.phone) for r in rows if r.last_name is None] == [21]
