"""Invariants of a first load: revenue reconciles everywhere; results ignore partitioning."""

from __future__ import annotations

from tillroll.operators.cleanse import build_production
from tillroll.operators.warehouse import build_star
from tillroll.plans import jobs, reports
from tillroll.sources.feeds import read_feeds


def test_every_report_accounts_for_the_fact_revenue(spark, sf001):
    rows = jobs.report_revenue_reconciliation(spark, sf001).collect()
    assert len(rows) == 11
    assert all(r["agrees"] for r in rows), [r["source"] for r in rows if not r["agrees"]]


def test_results_do_not_depend_on_shuffle_partitions(spark, sf0001):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            star = build_star(spark, build_production(read_feeds(spark, sf0001)))
            results.append(
                (
                    [tuple(r) for r in reports.category_performance(star).collect()],
                    [tuple(r) for r in reports.customer_lifetime_value(star).collect()],
                    sorted(tuple(r) for r in star.fact.collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
