"""Physical plan properties: JVM-side expressions, pruned scans, pruned partitions, bounded windows."""

from __future__ import annotations

import re

import pytest

from tillroll.plans import jobs

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

REPORT_JOBS = [
    "top_products", "monthly_sales", "spending_segments", "category_performance", "payment_distribution",
    "state_performance", "customer_lifetime_value", "product_profitability", "weekday_sales", "discount_impact",
    "agg_daily_sales", "filtered_sales_kpis", "quality_score", "row_rule_quarantine", "cohort_retention",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_evaluation_in_the_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(marker in plan for marker in PYTHON_EVAL)


def test_report_scans_read_only_the_columns_they_use(spark, sf0001):
    plan = _plan(jobs.weekday_sales(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    fact_reads = [s for s in schemas if "date_key" in s]
    assert fact_reads and all(set(re.findall(r"(\w+):", s)) <= {"date_key", "line_total"} for s in fact_reads)


def test_date_filters_prune_fact_months(spark, sf0001):
    df = jobs.filtered_sales_kpis(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*sale_month", plan)


def test_history_replay_windows_are_partitioned_by_the_key(spark, sf0001):
    from tillroll.operators import history
    from tillroll.operators.cleanse import build_production
    from tillroll.sources.feeds import read_feed, read_feeds

    accepted = build_production(read_feeds(spark, sf0001)).customers
    merged = history.merge_history(
        history.initial_versions(accepted, "customer_id", history.CUSTOMER_TRACKED, history.DEFAULT_START),
        history.daily_changes(read_feed(spark, sf0001, "customer_changes_feed"), "customer_id", history.CUSTOMER_TRACKED),
        "customer_id",
        history.CUSTOMER_TRACKED,
    )
    windows = re.findall(r"Window \[.*", _plan(merged))
    assert windows and all(re.search(r"\], \[customer_id#\d+\]", w) for w in windows)
