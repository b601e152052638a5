"""Queries without a fixed statement: tolerances, brute-force baselines and built anomalies."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from decimal import Decimal

import pandas as pd

from tillroll.operators import quality
from tillroll.operators.aggregates import approx_daily_unique_customers, approx_monthly_unique_customers
from tillroll.plans import jobs, monitoring, pipeline, reports
from tillroll.reference_sql import _STAR
from tillroll.schemas import SHOP_TRANSACTION_ITEMS, SHOP_TRANSACTIONS

from .conftest import duck


def _within(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approximate_counts_stay_within_the_allowed_error(spark, sf001):
    star = jobs.star_of(spark, sf001)
    exact_daily = {r["date_key"]: r for r in jobs.agg_daily_sales(spark, sf001).collect()}
    for r in approx_daily_unique_customers(star).collect():
        e = exact_daily[r["date_key"]]
        assert _within(r["approx_transactions"], e["total_transactions"])
        assert _within(r["approx_unique_customers"], e["unique_customers"])
        assert r["total_revenue"] == e["total_revenue"]
    exact_monthly = {(r["year"], r["month"]): r["unique_customers"] for r in reports.monthly_sales(star).collect()}
    approx = {(r["year"], r["month"]): r["approx_unique_customers"] for r in approx_monthly_unique_customers(star).collect()}
    assert set(approx) == set(exact_monthly)
    assert all(_within(approx[k], exact_monthly[k]) for k in approx)
    exact_state = {r["state"]: r["unique_customers"] for r in reports.state_performance(star).collect()}
    approx_state = {r["state"]: r["approx_unique_customers"] for r in jobs.approx_state_unique_customers(spark, sf001).collect()}
    assert set(approx_state) == set(exact_state)
    assert all(_within(approx_state[k], exact_state[k]) for k in approx_state)


def test_anomaly_baselines_match_a_brute_force_rolling_window(spark, sf001):
    out = jobs.revenue_anomaly_days(spark, sf001).toPandas()
    daily = out[["sale_date", "revenue"]].copy()
    daily["revenue"] = daily["revenue"].astype(float)
    by_date = dict(zip(daily["sale_date"], daily["revenue"]))
    for _, row in out.sample(40, random_state=1).iterrows():
        window = [by_date[d] for d in by_date if 1 <= (row["sale_date"] - d).days <= 28]
        if len(window) >= 2:
            assert abs(row["baseline_revenue"] - sum(window) / len(window)) < 1e-6 * max(1.0, abs(row["baseline_revenue"]))
            expected_sd = pd.Series(window).std(ddof=1)
            if expected_sd > 0:
                z = (float(row["revenue"]) - row["baseline_revenue"]) / expected_sd
                assert abs(row["revenue_z"] - z) < 1e-6 * max(1.0, abs(z))
        assert row["history_days"] == len(window)


def test_a_built_revenue_spike_is_flagged(spark):
    # Made-up orders: sixty quiet days, then one day with fifty times the revenue.
    start = dt.date(2024, 1, 1)
    headers, lines = [], []
    at = dt.datetime(2024, 3, 31)
    for day in range(61):
        tid = f"TXN{day:012d}"
        headers.append((tid, "CUST0000000001", start + dt.timedelta(days=day), "10:00:00", "UPI", "x", Decimal("0"), at, 1))
        value = Decimal("5000.00") if day == 60 else Decimal("100.00") + Decimal(day % 3)
        lines.append((f"ITEM{day:013d}", tid, "PROD0000000001", 1, value, Decimal("0"), value, at, 1))
    t = spark.createDataFrame(headers, SHOP_TRANSACTIONS)
    i = spark.createDataFrame(lines, SHOP_TRANSACTION_ITEMS)
    flagged = monitoring.revenue_anomaly_days(t, i).where("is_anomaly").select("sale_date").collect()
    assert [r[0] for r in flagged] == [start + dt.timedelta(days=60)]


def test_refresh_keeps_the_last_good_run_when_the_gate_fails(spark, sf0001, tmp_path):
    root = str(tmp_path / "refresh")
    steps = ["freshness", "quality_gate", "star_schema", "reports"]
    assert pipeline.last_good_refresh(spark, root) is None
    good = [tuple(r) for r in pipeline.daily_refresh_run(spark, sf0001, root, jobs.RUN_AT, pass_threshold=0).collect()]
    facts = jobs.build_star_schema(spark, sf0001).count()
    assert [r[:2] for r in good] == list(enumerate(steps, 1))
    assert good[1][2] == "success" and good[1][3] > 0 and good[2:] == [(3, "star_schema", "success", facts), (4, "reports", "success", 10)]
    kept = pipeline.last_good_refresh(spark, root)

    bad = [tuple(r) for r in pipeline.daily_refresh_run(spark, sf0001, root, jobs.RUN_AT, pass_threshold=100).collect()]
    assert bad[1][2:] == ("failed", good[1][3])
    assert bad[2:] == [(3, "star_schema", "skipped", None), (4, "reports", "skipped", None)]
    assert pipeline.last_good_refresh(spark, root) == kept
    assert pipeline.read_star(spark, os.path.join(kept, "warehouse")).fact.count() == facts
    reports = [json.loads(line) for path in glob.glob(f"{root}/runs/*/run_report/*.json") for line in open(path)]
    assert len(reports) == 8 and all("alert" in r for r in reports)


def test_a_failed_build_skips_the_reports(spark, sf0001, tmp_path, monkeypatch):
    def fail(*args, **kwargs):
        raise RuntimeError("no space left")

    monkeypatch.setattr(pipeline, "build_star_schema", fail)
    log = pipeline.daily_refresh_run(spark, sf0001, str(tmp_path), jobs.RUN_AT, pass_threshold=0).collect()
    assert [tuple(r)[2:] for r in log[2:]] == [("failed", 0), ("skipped", None)]
    assert pipeline.last_good_refresh(spark, str(tmp_path)) is None


def test_sql_reports_go_on_after_a_failing_one(spark, sf0001):
    rows = jobs.run_sql_reports(spark, sf0001).collect()
    star = _STAR.read_text()
    con = duck(sf0001)
    brands = con.execute(f"{star} SELECT brand, CAST(sum(line_total) AS VARCHAR) FROM fact JOIN acc_products USING (product_id) GROUP BY 1").fetchall()
    cities = con.execute(f"{star} SELECT city, CAST(count(DISTINCT customer_id) AS VARCHAR) FROM fact JOIN acc_customers USING (customer_id) GROUP BY 1").fetchall()
    of = lambda name: sorted((tuple(r.result) for r in rows if r.report_name == name and r.status == "success"), key=str)
    assert of("brand_revenue") == sorted(brands, key=str) and of("city_buyers") == sorted(cities, key=str)
    (broken,) = [r for r in rows if r.report_name == "broken"]
    assert broken.status == "failed" and broken.result is None and "no_such_column" in broken.error_message


def test_sql_reports_with_columns_of_one_name(spark, sf0001):
    text = "SELECT 1 AS x, CAST(0.5 AS DECIMAL(12,8)) AS X, CAST(NULL AS STRING)"
    rows = jobs.run_sql_reports(spark, sf0001, {"twice": text}).collect()
    assert [r.result for r in rows] == [["1", "0.50000000", None]]
    assert jobs.run_sql_reports(spark, sf0001, {}).count() == 0


def test_refresh_checks_the_feeds_once_before_the_build(spark, sf0001, tmp_path, monkeypatch):
    checked = []
    monkeypatch.setattr(quality, "duplicate_keys", lambda feeds, check=quality.duplicate_keys: checked.append(1) or check(feeds))
    monkeypatch.setattr(pipeline, "build_star_schema", lambda *args, **kwargs: 1 / 0)
    pipeline.daily_refresh_run(spark, sf0001, str(tmp_path), jobs.RUN_AT, pass_threshold=0)
    assert len(checked) == 1
