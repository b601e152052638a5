"""Type-2 history against a literal day-by-day replay, plus rerun and as-of properties."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.operators import history
from tillroll.plans import jobs
from tillroll.reference_sql import _STAR, _body

from .conftest import data_root, duck

START = dt.date(2023, 1, 1)


def _order_key(value):
    return (value is not None, value if value is not None else "")


def _latest_per_day(rows, key, tracked):
    """Per key and calendar day, the record with the latest change time (exact repeats collapsed)."""
    best = {}
    for r in set(rows):
        k = (r[key], r["changed_at"].date())
        rank = (r["changed_at"], tuple(_order_key(r[c]) for c in tracked))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def replay(initial, changes, key, tracked):
    """Apply the change days in order to the first versions, literally as the rules read."""
    versions = defaultdict(list)
    for row in initial:
        versions[row[key]].append({"effective_date": START, "end_date": None, **{c: row[c] for c in tracked}})
    per_day = _latest_per_day(changes, key, tracked)
    for (k, day), rec in sorted(per_day.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        attrs = {c: rec[c] for c in tracked}
        hist = versions[k]
        if not hist:
            hist.append({"effective_date": day, "end_date": None, **attrs})
            continue
        current = hist[-1]
        if all(current[c] == attrs[c] for c in tracked):
            continue
        if current["effective_date"] == day:
            current.update(attrs)
            continue
        current["end_date"] = day
        hist.append({"effective_date": day, "end_date": None, **attrs})
    out = []
    for k, hist in versions.items():
        for v in hist:
            out.append((k, v["effective_date"], v["end_date"], *[v[c] for c in tracked]))
    return out


def _feed_rows(path, columns):
    import pyarrow.parquet as pq

    table = pq.read_table(path, columns=columns)
    return [dict(zip(columns, values)) for values in zip(*[table.column(c).to_pylist() for c in columns])]


def _records(con, view):
    cur = con.execute(_body(_STAR) + f"\nSELECT * FROM {view}")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, values)) for values in cur.fetchall()]


class _Row(dict):
    def __hash__(self):
        return hash(tuple(self.items()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_history_matches_literal_replay(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    tracked = list(history.CUSTOMER_TRACKED)
    con = duck(data_dir)
    initial = _records(con, "acc_customers")
    feed = [_Row(r) for r in _feed_rows(f"{data_dir}/customer_changes_feed.parquet", ["customer_id", "changed_at", *tracked])]
    expected = replay(initial, feed, "customer_id", tracked)
    merged = jobs._customer_history(spark, data_dir)
    got = [tuple(r) for r in merged.select("customer_id", "effective_date", "end_date", *tracked).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_product_history_matches_literal_replay(spark, sf001):
    tracked = list(history.PRODUCT_TRACKED)
    con = duck(sf001)
    initial = _records(con, "acc_products")
    feed = [_Row(r) for r in _feed_rows(f"{sf001}/product_changes_feed.parquet", ["product_id", "changed_at", *tracked])]
    expected = replay(initial, feed, "product_id", tracked)
    merged = jobs._product_history(spark, sf001)
    got = [tuple(r) for r in merged.select("product_id", "effective_date", "end_date", *tracked).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_merging_the_same_changes_again_changes_nothing(spark, sf0001):
    merged = jobs._customer_history(spark, sf0001)
    changes = history.daily_changes(
        spark.read.parquet(f"{sf0001}/customer_changes_feed.parquet"), "customer_id", history.CUSTOMER_TRACKED
    )
    again = history.merge_history(merged, changes, "customer_id", history.CUSTOMER_TRACKED)
    cols = ["customer_id", "effective_date", "end_date", "is_current", *history.CUSTOMER_TRACKED]
    assert merged.select(cols).exceptAll(again.select(cols)).count() == 0
    assert again.select(cols).exceptAll(merged.select(cols)).count() == 0


def test_one_current_version_per_customer(spark, sf0001):
    dim = jobs.scd2_customer_history(spark, sf0001)
    per_key = dim.groupBy("customer_id").agg(F.count_if("is_current").alias("n"))
    assert per_key.where("n <> 1").count() == 0
    assert dim.select("customer_key").distinct().count() == dim.count()


def test_every_line_finds_exactly_one_version(spark, sf0001):
    keyed = jobs.fact_point_in_time_keys(spark, sf0001)
    fact = jobs.build_star_schema(spark, sf0001)
    assert keyed.count() == fact.count()
    assert keyed.where(F.col("customer_effective_date").isNull() | F.col("product_effective_date").isNull()).count() == 0


def test_sale_time_and_current_views_add_up_to_the_fact(spark, sf0001):
    out = jobs.state_revenue_at_sale_time(spark, sf0001)
    totals = out.agg(F.sum("revenue_at_sale"), F.sum("revenue_current")).first()
    fact_total = jobs.build_star_schema(spark, sf0001).agg(F.sum("line_total")).first()[0]
    assert totals[0] == fact_total == totals[1]
