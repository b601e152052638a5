"""Cleansing: each rule on hand-built rows, and invariants on the given tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleanse import (
    build_production,
    passes_row_rules,
    production_counts,
    require_row_rules,
    row_rule_quarantine,
)
from tillroll.plans.pipeline import clean_to_production
from tillroll.schemas import CORE_FEEDS, SHOP_CUSTOMERS, SHOP_PRODUCTS, SHOP_TRANSACTION_ITEMS, SHOP_TRANSACTIONS
from tillroll.sources.feeds import Feeds, read_feeds

from .conftest import data_root

T0 = dt.datetime(2024, 1, 1, 1, 0, 0)
T1 = dt.datetime(2024, 1, 2, 1, 0, 0)
D = dt.date(2024, 1, 1)


def _feeds(spark):
    # Made-up shop rows for the test.
    customers = [
        ("CUST0000000001", "Ana", "Ray", "ana@x.test", "1", D, "C", "S", "India", "25-35", T0),
        ("CUST0000000001", "Ana", "Ray", "ana@x.test", "1", D, "C", "S", "India", "25-35", T1),  # exact repeat
        ("CUST0000000002", "Bo", "Li", "bo@x.test", "2", D, "C", "S", "India", "50+", T0),
        ("CUST0000000002", "Bo", "Li", "bo@x.test", "2", D, "D", "T", "India", "50+", T1),  # key held twice
        ("CUST0000000003", "Cy", "Oz", "shared@x.test", "3", D, "C", "S", "India", None, T0),
        ("CUST0000000004", "Di", "Ko", "shared@x.test", "4", D, "C", "S", "India", None, T0),  # email held twice
        ("CUST0000000005", "Ed", None, "ed@x.test", "5", D, "C", "S", "India", None, T0),  # not null
        ("CUST0000000006", "Fa", "Mu", "fa@x.test", "9" * 21, D, "C", "S", "India", None, T0),  # phone too long
        ("CUST0000000007", "Gi", "Ng", "gi@x.test", "7", D, None, None, None, None, T0),
    ]
    products = [
        ("PROD0000000001", "Nova Phones", "Electronics", "Phones", Decimal("100.00"), Decimal("60.00"), "B", 5, "SUP1", T0),
        ("PROD0000000002", "Free Thing", "Books", None, Decimal("0.00"), Decimal("1.00"), None, 1, None, T0),  # price check
        ("PROD0000000003", "Cheap", "Books", None, Decimal("10.00"), Decimal("11.00"), None, -1, None, T0),  # stock check
    ]
    transactions = [
        ("TXN000000000001", "CUST0000000001", D, "10:00:00", "UPI", "1 Road, City", Decimal("0.00"), T0, 1),
        ("TXN000000000001", "CUST0000000001", D, "10:00:00", "UPI", "1 Road, City", Decimal("0.00"), T1, 2),
        ("TXN000000000002", "CUST0000000002", D, "10:00:00", "UPI", "x", Decimal("1.00"), T0, 1),  # rejected customer
        ("TXN000000000003", "CUST0000000099", D, "10:00:00", "UPI", "x", Decimal("1.00"), T0, 1),  # unknown customer
        ("TXN000000000004", "CUST0000000007", D, "10:00:00", "COD", "x", None, T0, 1),  # not null total
        ("TXN000000000005", "CUST0000000007", D, "10:00:00", "Wallet", "x", Decimal("5.00"), T0, 1),
    ]
    items = [
        ("ITEM0000000000001", "TXN000000000001", "PROD0000000001", 2, Decimal("100.00"), Decimal("0.00"), Decimal("200.00"), T0, 1),
        ("ITEM0000000000002", "TXN000000000001", "PROD0000000002", 1, Decimal("100.00"), Decimal("0.00"), Decimal("100.00"), T0, 1),
        ("ITEM0000000000003", "TXN000000000003", "PROD0000000001", 1, Decimal("100.00"), Decimal("0.00"), Decimal("100.00"), T0, 1),
        ("ITEM0000000000004", "TXN000000000001", "PROD0000000001", 0, Decimal("100.00"), Decimal("0.00"), Decimal("100.00"), T0, 1),
        ("ITEM0000000000005", "TXN000000000001", "PROD0000000001", 1, Decimal("100.00"), Decimal("150.00"), Decimal("100.00"), T0, 1),
        ("ITEM0000000000006", "TXN000000000005", "PROD0000000001", 1, Decimal("100.00"), None, Decimal("100.00"), T0, 1),
    ]
    return Feeds(
        spark.createDataFrame(customers, SHOP_CUSTOMERS),
        spark.createDataFrame(products, SHOP_PRODUCTS),
        spark.createDataFrame(transactions, SHOP_TRANSACTIONS),
        spark.createDataFrame(items, SHOP_TRANSACTION_ITEMS),
    )


def _reasons(production, name, key):
    return {r[key]: r["reason"] for r in production.labelled[name].select(key, "reason").collect()}


def test_each_row_gets_the_reason_of_its_first_failing_stage(spark):
    p = build_production(_feeds(spark))
    assert _reasons(p, "shop_customers", "customer_id") == {
        "CUST0000000001": None,
        "CUST0000000002": "duplicate_key",
        "CUST0000000003": "duplicate_key",
        "CUST0000000004": "duplicate_key",
        "CUST0000000005": "row_rule",
        "CUST0000000006": "row_rule",
        "CUST0000000007": None,
    }
    assert _reasons(p, "shop_products", "product_id") == {
        "PROD0000000001": None, "PROD0000000002": "row_rule", "PROD0000000003": "row_rule",
    }
    assert _reasons(p, "shop_transactions", "transaction_id") == {
        "TXN000000000001": None,
        "TXN000000000002": "orphan",
        "TXN000000000003": "orphan",
        "TXN000000000004": "row_rule",
        "TXN000000000005": None,
    }
    assert _reasons(p, "shop_transaction_items", "item_id") == {
        "ITEM0000000000001": None,
        "ITEM0000000000002": "orphan",
        "ITEM0000000000003": "orphan",
        "ITEM0000000000004": "row_rule",
        "ITEM0000000000005": "row_rule",
        "ITEM0000000000006": None,
    }


def test_accepted_rows_agree_between_both_formulations_on_built_rows(spark):
    p = build_production(_feeds(spark))
    for name in p.labelled:
        labelled = p.labelled[name].where("reason IS NULL").drop("reason")
        accepted = p.accepted(name).select(*labelled.columns)
        assert labelled.exceptAll(accepted).count() == 0
        assert accepted.exceptAll(labelled).count() == 0


def test_broken_row_rules_can_stop_the_build(spark, tmp_path):
    target = tmp_path / "production"
    with pytest.raises(ValueError, match=r"shop_\w+ (not_null|check|length):\w+ \(\d+\)"):
        clean_to_production(spark, _feeds(spark), str(target), dt.datetime(2024, 1, 1), stop_on_violation=True)
    assert not target.exists()
    kept = {name: df.where(passes_row_rules(name)) for name, df in _feeds(spark).by_name().items()}
    require_row_rules(Feeds(*(kept[name] for name in CORE_FEEDS)))


def test_quarantine_lists_all_broken_rules_in_column_order(spark):
    out = {(r["table_name"], r["record_id"]): r["reasons"] for r in row_rule_quarantine(_feeds(spark)).collect()}
    assert out[("shop_products", "PROD0000000002")] == ["check:price"]
    assert out[("shop_products", "PROD0000000003")] == ["check:stock_quantity"]
    assert out[("shop_customers", "CUST0000000006")] == ["length:phone"]
    assert out[("shop_transaction_items", "ITEM0000000000005")] == ["check:discount_percentage"]
    assert out[("shop_transactions", "TXN000000000004")] == ["not_null:total_amount"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_plus_rejected_equals_collapsed_input(spark, folder):
    feeds = read_feeds(spark, os.path.join(data_root(), folder))
    p = build_production(feeds)
    counts = {(r["table_name"]): 0 for r in production_counts(p).collect()}
    for r in production_counts(p).collect():
        counts[r["table_name"]] += r["rows"]
    for name, df in feeds.by_name().items():
        collapsed = df.drop("loaded_at", "batch_id").distinct().count()
        assert counts[name] == collapsed
        labelled = p.labelled[name].where("reason IS NULL").drop("reason")
        accepted = p.accepted(name).select(*labelled.columns)
        assert labelled.exceptAll(accepted).count() == 0 and accepted.exceptAll(labelled).count() == 0


def test_fact_keys_are_unique_and_lines_are_whole(spark, sf001):
    from tillroll.plans.jobs import star_of

    fact = star_of(spark, sf001).fact
    n = fact.count()
    assert fact.select("sales_key").distinct().count() == n
    assert fact.select("item_id").distinct().count() == n
    assert fact.where(F.col("profit").isNull() | F.col("date_key").isNull()).count() == 0
