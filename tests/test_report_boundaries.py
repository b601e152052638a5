"""Report boundaries on a hand-built star: tier bounds, strict discount bands, shares, absent groups."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.operators.warehouse import FACT_COLUMNS, Star, dim_payment_method
from tillroll.plans import reports

D = dt.date(2024, 3, 4)


def _star(spark):
    # Made-up fact lines: customer spends at exactly 1000, just under 5000 and exactly 10000.
    def line(i, customer, product, qty, price, disc, total, method="UPI"):
        return (i, f"ITEM{i:013d}", f"TXN{i:012d}", i, customer, i, product, 3, method, 20240304,
                qty, Decimal(price), Decimal(disc), Decimal(total), Decimal("1.00"))

    rows = [
        line(1, "C1", "P1", 1, "1000.00", "0", "1000.00"),
        line(2, "C2", "P1", 1, "4999.99", "0", "4999.99"),
        line(3, "C3", "P2", 10, "1000.00", "0", "10000.00", "Cash on Delivery"),
        line(4, "C3", "P2", 1, "100.00", "10", "90.00"),  # exactly 10% off: strict > 0.9 fails
        line(5, "C3", "P2", 1, "100.00", "5", "95.00"),
    ]
    fact = spark.createDataFrame(
        rows,
        "sales_key bigint, item_id string, transaction_id string, customer_key bigint, customer_id string, "
        "product_key bigint, product_id string, payment_method_key bigint, payment_method_name string, "
        "date_key int, quantity int, unit_price decimal(12,2), discount_percentage decimal(5,2), "
        "line_total decimal(12,2), profit decimal(12,2)",
    ).select(*FACT_COLUMNS)
    customers = spark.createDataFrame(
        [(1, c, f"N {c}", f"{c}@x.test", "X", "S", "India", "50+", D, D, None, True) for c in ("C1", "C2", "C3", "C4")],
        "customer_key bigint, customer_id string, full_name string, email string, city string, state string, "
        "country string, age_group string, registration_date date, effective_date date, end_date date, is_current boolean",
    )
    products = spark.createDataFrame(
        [(1, p, f"Name {p}", "Books", "Fiction", "B", D, None, True) for p in ("P1", "P2", "P3")],
        "product_key bigint, product_id string, product_name string, category string, sub_category string, "
        "brand string, effective_date date, end_date date, is_current boolean",
    )
    return Star(fact, customers, products, spark.range(0).toDF("date_key"), dim_payment_method(spark))


def test_a_spend_equal_to_a_bound_falls_in_the_higher_tier(spark):
    out = {r["spending_segment"]: r["customer_count"] for r in reports.spending_segments(_star(spark)).collect()}
    assert out == {"Mid-Range ($1K-$5K)": 2, "VIP ($10K+)": 1}


def test_discount_bands_are_strict(spark):
    out = {r["discount_range"]: r["quantity_sold"] for r in reports.discount_impact(_star(spark)).collect()}
    assert out == {"0% (No Discount)": 3, "1-10%": 1, "11-25%": 1}


def test_payment_shares_cover_the_whole_fact(spark):
    out = reports.payment_distribution(_star(spark)).collect()
    assert [r["payment_method_name"] for r in out] == ["Cash on Delivery", "UPI"]
    assert sum(r["pct_transactions"] for r in out) == Decimal("100.00")
    assert {r["payment_method_name"]: r["payment_type"] for r in out} == {"Cash on Delivery": "Offline", "UPI": "Online"}


def test_groups_without_sales_are_absent(spark):
    star = _star(spark)
    products = {r["product_id"] for r in reports.product_profitability(star).collect()}
    assert products == {"P1", "P2"}
    assert {r["category"] for r in reports.category_performance(star).collect()} == {"Books"}
