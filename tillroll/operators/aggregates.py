"""Aggregate tables and derived attributes over the star schema.

Distinct orders and distinct customers per day or per customer are counted by
chaining aggregations (line -> order -> customer -> day) instead of two exact
distinct counts in one aggregate: an order has exactly one customer and one
date, so each step is exact, every step combines partially before its
shuffle, and no row is duplicated by an ``Expand``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.bands import SPEND_BOUNDS, SPEND_LABELS, band
from tillroll.functions.money import exact_ratio
from tillroll.operators.warehouse import Star


def _per_order(fact: DataFrame) -> DataFrame:
    return fact.groupBy("transaction_id", "customer_id", "date_key").agg(
        F.sum("line_total").alias("revenue"),
        F.sum("profit").alias("profit"),
    )


def agg_daily_sales(star: Star) -> DataFrame:
    """Per sale date: orders, revenue, profit and distinct customers."""
    per_customer_day = _per_order(star.fact).groupBy("date_key", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    return per_customer_day.groupBy("date_key").agg(
        F.sum("orders").cast("bigint").alias("total_transactions"),
        F.sum("revenue").cast(DecimalType(22, 2)).alias("total_revenue"),
        F.sum("profit").cast(DecimalType(22, 2)).alias("total_profit"),
        F.count(F.lit(1)).alias("unique_customers"),
    )


def agg_product_performance(star: Star) -> DataFrame:
    """Per product: units, revenue, profit and mean line discount (non-null discounts)."""
    out = star.fact.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("line_total").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.sum("discount_percentage").alias("_disc_sum"),
        F.count("discount_percentage").alias("_disc_n"),
    )
    return out.select(
        "product_id", "total_quantity_sold", "total_revenue", "total_profit",
        exact_ratio("_disc_sum", "_disc_n", num_scale=2, precision=5).alias("avg_discount_percentage"),
    )


def agg_customer_metrics(star: Star) -> DataFrame:
    """Per customer: orders, spend, spend per order and last purchase date."""
    per_customer = _per_order(star.fact).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("revenue").cast(DecimalType(22, 2)).alias("total_spent"),
        F.max("date_key").alias("_last_key"),
    )
    last = F.to_date(F.col("_last_key").cast("string"), "yyyyMMdd")
    return per_customer.select(
        "customer_id", "total_transactions", "total_spent",
        exact_ratio("total_spent", "total_transactions", num_scale=2, precision=22).alias(
            "avg_order_value"
        ),
        last.alias("last_purchase_date"),
    )


def fact_discount_amounts(star: Star) -> DataFrame:
    """Per fact line: list value, charged total and the discount given (may be negative)."""
    gross = (F.col("quantity").cast(DecimalType(10, 0)) * F.col("unit_price")).cast(DecimalType(22, 2))
    return star.fact.select(
        "item_id",
        gross.alias("gross_amount"),
        "line_total",
        (gross - F.col("line_total")).cast(DecimalType(22, 2)).alias("discount_amount"),
    )


def customer_segment_attribute(
    star: Star,
    bounds: Sequence[float] = SPEND_BOUNDS,
    labels: Sequence[str] = SPEND_LABELS,
) -> DataFrame:
    """Every current customer with total spend and spending tier (null without purchases)."""
    spend = star.fact.groupBy("customer_id").agg(F.sum("line_total").alias("total_spent"))
    return (
        star.current_customers()
        .select("customer_id")
        .join(spend, "customer_id", "left")
        .select(
            "customer_id",
            F.col("total_spent").cast(DecimalType(22, 2)).alias("total_spent"),
            band(F.col("total_spent"), bounds, labels).alias("customer_segment"),
        )
    )


def product_price_range(products: DataFrame, bounds: Sequence[float], labels: Sequence[str]) -> DataFrame:
    """Each product's list price banded by the caller's bounds (a bound starts the higher band)."""
    return products.select("product_id", "price", band(F.col("price"), bounds, labels).alias("price_range"))


def product_profit_margins(products: DataFrame) -> DataFrame:
    """Each product's margin ``100 * (price - cost) / price``, exact then half up."""
    return products.select(
        "product_id", "price", "cost",
        exact_ratio(
            "price - cost", "price", num_scale=2, den_scale=2, factor=100, precision=10
        ).alias("profit_margin_pct"),
    )


def holiday_flags(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar days flagged when listed as a holiday, with their sorted distinct names.

    The holiday calendar holds a few rows per year, so it is collapsed to one
    row per date before the join and the join never multiplies days.
    """
    names = holidays.groupBy("holiday_date").agg(F.array_sort(F.collect_set("holiday_name")).alias("names"))
    joined = dates.join(names, dates["full_date"] == names["holiday_date"], "left")
    return joined.select(
        "date_key", "full_date",
        F.col("names").isNotNull().alias("is_holiday"),
        F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("holiday_names"),
    )


def approx_daily_unique_customers(star: Star, rsd: float = 0.01) -> DataFrame:
    """Per sale date: sketch estimates of orders and customers, and exact revenue.

    HyperLogLog++ sketches merge partially per partition, so the cost is one
    pass over the fact with fixed-size state per day.
    """
    return star.fact.groupBy("date_key").agg(
        F.approx_count_distinct("transaction_id", rsd).cast("double").alias("approx_transactions"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers"),
        F.sum("line_total").alias("total_revenue"),
    )


def approx_monthly_unique_customers(star: Star, rsd: float = 0.01) -> DataFrame:
    """Per year and month with lines: estimated distinct buying customers."""
    dk = F.col("date_key")
    return star.fact.groupBy(
        (dk / 10000).cast("int").alias("year"), ((dk / 100).cast("int") % 100).cast("int").alias("month")
    ).agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers"))


def approx_state_unique_customers(star: Star, rsd: float = 0.01) -> DataFrame:
    """Per current customer state with lines: estimated distinct buying customers.

    Lines are first reduced to distinct buyers (a partial aggregation), then
    joined to the customer's state.
    """
    buyers = star.fact.select("customer_id").distinct()
    states = star.current_customers().select("customer_id", "state")
    return (
        buyers.join(states, "customer_id", "inner")
        .groupBy("state")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers"))
    )
