"""The ten sales reports over the star schema.

Conventions shared by all reports: ``lines`` and "transactions" count fact rows
(order lines), revenue is ``sum(line_total)``, profit ``sum(profit)`` and units
``sum(quantity)``. Means and ratios are exact and rounded half up to 2 places.
Customer and product attributes come from the current dimension rows.

Plan shape: every report aggregates the fact on its narrowest key first
(product, customer or day) and only then joins a dimension, so a join never
sees more rows than there are distinct keys, and partial aggregation absorbs
hot keys (a best-selling product, a very active account) before any shuffle.
Top-n reports take the n rows first and join the n winners to the dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.bands import SPEND_BOUNDS, SPEND_LABELS, band, band_position
from tillroll.functions.dates import DAY_NAMES, date_from_key, key_month, key_year, month_name
from tillroll.functions.money import exact_mean, exact_ratio
from tillroll.operators.warehouse import DEFAULT_AS_OF, Star, payment_type

DISCOUNT_BANDS = ["0% (No Discount)", "1-10%", "11-25%", "26-50%", "50%+"]


def _lines() -> F.Column:
    return F.count(F.lit(1))


def _per_product(star: Star) -> DataFrame:
    return star.fact.groupBy("product_id").agg(
        _lines().alias("lines"),
        F.sum("line_total").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("unit_price").alias("sum_unit_price"),
    )


def _product_attributes(star: Star) -> DataFrame:
    return star.current_products().select("product_id", "product_name", "category")


def top_products(star: Star, n: int = 10) -> DataFrame:
    """Top ``n`` products by revenue (ties by product_id) with lines, units and mean unit price."""
    top = (
        _per_product(star)
        .orderBy(F.col("revenue").desc(), F.col("product_id").asc())
        .limit(n)
    )
    return (
        top.join(_product_attributes(star), "product_id", "inner")
        .select(
            "product_id", "product_name", "category",
            F.col("lines").alias("times_sold"),
            F.col("revenue").alias("total_revenue"),
            F.col("units").alias("units_sold"),
            exact_mean("sum_unit_price", "lines").alias("avg_price"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
    )


def monthly_sales(star: Star) -> DataFrame:
    """Lines, revenue, profit, distinct buyers and mean line value per calendar month."""
    dk = F.col("date_key")
    monthly = star.fact.groupBy(key_year(dk).alias("year"), key_month(dk).alias("month")).agg(
        _lines().alias("total_transactions"),
        F.sum("line_total").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return monthly.select(
        "year", "month",
        month_name(F.col("month")).alias("month_name"),
        "total_transactions", "total_revenue", "total_profit", "unique_customers",
        exact_mean("total_revenue", "total_transactions").alias("avg_transaction_value"),
    ).orderBy("year", "month")


def customer_spend(star: Star) -> DataFrame:
    """Total spend and line count per buying customer."""
    return star.fact.groupBy("customer_id").agg(
        F.sum("line_total").alias("total_spent"),
        _lines().alias("lines"),
    )


def spending_segments(
    star: Star,
    bounds: Sequence[float] = SPEND_BOUNDS,
    labels: Sequence[str] = SPEND_LABELS,
) -> DataFrame:
    """Customers, revenue and mean customer value per spending tier, in tier order."""
    tiers = customer_spend(star).withColumn("spending_segment", band(F.col("total_spent"), bounds, labels))
    out = tiers.groupBy("spending_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_spent").alias("segment_revenue"),
    )
    return out.select(
        "spending_segment", "customer_count",
        F.col("segment_revenue").cast(DecimalType(22, 2)).alias("segment_revenue"),
        exact_mean("segment_revenue", "customer_count", precision=22).alias("avg_customer_value"),
    ).orderBy(band_position(F.col("spending_segment"), labels))


def category_performance(star: Star) -> DataFrame:
    """Distinct products sold, revenue, profit, units and true margin per category."""
    per_product = _per_product(star).join(_product_attributes(star), "product_id", "inner")
    out = per_product.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("revenue").cast(DecimalType(22, 2)).alias("category_revenue"),
        F.sum("profit").cast(DecimalType(22, 2)).alias("category_profit"),
        F.sum("units").cast("bigint").alias("units_sold"),
    )
    return out.select(
        "category", "product_count", "category_revenue", "category_profit", "units_sold",
        exact_ratio(
            "category_profit", "category_revenue",
            num_scale=2, den_scale=2, factor=100, precision=10,
        ).alias("profit_margin_pct"),
    ).orderBy(F.col("category_revenue").desc(), F.col("category").asc())


def payment_distribution(star: Star) -> DataFrame:
    """Lines and revenue per payment method with their shares of the whole fact.

    Shares divide by totals over the (at most five) method rows, computed with a
    window over that tiny aggregate, not over the fact.
    """
    per_method = star.fact.groupBy("payment_method_name").agg(
        _lines().alias("transaction_count"),
        F.sum("line_total").alias("total_revenue"),
    )
    whole = Window.partitionBy()
    return per_method.select(
        "payment_method_name",
        payment_type(F.col("payment_method_name")).alias("payment_type"),
        "transaction_count", "total_revenue",
        exact_ratio(
            "transaction_count", "sum(transaction_count) OVER ()", factor=100, precision=10,
        ).alias("pct_transactions"),
        exact_ratio(
            "total_revenue", "sum(total_revenue) OVER ()",
            num_scale=2, den_scale=2, factor=100, precision=10,
        ).alias("pct_revenue"),
    ).orderBy(F.col("total_revenue").desc(), F.col("payment_method_name").asc())


def _per_state(star: Star) -> DataFrame:
    per_customer = star.fact.groupBy("customer_id").agg(
        _lines().alias("lines"),
        F.sum("line_total").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    states = star.current_customers().select("customer_id", "state")
    return per_customer.join(states, "customer_id", "inner").groupBy("state").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(DecimalType(22, 2)).alias("revenue"),
        F.sum("profit").cast(DecimalType(22, 2)).alias("profit"),
    )


def state_performance(star: Star) -> DataFrame:
    """Buyers, lines and revenue per current customer state (null state one group)."""
    return _per_state(star).select(
        "state",
        F.col("buyers").alias("unique_customers"),
        F.col("lines").alias("transaction_count"),
        F.col("revenue").alias("state_revenue"),
        exact_ratio("revenue", "buyers", num_scale=2, precision=22).alias("revenue_per_customer"),
    ).orderBy(F.col("state_revenue").desc(), F.col("state").asc_nulls_last())


def customer_lifetime_value(star: Star, as_of: dt.date = DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """Top ``n`` customers by spend (ties by customer_id) with lines, mean line and account age."""
    top = customer_spend(star).orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()).limit(n)
    people = star.current_customers().select("customer_id", "full_name", "email", "registration_date")
    return (
        top.join(people, "customer_id", "inner")
        .select(
            "customer_id", "full_name", "email",
            F.col("lines").alias("transaction_count"),
            "total_spent",
            exact_mean("total_spent", "lines").alias("avg_order_value"),
            F.datediff(F.lit(as_of).cast("date"), F.col("registration_date")).alias("days_since_registration"),
        )
        .orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    )


def product_profitability(star: Star, n: int = 15) -> DataFrame:
    """Top ``n`` products by profit (ties by product_id) with revenue, margin, units and mean price."""
    top = _per_product(star).orderBy(F.col("profit").desc(), F.col("product_id").asc()).limit(n)
    return (
        top.join(_product_attributes(star), "product_id", "inner")
        .select(
            "product_id", "product_name", "category",
            F.col("revenue").alias("product_revenue"),
            F.col("profit").alias("product_profit"),
            exact_ratio(
                "profit", "revenue", num_scale=2, den_scale=2, factor=100, precision=10,
            ).alias("profit_margin_pct"),
            F.col("units").alias("units_sold"),
            exact_mean("sum_unit_price", "lines").alias("avg_selling_price"),
        )
        .orderBy(F.col("product_profit").desc(), F.col("product_id").asc())
    )


def weekday_sales(star: Star) -> DataFrame:
    """Lines, mean line, revenue and selling days per weekday, Monday first, all years together."""
    per_day = star.fact.groupBy("date_key").agg(
        _lines().alias("lines"),
        F.sum("line_total").alias("revenue"),
    )
    d = date_from_key(F.col("date_key"))
    per_weekday = per_day.groupBy(F.weekday(d).alias("weekday")).agg(
        F.sum("lines").cast("bigint").alias("transaction_count"),
        F.sum("revenue").cast(DecimalType(22, 2)).alias("total_day_revenue"),
        F.count(F.lit(1)).alias("sales_days"),
    )
    names = F.element_at(F.array(*[F.lit(x) for x in DAY_NAMES]), F.col("weekday") + 1)
    return per_weekday.orderBy("weekday").select(
        names.alias("day_name"),
        "transaction_count",
        exact_mean("total_day_revenue", "transaction_count").alias("avg_transaction_value"),
        "total_day_revenue",
        "sales_days",
    )


def discount_band(unit_price: F.Column, quantity: F.Column, line_total: F.Column) -> F.Column:
    """Effective discount band of a line, first match, exact and strict comparisons."""
    gross = unit_price * quantity.cast(DecimalType(10, 0))

    def share(x: str) -> F.Column:
        return gross * F.lit(x).cast(DecimalType(3, 2))

    return (
        F.when(line_total == gross, F.lit(DISCOUNT_BANDS[0]))
        .when(line_total > share("0.90"), F.lit(DISCOUNT_BANDS[1]))
        .when(line_total > share("0.75"), F.lit(DISCOUNT_BANDS[2]))
        .when(line_total > share("0.50"), F.lit(DISCOUNT_BANDS[3]))
        .otherwise(F.lit(DISCOUNT_BANDS[4]))
    )


def discount_impact(star: Star) -> DataFrame:
    """Lines (reported as quantity_sold), revenue, mean line and profit per discount band."""
    banded = star.fact.withColumn(
        "discount_range", discount_band(F.col("unit_price"), F.col("quantity"), F.col("line_total"))
    )
    out = banded.groupBy("discount_range").agg(
        _lines().alias("quantity_sold"),
        F.sum("line_total").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
    )
    return out.select(
        "discount_range", "quantity_sold", "total_revenue",
        exact_mean("total_revenue", "quantity_sold").alias("avg_line_total"),
        "total_profit",
    ).orderBy(band_position(F.col("discount_range"), DISCOUNT_BANDS))


# Report order of the analytics run: (output name, report name).
REPORTS = [
    ("query_01", "top_products"),
    ("query_02", "monthly_sales"),
    ("query_03", "spending_segments"),
    ("query_04", "category_performance"),
    ("query_05", "payment_distribution"),
    ("query_06", "state_performance"),
    ("query_07", "customer_lifetime_value"),
    ("query_08", "product_profitability"),
    ("query_09", "weekday_sales"),
    ("query_10", "discount_impact"),
]

REPORT_FUNCTIONS = {
    "top_products": top_products,
    "monthly_sales": monthly_sales,
    "spending_segments": spending_segments,
    "category_performance": category_performance,
    "payment_distribution": payment_distribution,
    "state_performance": state_performance,
    "customer_lifetime_value": customer_lifetime_value,
    "product_profitability": product_profitability,
    "weekday_sales": weekday_sales,
    "discount_impact": discount_impact,
}
