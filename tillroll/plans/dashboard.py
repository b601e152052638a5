"""Datasets behind the sales dashboard: four extracts and the sheets built on them.

The extracts (monthly, product, segment, state) are aggregates of the star;
the sheets re-aggregate an extract exactly as the dashboard's charts add its
rows (e.g. a sum of per-product margin percentages, which may pass 100).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.bands import SPEND_BOUNDS, SPEND_EXTRACT_LABELS
from tillroll.functions.dates import MONTH_NAMES, date_from_key
from tillroll.functions.money import exact_ratio
from tillroll.operators.warehouse import Star
from tillroll.plans import reports

MEASURES = ("sum_margin_pct", "total_revenue", "units_sold")


def monthly_extract(star: Star) -> DataFrame:
    """Revenue, lines and profit per year and month (month as its full name)."""
    return reports.monthly_sales(star).select(
        F.col("month_name").alias("month"), "year", "total_revenue", "total_transactions", "total_profit"
    )


def product_extract(star: Star) -> DataFrame:
    """Revenue, units and margin of every product sold (no limit; same-named products apart)."""
    per_product = star.fact.groupBy("product_id").agg(
        F.sum("line_total").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("profit").alias("profit"),
    )
    attrs = star.current_products().select("product_id", "product_name", "category")
    return per_product.join(attrs, "product_id", "inner").select(
        "product_id", "product_name", "category", "total_revenue", "units_sold",
        exact_ratio(
            "profit", "total_revenue", num_scale=2, den_scale=2, factor=100, precision=10
        ).alias("profit_margin_pct"),
    )


def segment_extract(
    star: Star, bounds: Sequence[float] = SPEND_BOUNDS, labels: Sequence[str] = SPEND_EXTRACT_LABELS
) -> DataFrame:
    """Spending tiers with dollar-range labels."""
    return reports.spending_segments(star, bounds, labels)


def state_extract(star: Star) -> DataFrame:
    """Revenue, distinct buyers and profit per current customer state."""
    return reports._per_state(star).select(
        "state",
        F.col("revenue").alias("total_revenue"),
        F.col("buyers").alias("total_customers"),
        "profit",
    )


def executive_kpis(monthly: DataFrame) -> DataFrame:
    """Headline totals from the monthly extract, with average line value and margin."""
    totals = monthly.agg(
        F.sum("total_revenue").cast(DecimalType(22, 2)).alias("total_revenue"),
        F.sum("total_profit").cast(DecimalType(22, 2)).alias("total_profit"),
        F.sum("total_transactions").cast("bigint").alias("total_transactions"),
    )
    return totals.select(
        "total_revenue", "total_profit", "total_transactions",
        exact_ratio("total_revenue", "total_transactions", num_scale=2, precision=22).alias(
            "average_order_value"
        ),
        exact_ratio(
            "total_profit", "total_revenue", num_scale=2, den_scale=2, factor=100, precision=10
        ).alias("profit_margin"),
    )


def monthly_trend_by_name(monthly: DataFrame) -> DataFrame:
    """Revenue per month name with all years merged, January first."""
    order = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col("month"))
    return (
        monthly.groupBy("month")
        .agg(F.sum("total_revenue").cast(DecimalType(22, 2)).alias("total_revenue"))
        .orderBy(order)
    )


def revenue_by_product_name(products: DataFrame) -> DataFrame:
    """Revenue per exact product name, merging products that share it, largest first."""
    return (
        products.groupBy("product_name")
        .agg(F.sum("total_revenue").cast(DecimalType(22, 2)).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), F.col("product_name").asc_nulls_last())
    )


def product_measure_table(products: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Long table of (category, product_name, measure, value) for the chosen measures."""
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    grouped = products.groupBy("category", "product_name").agg(
        F.sum("profit_margin_pct").alias("sum_margin_pct"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("units_sold").alias("units_sold"),
    )
    if not measures:
        return grouped.select(
            "category", "product_name", F.lit("").alias("measure"), F.lit(None).cast(DecimalType(24, 2)).alias("value")
        ).where(F.lit(False))
    pairs = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast(DecimalType(24, 2)).alias("value")) for m in measures]
    )
    return grouped.select("category", "product_name", F.inline(pairs))


def summed_margin_by_category(products: DataFrame) -> DataFrame:
    """Sum of the products' rounded margin percentages per category (not a true margin)."""
    return products.groupBy("category").agg(
        F.sum("profit_margin_pct").cast(DecimalType(20, 2)).alias("sum_margin_pct")
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per tier: customers, revenue, mean value and share of all customers.

    The share divides by a total over the (at most four) tier rows.
    """
    per_tier = segments.groupBy("spending_segment").agg(
        F.sum("customer_count").cast("bigint").alias("customer_count"),
        F.sum("segment_revenue").cast(DecimalType(22, 2)).alias("segment_revenue"),
        F.sum("avg_customer_value").cast(DecimalType(22, 2)).alias("avg_customer_value"),
    )
    whole = Window.partitionBy()
    return per_tier.select(
        "spending_segment", "customer_count", "segment_revenue", "avg_customer_value",
        exact_ratio("customer_count", "sum(customer_count) OVER ()", factor=100, precision=5).alias(
            "customer_share_pct"
        ),
    )


def state_summary(states: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Customers, profit and revenue per state, optionally only the listed states."""
    rows = states if keep is None else states.where(F.col("state").isin(list(keep)))
    out = rows.groupBy("state").agg(
        F.sum("total_customers").cast("bigint").alias("total_customers"),
        F.sum("profit").cast(DecimalType(22, 2)).alias("profit"),
        F.sum("total_revenue").cast(DecimalType(22, 2)).alias("total_revenue"),
    )
    return out.orderBy(F.col("total_revenue").desc(), F.col("state").asc_nulls_last())


def filter_star_fact(
    star: Star,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    categories: Sequence[str] | None = None,
    payment_methods: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Fact lines passing the dashboard's global filters (None means no filter on that field).

    Dates filter ``date_key`` and, on a stored fact, the ``sale_month``
    partition column too, so only the months in range are read. Category and region filters reduce their
    dimension first and semi-join it, so the fact is never widened.
    """
    fact = star.fact
    by_month = "sale_month" in fact.columns
    if date_from is not None:
        fact = fact.where(F.col("date_key") >= int(date_from.strftime("%Y%m%d")))
        if by_month:
            fact = fact.where(F.col("sale_month") >= int(date_from.strftime("%Y%m")))
    if date_to is not None:
        fact = fact.where(F.col("date_key") <= int(date_to.strftime("%Y%m%d")))
        if by_month:
            fact = fact.where(F.col("sale_month") <= int(date_to.strftime("%Y%m")))
    if payment_methods is not None:
        fact = fact.where(F.col("payment_method_name").isin(list(payment_methods)))
    if categories is not None:
        wanted = star.current_products().where(F.col("category").isin(list(categories))).select("product_id")
        fact = fact.join(wanted, "product_id", "left_semi")
    if regions is not None:
        wanted = star.current_customers().where(F.col("state").isin(list(regions))).select("customer_id")
        fact = fact.join(wanted, "customer_id", "left_semi")
    return fact


def filtered_sales_kpis(star: Star, **filters) -> DataFrame:
    """Headline figures over the filtered fact: lines, revenue, profit, buyers and ratios."""
    fact = filter_star_fact(star, **filters)
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    totals = per_customer.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(DecimalType(22, 2)).alias("revenue"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast(DecimalType(22, 2)).alias("profit"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
    )
    return totals.select(
        "lines", "revenue", "profit", "customers",
        exact_ratio("revenue", "lines", num_scale=2, precision=22).alias("average_line_value"),
        exact_ratio(
            "profit", "revenue", num_scale=2, den_scale=2, factor=100, precision=10
        ).alias("margin_pct"),
    )


#: The dashboard's global filters, as columns of the sales cube.
CUBE_FILTERS = ("month", "category", "payment_method_name", "state")


def sales_cube(star: Star) -> DataFrame:
    """Lines, revenue, profit and distinct customers for every combination of the global filters.

    One row per subset of :data:`CUBE_FILTERS` (named in ``filtered_by``, 'none' if empty) and
    combination of its values that has lines; columns outside the subset are null. Customers
    without a state are a group of their own.

    A customer has one state. So the fact is first reduced to one row per customer for each subset
    of the other filters; counting those rows counts customers exactly, and states only add up.
    """
    by_line = CUBE_FILTERS[:-1]
    lines = star.fact.join(star.current_products().select("product_id", "category"), "product_id").select(
        F.trunc(date_from_key(F.col("date_key")), "month").alias("month"),
        "category", "payment_method_name", "customer_id", "line_total", "profit",
    )
    # most rows are gone before they are repeated for each subset
    per_customer = lines.groupBy(*by_line, "customer_id").agg(
        F.count("*").alias("lines"), F.sum("line_total").alias("revenue"), F.sum("profit").alias("profit")
    )
    measures = [F.sum(c).alias(c) for c in ("lines", "revenue", "profit")]
    subsets = [["customer_id", *chosen] for n in range(len(by_line) + 1) for chosen in combinations(by_line, n)]
    customers = per_customer.groupingSets(subsets, "customer_id", *by_line).agg(
        *measures, *(F.grouping(c).alias(f"without_{c}") for c in by_line)
    )
    flags = [f"without_{c}" for c in by_line]
    per_state = (
        customers.join(star.current_customers().select("customer_id", "state"), "customer_id")
        .groupBy(*flags, *by_line, "state")
        .agg(*measures, F.count("*").alias("customers"))
    )
    both = F.array(
        F.struct(F.lit(0).alias("without_state"), F.col("state")),
        F.struct(F.lit(1).alias("without_state"), F.lit(None).cast("string").alias("state")),
    )
    cube = (
        per_state.select(*flags, *by_line, "lines", "revenue", "profit", "customers", F.inline(both))
        .groupBy(*flags, "without_state", *by_line, "state")
        .agg(*measures, F.sum("customers").alias("customers"))
    )
    named = F.concat_ws(",", *(F.when(F.col(f"without_{c}") == 0, c) for c in CUBE_FILTERS))
    return cube.select(
        F.when(named == "", "none").otherwise(named).alias("filtered_by"),
        *CUBE_FILTERS,
        "lines",
        F.col("revenue").cast(DecimalType(22, 2)).alias("revenue"),
        F.col("profit").cast(DecimalType(22, 2)).alias("profit"),
        "customers",
    )
