"""Star schema: customer, product, date and payment dimensions and a line-level fact.

Surrogate keys are pure functions of natural ids (see :mod:`tillroll.functions.keys`),
so the fact derives ``customer_key``, ``product_key`` and ``payment_method_key``
without joining the dimensions. The fact build joins order lines to their
header (on the unique order id) and to the product (on the unique product id,
for its cost); both parents are deduplicated by cleansing, so neither join can
multiply lines. A best-selling product concentrates lines on one join key.
Adaptive execution splits that partition when both sides are stored tables, so
build the fact from written production tables: a parent that is still an
aggregation by the join key keeps the hot key in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.dates import date_key, day_name, is_weekend, month_name
from tillroll.functions.keys import id_key
from tillroll.functions.money import half_up
from tillroll.functions.text import full_name
from tillroll.operators.cleanse import Production

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Payment methods of the sales fact with their keys and channel type.
PAYMENT_METHODS = [
    (1, "Credit Card", "Online"),
    (2, "Debit Card", "Online"),
    (3, "UPI", "Online"),
    (4, "Cash on Delivery", "Offline"),
    (5, "Net Banking", "Online"),
]

# Fields of a line's order and product that the fact holds or is computed from.
SALE_FIELDS = {
    "shop_transactions": ("customer_id", "transaction_date", "payment_method"),
    "shop_products": ("cost",),
}

FACT_COLUMNS = [
    "sales_key", "item_id", "transaction_id", "customer_key", "customer_id",
    "product_key", "product_id", "payment_method_key", "payment_method_name",
    "date_key", "quantity", "unit_price", "discount_percentage", "line_total", "profit",
]


def customer_key(customer_id="customer_id", version_date=None):
    return id_key(customer_id, "CUST", version_date=version_date)


def product_key(product_id="product_id", version_date=None):
    return id_key(product_id, "PROD", version_date=version_date)


def sales_key(item_id="item_id"):
    return id_key(item_id, "ITEM")


def payment_method_key(name):
    expr = None
    for key, method, _ in PAYMENT_METHODS:
        expr = F.when(name == method, F.lit(key)) if expr is None else expr.when(name == method, F.lit(key))
    return expr.cast("bigint")


def fact_keys() -> dict[str, Column]:
    """The fact's surrogate keys, as functions of its natural ids."""
    return {
        "sales_key": sales_key("item_id"),
        "customer_key": customer_key("customer_id"),
        "product_key": product_key("product_id"),
        "payment_method_key": payment_method_key(F.col("payment_method_name")),
    }


def payment_type(name):
    expr = None
    for _, method, kind in PAYMENT_METHODS:
        expr = F.when(name == method, F.lit(kind)) if expr is None else expr.when(name == method, F.lit(kind))
    return expr


def dim_payment_method(spark: SparkSession) -> DataFrame:
    """Five payment methods, keyed 1-5; Cash on Delivery is Offline, the rest Online."""
    return spark.createDataFrame(
        PAYMENT_METHODS, "payment_method_key bigint, payment_method_name string, payment_type string"
    )


def _calendar(days: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        month_name(F.month(d)).alias("month_name"),
        day_name(d).alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_date(transactions: DataFrame) -> DataFrame:
    """Calendar over whole years covering the non-null order dates, one row per day.

    Only the min/max of the order dates crosses a (tiny) global aggregate; the
    day rows are generated from that one-row range, so the dimension is bounded
    by the number of calendar years, not by the data volume.
    """
    bounds = transactions.agg(
        F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi")
    ).where(F.col("lo").isNotNull())
    days = bounds.select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
            )
        ).alias("full_date")
    )
    return _calendar(days)


def dim_customers(customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First-load customer dimension: one current version per accepted customer."""
    eff = F.lit(as_of).cast("date")
    return customers.select(
        customer_key("customer_id").alias("customer_key"),
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email", "city", "state", "country", "age_group", "registration_date",
        eff.alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )


def dim_products(products: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First-load product dimension: one current version per accepted product."""
    eff = F.lit(as_of).cast("date")
    return products.select(
        product_key("product_id").alias("product_key"),
        "product_id", "product_name", "category", "sub_category", "brand",
        eff.alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )


def fact_sales(items: DataFrame, transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Line-level sales fact from lines, accepted headers and accepted products.

    ``items`` may be the lines passing the row and key rules: the inner joins to
    the accepted (unique) headers and products are themselves the reference
    check, so accepted lines need no separate semi-join. Lines that already hold the
    :data:`SALE_FIELDS` of their header and product, as stored production lines do, aren't
    joined again. Lines whose header pays with another spelling than the five payment methods
    drop out. ``profit = round(line_total - quantity * cost, 2)``, possibly negative.
    """
    joined = items
    if not {field for fields in SALE_FIELDS.values() for field in fields} <= set(items.columns):
        headers = transactions.select("transaction_id", *SALE_FIELDS["shop_transactions"])
        costs = products.select("product_id", *SALE_FIELDS["shop_products"])
        joined = items.join(headers, "transaction_id", "inner").join(costs, "product_id", "inner")
    joined = joined.where(F.col("payment_method").isin([m for _, m, _ in PAYMENT_METHODS]))
    joined = joined.withColumnRenamed("payment_method", "payment_method_name")
    q = F.col("quantity").cast(DecimalType(10, 0))
    profit = half_up(F.col("line_total") - q * F.col("cost"), 2).cast(DecimalType(12, 2))
    return (
        joined.withColumns({"date_key": date_key(F.col("transaction_date")), "profit": profit, **fact_keys()})
        .select(*FACT_COLUMNS)
    )


@dataclass(frozen=True)
class Star:
    """The sales star schema."""

    fact: DataFrame
    customers: DataFrame
    products: DataFrame
    dates: DataFrame
    payment_methods: DataFrame

    def current_customers(self) -> DataFrame:
        return self.customers.where(F.col("is_current"))

    def current_products(self) -> DataFrame:
        return self.products.where(F.col("is_current"))


def build_star(
    spark: SparkSession, production: Production, as_of=DEFAULT_AS_OF, orders: DataFrame | None = None
) -> Star:
    """The star schema over accepted production rows (lazy; nothing runs yet).

    The calendar covers the dates of ``orders``, by default the accepted ones.
    """
    return Star(
        fact=fact_sales(production.keyed["shop_transaction_items"], production.transactions, production.products),
        customers=dim_customers(production.customers, as_of),
        products=dim_products(production.products, as_of),
        dates=dim_date(production.transactions if orders is None else orders),
        payment_methods=dim_payment_method(spark),
    )
