"""Synthetic shop data of any size with the shop's domains and invariants.

Every value is a hash of (seed, row number, field), so the output is the same
under any partitioning and on any rerun. Ids are dense (``CUST`` + 10 digits
and so on), so an order draws its customer, and a line its product, as a
number and formats the id directly: only list prices need a join, which is an
equi-join on the unique product id. Invariants: every reference resolves,
prices exceed costs, line totals are the half-up discounted totals and order
totals are the sums of their lines, so the quality score of a generated set
is 100.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.dates import ntz_literal
from tillroll.functions.money import line_total
from tillroll.operators.warehouse import PAYMENT_METHODS
from tillroll.sources.feeds import Feeds

# Product categories with their sub-categories, as the catalogue names them.
CATEGORIES = [
    ("Electronics", ["Phones", "Laptops", "Tablets", "Accessories"]),
    ("Clothing", ["Men", "Women", "Kids"]),
    ("Home & Kitchen", ["Appliances", "Cookware", "Bedding"]),
    ("Books", ["Fiction", "Non-Fiction", "Academic"]),
    ("Sports", ["Equipment", "Clothing", "Accessories"]),
    ("Beauty", ["Skincare", "Makeup", "Haircare"]),
]
# Lowest and highest list price of a category whose own range isn't given.
PRICE_RANGE = (120.0, 30720.0)
AGE_GROUPS = ["18-25", "25-35", "35-50", "50+"]
DISCOUNTS = [0, 5, 10, 15, 20]

# Invented name, place and word lists for generated rows.
FIRST_NAMES = ["Aarin", "Bela", "Corin", "Dara", "Eshan", "Faye", "Gopal", "Hira", "Ilan", "Juno",
               "Kavi", "Lira", "Mohan", "Nila", "Oren", "Pria", "Quin", "Rohan", "Sana", "Tarun"]
LAST_NAMES = ["Valdor", "Mondave", "Esklar", "Zandrel", "Cendral", "Hestin", "Ivaro", "Korran",
              "Lunet", "Marrow", "Navel", "Orrin", "Pell", "Quarry", "Rask", "Sorn"]
CITIES = ["Andorpur", "Belgarh", "Corvanagar", "Dunmere", "Eastvale", "Fenwick", "Galdor", "Harrowby"]
STATES = ["Kagota", "Nezenne", "Soqu", "Gotaden", "Bhatakaan", "Sotolpurra"]
WORDS = ["Nova", "Rune", "Vista", "Lumen", "Maple", "Ivory", "Orbit", "Pulse", "Quartz", "Ember",
         "Drift", "Cobalt", "Willow", "Zephyr", "Aster", "Birch"]
DOMAINS = ["mailbox.test", "inbox.example", "webmail.example", "post.invalid"]


def _hash(seed: int, field: str, row: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), row)


def _index(seed: int, field: str, row: Column, n: int | Column) -> Column:
    return F.pmod(_hash(seed, field, row), n if isinstance(n, Column) else F.lit(n))


def _uniform(seed: int, field: str, row: Column) -> Column:
    return F.pmod(_hash(seed, field, row), F.lit(1 << 30)) / float(1 << 30)


def _pick(values: list, seed: int, field: str, row: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_index(seed, field, row, len(values)) + 1).cast("int"))


def _rows(spark: SparkSession, n: int, rows_per_partition: int = 1_000_000) -> DataFrame:
    return spark.range(0, n, 1, max(1, -(-n // rows_per_partition)))


def generate_customers(spark: SparkSession, n: int, seed: int, as_of: dt.date) -> DataFrame:
    """``n`` customers registered within the two years before ``as_of``; emails are unique."""
    r = F.col("id")
    first = _pick(FIRST_NAMES, seed, "first", r)
    last = _pick(LAST_NAMES, seed, "last", r)
    return _rows(spark, n).select(
        F.format_string("CUST%010d", r + 1).alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.lower(F.concat_ws("", first, F.lit("."), last, (r + 1).cast("string"), F.lit("@"),
                            _pick(DOMAINS, seed, "domain", r))).alias("email"),
        F.format_string("%010d", _index(seed, "phone", r, 10**10)).alias("phone"),
        F.date_sub(F.lit(as_of).cast("date"), _index(seed, "registered", r, 730).cast("int")).alias("registration_date"),
        _pick(CITIES, seed, "city", r).alias("city"),
        _pick(STATES, seed, "state", r).alias("state"),
        F.lit("India").alias("country"),
        _pick(AGE_GROUPS, seed, "age", r).alias("age_group"),
    )


def category_price_ranges(products: DataFrame) -> dict[str, tuple[float, float]]:
    """Lowest and highest valid list price of each generated category in a catalogue."""
    known = products.where(F.col("category").isin([name for name, _ in CATEGORIES]) & (F.col("price") > 0))
    ranges = known.groupBy("category").agg(F.min("price"), F.max("price")).collect()
    return {category: (float(low), float(high)) for category, low, high in ranges}


def generate_products(
    spark: SparkSession, n: int, seed: int, price_ranges: dict[str, tuple[float, float]] | None = None
) -> DataFrame:
    """``n`` products spread evenly over the categories; cost is 40-70% of the list price.

    List prices stay in their category's range; cheap products are the commonest.
    """
    r = F.col("id")
    cat = (r % len(CATEGORIES)).cast("int") + 1
    names = F.array(*[F.lit(c[0]) for c in CATEGORIES])
    subs = F.array(*[F.array(*[F.lit(s) for s in c[1]]) for c in CATEGORIES])
    sub_list = F.element_at(subs, cat)
    sub = F.element_at(sub_list, (_index(seed, "sub", r, F.size(sub_list)) + 1).cast("int"))
    ranges = [(price_ranges or {}).get(name, PRICE_RANGE) for name, _ in CATEGORIES]
    low, high = (F.element_at(F.array(*map(F.lit, bounds)), cat) for bounds in zip(*ranges))
    price = F.round(low * F.pow(high / low, _uniform(seed, "price", r)), 2).cast(DecimalType(12, 2))
    share = (F.lit(0.4) + F.lit(0.3) * _uniform(seed, "cost", r)).cast(DecimalType(5, 4))
    return _rows(spark, n).select(
        F.format_string("PROD%010d", r + 1).alias("product_id"),
        F.concat_ws(" ", _pick(WORDS, seed, "name", r), sub).alias("product_name"),
        F.element_at(names, cat).alias("category"),
        sub.alias("sub_category"),
        price.alias("price"),
        F.greatest(F.round(price * share, 2), F.lit(0.01)).cast(DecimalType(12, 2)).alias("cost"),
        _pick(WORDS, seed, "brand", r).alias("brand"),
        (_index(seed, "stock", r, 991) + 10).cast("int").alias("stock_quantity"),
        F.format_string("SUP%04d", _index(seed, "supplier", r, 50) + 1).alias("supplier_id"),
    )


def generate_transactions(
    spark: SparkSession, n: int, n_customers: int, start: dt.date, end: dt.date, seed: int
) -> DataFrame:
    """``n`` order headers of existing customers, dated uniformly in [start, end]; totals start at 0."""
    r = F.col("id")
    days = (end - start).days + 1
    seconds = _index(seed, "time", r, 86400)
    return _rows(spark, n).select(
        F.format_string("TXN%012d", r + 1).alias("transaction_id"),
        F.format_string("CUST%010d", _index(seed, "customer", r, n_customers) + 1).alias("customer_id"),
        F.date_add(F.lit(start).cast("date"), _index(seed, "date", r, days).cast("int")).alias("transaction_date"),
        F.format_string("%02d:%02d:%02d", (seconds / 3600).cast("int"), ((seconds / 60).cast("int") % 60),
                        (seconds % 60)).alias("transaction_time"),
        _pick([m for _, m, _ in PAYMENT_METHODS], seed, "payment", r).alias("payment_method"),
        F.format_string("%d %s Rd, %s", (_index(seed, "house", r, 900) + 1), _pick(WORDS, seed, "street", r),
                        _pick(CITIES, seed, "addr_city", r)).alias("shipping_address"),
        F.lit(0).cast(DecimalType(12, 2)).alias("total_amount"),
    )


def generate_items(spark: SparkSession, n_transactions: int, products: DataFrame, n_products: int, seed: int) -> DataFrame:
    """One to five lines per order at list price, quantity 1-5, discount 0-20% in steps of 5."""
    t = F.col("id")
    lines = _rows(spark, n_transactions).select(
        t.alias("txn"), F.explode(F.sequence(F.lit(1), (_index(seed, "lines", t, 5) + 1).cast("int"))).alias("j")
    )
    row = F.col("txn") * 5 + F.col("j")
    drawn = lines.select(
        F.format_string("ITEM%013d", row).alias("item_id"),
        F.format_string("TXN%012d", F.col("txn") + 1).alias("transaction_id"),
        F.format_string("PROD%010d", _index(seed, "product", row, n_products) + 1).alias("product_id"),
        (_index(seed, "quantity", row, 5) + 1).cast("int").alias("quantity"),
        _pick(DISCOUNTS, seed, "discount", row).cast(DecimalType(5, 2)).alias("discount_percentage"),
    )
    priced = drawn.join(products.select("product_id", F.col("price").alias("unit_price")), "product_id", "inner")
    return priced.select(
        "item_id", "transaction_id", "product_id", "quantity", "unit_price", "discount_percentage",
        line_total(F.col("quantity"), F.col("unit_price"), F.col("discount_percentage"))
        .cast(DecimalType(12, 2))
        .alias("line_total"),
    )


def with_order_totals(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Headers with ``total_amount`` set to the sum of their lines' totals (0 without lines)."""
    totals = items.groupBy("transaction_id").agg(F.sum("line_total").alias("_total"))
    return transactions.join(totals, "transaction_id", "left").select(
        *[c for c in transactions.columns if c != "total_amount"],
        F.coalesce(F.col("_total"), F.lit(0)).cast(DecimalType(12, 2)).alias("total_amount"),
    ).select(*transactions.columns)


@dataclass(frozen=True)
class StoreSize:
    customers: int
    products: int
    transactions: int


def generate_store(
    spark: SparkSession,
    size: StoreSize,
    seed: int = 42,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 12, 31),
    loaded_at: dt.datetime = dt.datetime(2025, 1, 1),
    price_ranges: dict[str, tuple[float, float]] | None = None,
) -> Feeds:
    """A related customer, product, order and line set of exactly the requested sizes.

    ``price_ranges`` gives the lowest and highest list price per category (see :func:`category_price_ranges`).
    """
    at = ntz_literal(loaded_at)
    customers = generate_customers(spark, size.customers, seed, end)
    products = generate_products(spark, size.products, seed, price_ranges)
    items = generate_items(spark, size.transactions, products, size.products, seed)
    headers = with_order_totals(
        generate_transactions(spark, size.transactions, size.customers, start, end, seed), items
    )
    batch = F.lit(1).cast("bigint")
    return Feeds(
        customers.withColumn("loaded_at", at),
        products.withColumn("loaded_at", at),
        headers.withColumns({"loaded_at": at, "batch_id": batch}),
        items.withColumns({"loaded_at": at, "batch_id": batch}),
    )
