"""Declared schemas of the raw retail feeds.

Feeds are always read with these schemas, never with inference: ids and phones
stay text (a phone such as ``0987654321`` keeps its leading zero) and money
stays exact decimal.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("registration_date", DateType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("age_group", StringType()),
    ("loaded_at", TimestampNTZType()),
)

SHOP_PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("price", MONEY),
    ("cost", MONEY),
    ("brand", StringType()),
    ("stock_quantity", IntegerType()),
    ("supplier_id", StringType()),
    ("loaded_at", TimestampNTZType()),
)

SHOP_TRANSACTIONS = _schema(
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("transaction_date", DateType()),
    ("transaction_time", StringType()),
    ("payment_method", StringType()),
    ("shipping_address", StringType()),
    ("total_amount", MONEY),
    ("loaded_at", TimestampNTZType()),
    ("batch_id", LongType()),
)

SHOP_TRANSACTION_ITEMS = _schema(
    ("item_id", StringType()),
    ("transaction_id", StringType()),
    ("product_id", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("discount_percentage", PERCENT),
    ("line_total", MONEY),
    ("loaded_at", TimestampNTZType()),
    ("batch_id", LongType()),
)

CUSTOMER_CHANGES_FEED = _schema(
    ("customer_id", StringType()),
    ("changed_at", TimestampNTZType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("age_group", StringType()),
    ("change_kind", StringType()),
)

PRODUCT_CHANGES_FEED = _schema(
    ("product_id", StringType()),
    ("changed_at", TimestampNTZType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("price", MONEY),
    ("cost", MONEY),
    ("brand", StringType()),
)

HOLIDAYS = _schema(
    ("holiday_date", DateType()),
    ("holiday_name", StringType()),
)

FEED_SCHEMAS: dict[str, StructType] = {
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_transactions": SHOP_TRANSACTIONS,
    "shop_transaction_items": SHOP_TRANSACTION_ITEMS,
    "customer_changes_feed": CUSTOMER_CHANGES_FEED,
    "product_changes_feed": PRODUCT_CHANGES_FEED,
    # a later delivery of each change feed
    "customer_changes_feed_2": CUSTOMER_CHANGES_FEED,
    "product_changes_feed_2": PRODUCT_CHANGES_FEED,
    "holidays": HOLIDAYS,
}

# The four core feeds in load order (parents before children).
CORE_FEEDS = ("shop_customers", "shop_products", "shop_transactions", "shop_transaction_items")

# Delivery bookkeeping columns; they are not part of a row's business content.
DELIVERY_COLUMNS = ("loaded_at", "batch_id")

# Primary key (first column) of each core feed.
PRIMARY_KEYS = {
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_transactions": "transaction_id",
    "shop_transaction_items": "item_id",
}


def business_columns(name: str) -> list[str]:
    """Columns of a feed that carry business content (delivery columns removed)."""
    return [f.name for f in FEED_SCHEMAS[name].fields if f.name not in DELIVERY_COLUMNS]
