"""Incremental loading of order lines into the sales fact, batch range by batch range.

A line enters the fact once its order's first header has arrived, when its
own first delivery and that header pass the production row rules, the header
pays with one of the five payment methods, and the customer and the product
are accepted production rows. Profit uses the accepted product's cost.

Loads are restartable: each call processes the batches after the last
committed one up to ``up_to_batch`` as one run of the delivery state (see
:mod:`tillroll.streaming.deliveries`); stopping after any run and calling again
continues from the commit, and replaying a committed range changes nothing.
The result does not depend on how batches are grouped into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from tillroll.functions.dates import date_key
from tillroll.functions.money import half_up
from tillroll.operators.cleanse import passes_row_rules
from tillroll.operators.warehouse import PAYMENT_METHODS
from tillroll.streaming.deliveries import HEADER_AS, DeliveryState, apply_deliveries

INCREMENTAL_FACT = StructType(
    [
        StructField("item_id", StringType()),
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("date_key", IntegerType()),
        StructField("quantity", IntegerType()),
        StructField("line_total", DecimalType(12, 2)),
        StructField("profit", DecimalType(12, 2)),
        StructField("first_batch_id", LongType()),
    ]
)


def fact_from_matched(matched: DataFrame, customer_ids: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows of matched lines that pass the line, header, payment, customer and product rules."""
    ok = passes_row_rules("shop_transaction_items") & passes_row_rules("shop_transactions", rename=HEADER_AS)
    ok = ok & F.col("header_payment_method").isin([m for _, m, _ in PAYMENT_METHODS])
    valid = matched.where(ok)
    customers = customer_ids.select(F.col("customer_id").alias("header_customer_id"))
    with_customer = valid.join(customers, "header_customer_id", "left_semi")
    priced = with_customer.join(products.select("product_id", "cost"), "product_id", "inner")
    q = F.col("quantity").cast(DecimalType(10, 0))
    return priced.select(
        "item_id",
        "transaction_id",
        F.col("header_customer_id").alias("customer_id"),
        "product_id",
        date_key(F.col("header_transaction_date")).alias("date_key"),
        "quantity",
        "line_total",
        half_up(F.col("line_total") - q * F.col("cost"), 2).cast(DecimalType(12, 2)).alias("profit"),
        F.col("batch_id").alias("first_batch_id"),
    )


def load_batches(
    spark: SparkSession,
    state_root: str,
    items: DataFrame,
    transactions: DataFrame,
    customer_ids: DataFrame,
    products: DataFrame,
    up_to_batch: int,
    buckets: int = 64,
) -> bool:
    """Load the batches after the last committed one up to ``up_to_batch``; False if nothing to do.

    ``buckets`` counts the buckets of a state that is new.
    """
    state = DeliveryState(spark, state_root, buckets)
    last = state.last_committed_batch()
    if last is not None and last >= up_to_batch:
        return False
    lower = F.lit(True) if last is None else F.col("batch_id") > last
    in_range = lower & (F.col("batch_id") <= up_to_batch)

    def write_fact(matched: DataFrame, run: int) -> None:
        state.write("fact", fact_from_matched(matched, customer_ids, products), run)

    return apply_deliveries(
        state,
        run=up_to_batch,
        new_lines=items.where(in_range),
        new_headers=transactions.where(in_range),
        last_batch=up_to_batch,
        on_matched=write_fact,
    )


def stored_fact(spark: SparkSession, state_root: str) -> DataFrame:
    """The committed incremental fact."""
    return DeliveryState(spark, state_root).read("fact", INCREMENTAL_FACT)
