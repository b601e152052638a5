"""Recomputing line totals and order totals from staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.money import line_total
from tillroll.operators.contacts import keep_first


def recompute_line_totals(items: DataFrame) -> DataFrame:
    """Every staged line with its total recomputed exactly (half up) and compared."""
    recomputed = line_total(F.col("quantity"), F.col("unit_price"), F.col("discount_percentage"))
    return items.select(
        "item_id", "loaded_at", "quantity", "unit_price", "discount_percentage",
        F.col("line_total").alias("stored_line_total"),
        recomputed.try_cast(DecimalType(12, 2)).alias("line_total"),
    ).withColumn("matches", F.col("stored_line_total") == F.col("line_total"))


def first_deliveries(items: DataFrame) -> DataFrame:
    """One row per item_id: its earliest-loaded delivery."""
    return keep_first(items.where(F.col("item_id").isNotNull()), ["item_id"], ["loaded_at"])


def recompute_order_totals(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's total as the sum of its first-delivered lines' recomputed totals.

    ``stored_totals_differ`` is true when some staged header row of the order
    holds another total (a null total counts as different).
    """
    lines = first_deliveries(items).select(
        "transaction_id",
        line_total(F.col("quantity"), F.col("unit_price"), F.col("discount_percentage")).alias("total"),
    )
    per_order = lines.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total").alias("total_amount"),
    )
    headers = transactions.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min("total_amount").alias("lo"),
        F.max("total_amount").alias("hi"),
        F.count_if(F.col("total_amount").isNull()).alias("nulls"),
    )
    joined = headers.join(per_order, "transaction_id", "left")
    total = F.coalesce(F.col("total_amount"), F.lit(0)).cast(DecimalType(22, 2))
    return joined.select(
        "transaction_id",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        total.alias("total_amount"),
        ((F.col("nulls") > 0) | (F.col("lo") != total) | (F.col("hi") != total)).alias("stored_totals_differ"),
    )
